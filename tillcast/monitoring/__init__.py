"""Jobs that profile the completeness and distribution of the data before it is used."""
