"""Jobs that derive model features from reports, store profiles and weather."""
