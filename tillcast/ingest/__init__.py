"""Jobs that ingest reports, store profiles and weather data from files and topics into tables."""
