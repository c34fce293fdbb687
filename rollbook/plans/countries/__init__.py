"""Jobs that ingest country indicators from CSV files and build the dashboard tables."""
