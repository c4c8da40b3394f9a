"""Data quality reports on the completeness, timeliness and consistency of ingested data."""
