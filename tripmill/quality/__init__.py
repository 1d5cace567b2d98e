"""Read-only data quality checks and audits for source data."""
