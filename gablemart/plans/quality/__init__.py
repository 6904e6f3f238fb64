"""Data quality checks for stored tables and audits of source data."""
