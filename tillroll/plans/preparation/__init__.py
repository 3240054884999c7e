"""Data cleaning jobs and data quality audits for the raw retail files."""
