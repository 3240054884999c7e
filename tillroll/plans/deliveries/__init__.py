"""Profiling and ingestion of CSV files delivered after the initial table build."""
