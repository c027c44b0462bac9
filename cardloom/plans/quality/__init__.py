"""Data quality checks, profiling and cleansing for the raw records."""
