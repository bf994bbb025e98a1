"""Data quality reports for the source data."""
