"""Data cleaning and data quality checks for match results."""
