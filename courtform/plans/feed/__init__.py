"""Ingestion and inspection of the feed's CSV files."""
