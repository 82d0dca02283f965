"""Player and tournament reference data."""
