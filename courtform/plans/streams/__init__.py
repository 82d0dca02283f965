"""Backfills that run the streaming jobs over a whole table."""
