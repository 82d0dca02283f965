"""Incremental updates to stored tables."""
