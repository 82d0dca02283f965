"""Incremental updates to stored tables.

Each update is idempotent and rewrites only the partitions affected by its input, in a single
commit.
"""
