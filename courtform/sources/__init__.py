"""Data sources: the input tables, the CSV feed and its archive, and JSON scoring requests."""
