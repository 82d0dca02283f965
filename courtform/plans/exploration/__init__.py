"""Data profiling of the raw results and rankings."""
