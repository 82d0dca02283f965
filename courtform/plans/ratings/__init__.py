"""Opponent-adjusted player ratings."""
