"""Parsing, validation and scoring of model requests."""
