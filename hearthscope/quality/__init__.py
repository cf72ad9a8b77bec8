"""Validation and profiling of the raw sources."""
