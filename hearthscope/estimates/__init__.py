"""Sketch-based approximate aggregations."""
