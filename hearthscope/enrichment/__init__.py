"""Derived device-level and household-level attributes."""
