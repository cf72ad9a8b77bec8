"""The per-segment telco reports."""
