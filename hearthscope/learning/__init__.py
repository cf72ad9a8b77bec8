"""Models for imputing missing source data."""
