"""Reading the raw sources and storing results."""
