"""Mobile carrier market analytics."""
