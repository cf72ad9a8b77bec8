"""Life-stage segments: their rules, assignment and analysis."""
