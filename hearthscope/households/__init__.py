"""The household graph: history, duplicates, identities and weights."""
