"""Audiences, prospects and interests for campaigns."""
