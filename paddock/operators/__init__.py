"""Reusable DataFrame operators: cleaning, history, marts and table layout."""
