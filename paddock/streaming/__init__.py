"""Streaming loads and continuously maintained summaries."""
