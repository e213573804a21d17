"""Structured Streaming jobs over the landing tables."""
