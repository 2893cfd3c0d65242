"""Structured Streaming jobs over the incremental feed."""
