"""Structured Streaming jobs that update tables incrementally as ratings arrive."""
