"""Structured Streaming jobs for requests as they arrive."""
