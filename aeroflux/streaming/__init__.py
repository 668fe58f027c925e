"""Structured Streaming jobs over broker messages."""
