"""Structured Streaming jobs over the live visit stream."""
