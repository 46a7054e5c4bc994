"""Structured Streaming jobs over arriving upload lines."""
