"""Structured Streaming jobs over arriving point lines."""
