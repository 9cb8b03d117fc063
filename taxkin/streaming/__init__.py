"""Structured Streaming jobs over calculator results as they arrive."""
