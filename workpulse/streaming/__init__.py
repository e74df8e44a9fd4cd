"""Structured Streaming jobs over task exports as they land."""
