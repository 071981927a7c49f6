"""Structured Streaming jobs over arriving archive lines."""
