"""Structured Streaming jobs over arriving sales delivery files."""
