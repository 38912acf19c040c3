"""Structured Streaming jobs that consume the feed of fetched files."""
