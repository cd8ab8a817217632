"""Structured Streaming loaders for feeds that arrive as files over time."""
