"""Declared schemas, readers of stored tables and landed feeds, and the versioned store."""
