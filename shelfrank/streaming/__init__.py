"""Structured Streaming versions of the log rollups."""
