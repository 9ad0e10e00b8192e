"""Structured Streaming jobs over a landing folder of CSV snapshot files."""
