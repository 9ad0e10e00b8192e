"""Readers and writers: input tables, landed files, result pages and CSV snapshots."""
