"""Structured Streaming ingest and running counts over arriving extract files."""
