"""Structured Streaming jobs: the live ingest and its stateful consumers."""
