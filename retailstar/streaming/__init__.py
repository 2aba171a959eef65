"""Structured Streaming jobs: upload ingest and warehouse change sync."""
