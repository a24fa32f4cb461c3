"""Structured Streaming jobs: feed ingest and continuously maintained results."""
