"""Structured Streaming jobs: continuous snapshot ingest and continuously maintained masters and counts."""
