"""Structured Streaming jobs: alert subscriber, request ingestion, running counts."""
