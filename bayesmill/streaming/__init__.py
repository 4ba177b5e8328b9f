"""Structured Streaming jobs: continuous corpus ingest and inbox scoring."""
