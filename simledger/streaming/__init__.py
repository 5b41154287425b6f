"""Structured Streaming jobs: continuous rating and continuous validated ingest."""
