"""Structured Streaming jobs: contribution ingest, running counts and request scoring."""
