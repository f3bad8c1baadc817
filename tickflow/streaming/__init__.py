"""Structured Streaming jobs: ingest, publish, upsert and running aggregates."""
