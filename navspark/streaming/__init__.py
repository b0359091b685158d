"""Structured Streaming jobs: incremental feed ingest, a per-file quality
count and quote upserts, each restartable from its checkpoint."""
