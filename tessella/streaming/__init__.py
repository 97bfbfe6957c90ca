"""Incremental jobs: Structured Streaming counters and idempotent daily merges."""
