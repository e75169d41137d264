"""Structured Streaming jobs: continuous incremental loads and running audit health."""
