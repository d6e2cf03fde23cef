"""Structured Streaming jobs: incremental ticket and login sync, live aggregates."""
