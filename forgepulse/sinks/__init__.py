"""Idempotent sinks that a job can retry after a failure without writing duplicates."""
