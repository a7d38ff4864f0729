"""Structured Streaming jobs that incrementally update the published tables."""
