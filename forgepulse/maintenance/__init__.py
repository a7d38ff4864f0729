"""Persisted tables that are built once and then updated incrementally, per day or per load."""
