"""Spark ML models of repositories and their activity."""
