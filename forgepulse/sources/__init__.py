"""Readers and parsers for the raw inputs: tables, search pages, text lines and posts."""
