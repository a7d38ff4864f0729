"""Batch and streaming analytics of software-repository activity on PySpark."""

__version__ = "0.1.0"
