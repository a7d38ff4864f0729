"""Runnable jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Each job module has a matching ``*_sql`` module of reference queries in plain DuckDB SQL. The
tests compare the job output against those queries.
"""
