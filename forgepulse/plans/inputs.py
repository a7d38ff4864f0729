"""Loaders for the three input datasets shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import BATCH_SECONDS
from forgepulse.operators.records import (
    collect_records,
    get_latest_per_repo,
    parse_line_records,
)
from forgepulse.sources.tables import read_table


def load_collected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored observations and convert them to collector records."""
    return collect_records(read_table(spark, data_dir, "observations"))


def load_received_records(
    spark: SparkSession, data_dir: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Load the line feed and parse it into records for analysis."""
    return parse_line_records(read_table(spark, data_dir, "wire_lines"), batch_seconds)


def load_current_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each repository's latest observation with a non-null language."""
    return get_latest_per_repo(read_table(spark, data_dir, "observations"))
