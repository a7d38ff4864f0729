"""Idempotent file sinks: dynamic partition overwrites and append-only logs."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse import filesystem
from forgepulse.functions.aggregates import exact_sum
from forgepulse.session import get_unset_defaults
from forgepulse.workspace import session_settings

# By default a task keeps one file open, so it must sort its rows by partition before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, file_format: str
) -> None:
    writer = df.write.format(file_format).partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(path)


def replace_partitions(
    df: DataFrame, path: str, partition_col: str, file_format: str = "parquet"
) -> None:
    """Write ``df`` to ``path`` by ``partition_col``, using dynamic partition overwrite.

    Rows are rebalanced, so a partition's file count depends on its size, not on upstream tasks.
    Concurrent writers avoid a sort unless a task writes to dozens of partitions.
    Everything else under ``path`` is left untouched, so an empty ``df`` is a no-op.
    """
    with session_settings(
        df.sparkSession, get_unset_defaults(df.sparkSession, CONCURRENT_WRITER_SETTINGS)
    ):
        _overwrite_partitions(
            df.hint("rebalance", partition_col), path, partition_col, file_format
        )


def write_lines(
    lines: DataFrame, path: str, partition_col: str, sort_col: str | None = None
) -> None:
    """Write the ``value`` column as UTF-8 text without a header or quoting.

    If ``sort_col`` is given, each file is sorted by it. Input that is range-partitioned on that
    column is also ordered across files.
    """
    if sort_col is None:
        replace_partitions(
            lines.select(partition_col, "value"), path, partition_col, "text"
        )
    else:
        sorted_df = lines.sortWithinPartitions(partition_col, sort_col).select(
            partition_col, "value"
        )
        _overwrite_partitions(sorted_df, path, partition_col, "text")


def contains_exact_lines(path: str, lines: DataFrame) -> bool:
    """Check whether the text files at ``path`` match ``lines`` by row count and checksum."""
    spark = lines.sparkSession
    checksum_aggs = (F.count("*"), exact_sum(F.xxhash64("value")))
    return filesystem.exists(spark, path) and (
        spark.read.text(path).select(*checksum_aggs).first()
        == lines.select(*checksum_aggs).first()
    )


def append_idempotent(
    df: DataFrame, path: str, version: int, file_format: str = "parquet"
) -> None:
    """Append one batch to a directory that may have concurrent streaming readers.

    Files are written to a staging directory, then moved in under names that sort by version.
    Retrying a version moves only the remaining files, so readers see each row exactly once.
    """
    spark = df.sparkSession
    staging_dir = f"{path}.staging/{version}"
    attempt_dirs = (
        f"{staging_dir}/{name}" for name in filesystem.child_names(spark, staging_dir)
    )
    completed_dir = next(
        (d for d in attempt_dirs if filesystem.exists(spark, f"{d}/_SUCCESS")), None
    )
    if completed_dir is None:
        completed_dir = f"{staging_dir}/{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.format(file_format).save(completed_dir)
    for name in sorted(filesystem.child_names(spark, completed_dir)):
        if name.startswith("part-"):
            target = f"{path}/part-{version:010}-{name.removeprefix('part-')}"
            filesystem.move_file(spark, f"{completed_dir}/{name}", target)
