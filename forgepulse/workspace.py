"""Checkpointing, scratch storage and partition sizing.

Intermediate data is written to the cluster's shared directory, so it survives executor loss.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
ROWS_HELD_PER_TASK = 500_000
MAX_TASK_GROWTH = 8
UNBUFFERED_SHUFFLE_TASKS = "spark.shuffle.sort.bypassMergeThreshold"
FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="forgepulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs with no directory of their own."""
    return (
        f"{get_shared_dir(spark).rstrip('/')}/forgepulse/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that consumers do not recompute it."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    Prefer this to ``materialize`` for wide or large data, as Parquet is compressed and columnar.
    Upstream shuffle files are cleaned up immediately. The Parquet files are not deleted.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, purpose)
    with session_settings(spark, {FREE_SHUFFLE_FILES: "true"}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for sorting or grouping ``n_rows`` rows, at least one per core.

    Spark sizes partitions by compressed bytes, which greatly underestimates the in-memory size
    of repetitive data.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_HELD_PER_TASK)
    )


def unbuffered_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a shuffle that directly follows a scan.

    Above the bypass merge threshold (200 partitions by default), a scan task buffers everything
    it reads. To avoid that, ``task_count`` is capped at the threshold as long as partitions grow
    by at most a factor of ``MAX_TASK_GROWTH``. Larger partitions would use as much memory as the
    buffer, which ``spark.sql.files.maxPartitionBytes`` bounds, so the cap no longer applies.
    """
    sc = spark.sparkContext
    n_tasks = task_count(spark, n_rows)
    bypass_threshold = int(sc.getConf().get(UNBUFFERED_SHUFFLE_TASKS, "200"))
    if (
        sc.defaultParallelism
        < bypass_threshold
        < n_tasks
        <= MAX_TASK_GROWTH * bypass_threshold
    ):
        return bypass_threshold
    return n_tasks


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size in bytes of a row of scalars and numeric arrays."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    array_cols = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    n_elements = sum(F.coalesce(F.array_size(name), F.lit(0)) for name in array_cols)
    return (
        16 * len(rows.columns)
        + F.octet_length(F.concat_ws("", *string_cols))
        + 8 * n_elements
    )


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if its estimated size fits ``max_bytes``.

    Use this when the other side of a join has skewed keys. Larger inputs fall back to a shuffle
    join, where AQE splits the skewed partitions. AQE cannot do that if this side ends in an
    aggregate, which materializing prevents.
    """
    materialized_df = materialize(rows)
    size_bytes = (
        materialized_df.select(F.sum(estimate_row_bytes(materialized_df))).first()[0]
        or 0
    )
    return F.broadcast(materialized_df) if size_bytes <= max_bytes else materialized_df
