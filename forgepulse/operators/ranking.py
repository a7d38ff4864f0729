"""Skew-resistant ranking and deduplication that avoid shuffling a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.workspace import materialize

Order = Sequence[Column | str]

# A key is considered hot once its rows fill about a fifth of a partition.
KEYS_SAMPLED_PER_TASK = 100
HOT_KEY_SAMPLE_THRESHOLD = 20


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their rank in ``rank_col``.

    Spark limits each group to ``k`` rows before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``; use ``add_row_numbers`` for larger ``k``.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group. Each task shuffles at most one row of a hot key."""
    return top_k(df, keys, order, 1, "_place").drop("_place")


def first_per_key_salted(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    row_count: int,
    num_partitions: int,
) -> DataFrame:
    """Like ``first_per_key``, but repartition into ``num_partitions`` before sorting.

    ``row_count`` is the approximate size of ``df``. Regular keys go to a single partition. Rows of
    hot keys are spread across all partitions, each of which drops duplicates and emits only its
    first row per key. Both paths give the same result.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = find_hot_keys(df, key_hash, row_count, num_partitions)
    if not hot_keys:
        return first_per_key(df.repartition(num_partitions, *keys), keys, order)
    regular_df = df.where(~key_hash.isin(hot_keys)).repartition(num_partitions, *keys)
    skewed_df = (
        df.where(key_hash.isin(hot_keys))
        .repartition(num_partitions, *df.columns)
        .distinct()
    )
    return first_per_key(regular_df, keys, order).unionByName(
        first_per_key(skewed_df, keys, order)
    )


def find_hot_keys(
    df: DataFrame, key: Column, row_count: int, num_partitions: int
) -> list[int]:
    """Detect hot keys from a sample. Returns at most a few keys per partition."""
    fraction = min(1.0, KEYS_SAMPLED_PER_TASK * num_partitions / max(row_count, 1))
    sample_df = df.sample(fraction, seed=0).select(key.alias("key"))
    # Sampled keys rarely repeat, so partial aggregation before the shuffle would only waste memory.
    counts_df = sample_df.repartition("key").groupBy("key").count()
    return [
        row.key
        for row in counts_df.where(F.col("count") >= HOT_KEY_SAMPLE_THRESHOLD).collect()
    ]


def add_row_numbers(
    df: DataFrame, order: Order, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in ``order``, within each non-null group of ``keys``.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are summed in a single task, to compute each partition's offset.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = indexed_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last_place")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = partition_stats_df.select(
        *keys, "_range", (last_row_number - F.col("_last_place")).alias("_shift")
    )
    if not keys:
        # Without grouping keys there is one offset per partition, regardless of the row count.
        offsets_df = F.broadcast(offsets_df)
    row_number = (F.col("_place") + F.col("_shift")).alias(output_col)
    return indexed_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, row_number
    )
