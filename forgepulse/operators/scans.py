"""Running aggregates (parallel prefix scans) over sequences too large for a single task.

A window function sorts each window partition in one task, which fails when that partition is an
entire feed or table. This module splits the sort order into blocks and scans them in parallel,
seeding each block with the aggregate of all preceding blocks.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.clock import utc_date

BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 20


@dataclass(frozen=True)
class BlockedOrder:
    """An ascending sort order on ``columns``, with a ``block`` ID that is non-decreasing in it."""

    columns: Sequence[Column | str]
    block: Column


def order_by_day(time_col: str, newest_first: bool = False) -> BlockedOrder:
    """Order by ``time_col`` in one-day blocks, which suffices for series with one row per batch."""
    sign = -1 if newest_first else 1
    return BlockedOrder(
        [sign * F.unix_micros(time_col)], sign * F.unix_date(utc_date(time_col))
    )


def build_balanced_order(
    df: DataFrame, *columns: str, hot: str | None = None
) -> BlockedOrder:
    """Order by integer or timestamp columns, splitting ``df`` into blocks of roughly equal size.

    Block boundaries come from a sample whose size depends only on the number of shuffle partitions.
    They affect load balancing but never the result, so ``df`` may be a cheaper proxy for the
    scanned data. If ``hot`` names a column, only its frequent values are split into blocks.
    """
    dtypes = dict(df.dtypes)
    key_cols = [
        F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c) for c in columns
    ]
    key_cols = [key_col.cast("bigint") for key_col in key_cols]
    key, key_type = (
        (key_cols[0], "bigint")
        if len(key_cols) == 1
        else (F.array(*key_cols), "array<bigint>")
    )
    group_hash = F.xxhash64(hot) if hot else F.lit(0)
    num_blocks = BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / max(df.count(), 1))
    sample = df.sample(fraction, seed=0).select(key, group_hash).collect()

    boundaries = sorted(row[0] for row in sample)[:: max(1, len(sample) // num_blocks)]
    block = _bucket_index(key, key_type, boundaries)
    if hot:
        key_counts = Counter(row[1] for row in sample)
        hot_keys = [
            value for value, n in key_counts.items() if n >= SAMPLES_PER_BLOCK // 2
        ]
        block = F.when(group_hash.isin(hot_keys), block).otherwise(0)
    return BlockedOrder(columns, block)


def _bucket_index(key: Column, key_type: str, boundaries: list) -> Column:
    """Count the sorted ``boundaries`` that are less than or equal to ``key``, by binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), f"array<{key_type}>")
    steps = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index)


def add_running_aggregates(
    df: DataFrame,
    order: BlockedOrder,
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
    include_own: bool = True,
) -> DataFrame:
    """Add a running aggregate of each of ``values`` along ``order``, within each group of ``by``.

    ``agg_func`` must be associative and able to merge its own partial results, like sum and max.
    The max of a struct that starts with the sort columns is the latest preceding row, so this also
    works as an as-of lookup. ``df`` is read twice; materialize it if it is expensive to compute.
    """
    blocked_df = df.withColumns(
        {**values, "_block": order.block, "_is_row": F.lit(True)}
    )
    block_totals_df = blocked_df.groupBy(*by, "_block").agg(
        *(agg_func(name).alias(name) for name in values)
    )
    preceding_blocks_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_seeds_df = block_totals_df.withColumns(
        {
            **{name: agg_func(name).over(preceding_blocks_window) for name in values},
            "_is_row": F.lit(False),
        }
    )
    block_window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_is_row", *order.columns)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    scanned_df = blocked_df.unionByName(
        block_seeds_df, allowMissingColumns=True
    ).withColumns({name: agg_func(name).over(block_window) for name in values})
    return scanned_df.where("_is_row").drop("_block", "_is_row")
