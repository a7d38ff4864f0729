"""Partition observations by repository and time block in a single shuffle.

This co-locates duplicates and observations close in time, so most can be resolved within one task.
Time blocks spread a high-volume repository across the cluster. Hot keys that would still skew a
task are split off and handled by aggregations that combine map-side before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.clock import add_seconds, floor_time
from forgepulse.operators.ranking import find_hot_keys
from forgepulse.streaming.job import micro_batch_task_count

# Time is the leading key: observations arrive almost in time order, which makes sorting cheap.
BLOCK_KEYS = ["block", "full_name"]
# At this size, fewer than 1% of slots lie on a block boundary.
SLOTS_PER_BLOCK = 256


@dataclass(frozen=True)
class BlockPartitioning:
    """A plan for distributing observations across tasks. It affects execution, never results."""

    slot_seconds: int
    tasks: int
    is_crowded: Column

    def gather(self, observations: DataFrame) -> DataFrame:
        """Exclude hot keys and repartition by repository and ``block``, the block start time."""
        block_start = _block_start("observed_at", self.slot_seconds)
        partitioned = observations.where(~self.is_crowded).repartition(
            self.tasks, "full_name", block_start
        )
        return partitioned.withColumn("block", block_start)

    def bursts(self, observations: DataFrame) -> DataFrame:
        """Return the hot-key observations that ``gather`` excludes."""
        return observations.where(self.is_crowded)

    def is_inside(self, start_col: str, end_col: str) -> Column:
        """Check that a time range is more than one slot away from every other block."""
        padded_start = add_seconds(start_col, -self.slot_seconds)
        padded_end = add_seconds(end_col, self.slot_seconds)
        return _block_start(padded_start, self.slot_seconds) == _block_start(
            padded_end, self.slot_seconds
        )


def plan_block_partitioning(
    observations: DataFrame, slot_seconds: int
) -> BlockPartitioning:
    """Choose the task count from the row count and detect hot keys by sampling."""
    n_rows = observations.count()
    # Size tasks at half capacity, since several large blocks may hash to the same partition.
    n_tasks = micro_batch_task_count(observations.sparkSession, 2 * n_rows)
    key = F.xxhash64("full_name", _block_start("observed_at", slot_seconds))
    hot_keys = find_hot_keys(observations, key, n_rows, n_tasks) if n_tasks > 1 else []
    return BlockPartitioning(slot_seconds, n_tasks, key.isin(hot_keys))


def _block_start(timestamp: Column | str, slot_seconds: int) -> Column:
    return floor_time(timestamp, SLOTS_PER_BLOCK * slot_seconds)
