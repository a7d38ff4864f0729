"""Per-batch metrics that are corrected when lines arrive after their batch was written."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import exact_sum, safe_mean
from forgepulse.operators.scans import order_by_day, add_running_aggregates
from forgepulse.operators.series import BATCH_KEYS
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.workspace import broadcast_if_small, materialize

BATCH_METRICS_SCHEMA = """
    batch_time timestamp, language string, repo_count bigint, star_sum decimal(38,0),
    star_average double, late_lines bigint,
    first_id bigint, last_on_time_id bigint, last_late_id bigint
"""


class BatchMetricsTable:
    """Persisted counts and mean stars per batch and language.

    The table keeps separate line id watermarks for on-time and late lines. An update processes
    only lines past those watermarks, so it is idempotent and can resume after a partial failure.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, BATCH_METRICS_SCHEMA, BATCH_KEYS)

    def update(self, records: DataFrame) -> None:
        """Merge the metrics for new on-time lines, then those for new late lines."""
        pending = materialize(self._pending_sums(records))
        for delta in (
            pending.where(~F.col("is_late")),
            pending.where(F.col("is_late")),
        ):
            self.table.merge(delta, self.table.next_version(), _merge_metrics)

    def read(self) -> DataFrame:
        """Read the metrics, with a ``change`` column showing how late lines affected each row."""
        late_count = F.col("late_lines")
        count = F.col("repo_count")
        change = (
            F.when(late_count == 0, "kept")
            .when(late_count == count, "inserted")
            .otherwise("updated")
        )
        metrics = self.table.read().withColumn("change", change)
        return metrics.select(*BATCH_KEYS, count, "star_average", late_count, "change")

    def _pending_sums(self, records: DataFrame) -> DataFrame:
        stored = self.table.read()
        is_late = F.col("is_late")
        line_id = F.col("line_id")
        watermarks = stored.select(
            F.max("last_on_time_id"), F.max("last_late_id")
        ).first()
        new_if_on_time, new_if_late = map(_is_after_watermark, watermarks)
        return (
            flag_late_lines(records.where(new_if_on_time | new_if_late), stored)
            .where(F.when(is_late, new_if_late).otherwise(new_if_on_time))
            .groupBy(*BATCH_KEYS, is_late)
            .agg(
                F.count("*").alias("repo_count"),
                exact_sum("stars").alias("star_sum"),
                F.count_if(is_late).alias("late_lines"),
                F.min(line_id).alias("first_id"),
                F.when(~is_late, F.max(line_id)).alias("last_on_time_id"),
                F.when(is_late, F.max(line_id)).alias("last_late_id"),
            )
            .withColumn("star_average", safe_mean("star_sum", "repo_count"))
        )


def flag_late_lines(records: DataFrame, known_batches: DataFrame) -> DataFrame:
    """Add ``is_late``, which is true if a line from a later batch was stored before this one.

    A batch's cutoff is the lowest line id of any later batch, taken from ``records`` or from
    ``first_id`` in ``known_batches``. Computing it on one row per batch avoids sorting the lines.
    """
    batches = (
        records.select("batch_time", F.col("line_id").alias("first_id"))
        .union(known_batches.select("batch_time", "first_id"))
        .groupBy("batch_time")
        .agg(F.min("first_id").alias("first_id"))
    )
    cutoffs = add_running_aggregates(
        materialize(batches),
        order_by_day("batch_time", newest_first=True),
        F.min,
        {"closed_by": F.col("first_id")},
        include_own=False,
    )
    is_late = F.coalesce(F.col("line_id") > F.col("closed_by"), F.lit(False))
    joined = records.join(broadcast_if_small(cutoffs), "batch_time")
    return joined.select(*records.columns, is_late.alias("is_late"))


def _is_after_watermark(line_id: int | None) -> Column:
    return F.lit(True) if line_id is None else F.col("line_id") > line_id


def _merge_metrics(figures: DataFrame) -> DataFrame:
    """Merge metrics per batch and language, recomputing means from sums rather than from means."""
    totals = figures.groupBy(*BATCH_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("repo_count", "star_sum", "late_lines")),
        F.min("first_id").alias("first_id"),
        *(F.max(name).alias(name) for name in ("last_on_time_id", "last_late_id")),
    )
    return totals.withColumn("star_average", safe_mean("star_sum", "repo_count"))
