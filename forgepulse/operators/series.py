"""Counts and means per language: per batch, since the start, and as series over time.

Records are first reduced to one row per language and batch. A window over such a series is
bounded by the calendar, at 1,440 rows a day, however many records a language has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from forgepulse.config import BATCH_SECONDS, MAX_ITEMS_PER_POLL, TRACKED_LANGUAGES
from forgepulse.functions.aggregates import exact_sum, safe_mean, moving_median
from forgepulse.functions.clock import add_seconds, batch_time_label
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.operators.records import (
    assign_batches,
    deduplicate_per_batch,
    drop_null_language,
    filter_languages,
)
from forgepulse.operators.scans import order_by_day, add_running_aggregates
from forgepulse.workspace import materialize

BATCH_KEYS = ["batch_time", "language"]


def batch_series_window(*by: str) -> WindowSpec:
    """A window over a per-batch series, oldest batch first."""
    return Window.partitionBy(*by).orderBy("batch_time")


def aggregate_star_metrics(records: DataFrame, *by: str) -> DataFrame:
    """``repo_count, star_sum, star_average`` per group. Figures that go unused cost nothing."""
    sums = records.groupBy(*by).agg(
        F.count("*").alias("repo_count"), exact_sum("stars").alias("star_sum")
    )
    return sums.withColumn("star_average", safe_mean("star_sum", "repo_count"))


def running_counts(records: DataFrame) -> DataFrame:
    """Records per language since the start, of a table or a stream."""
    return records.groupBy("language").agg(F.count("*").alias("repo_count"))


def order_counts(counts: DataFrame) -> DataFrame:
    """Give totals their ``position``, smallest first."""
    return add_row_numbers(counts, ["repo_count", "language"], "position")


def batch_counts(records: DataFrame) -> DataFrame:
    """Records per batch and language. An absent language has no row."""
    return records.groupBy(*BATCH_KEYS).agg(F.count("*").alias("repo_count"))


def batch_avg_stars(records: DataFrame) -> DataFrame:
    """Mean stars per language within each batch alone."""
    return aggregate_star_metrics(records, *BATCH_KEYS).select(
        *BATCH_KEYS, "star_average"
    )


def headroom(count: Column, capacity: int = MAX_ITEMS_PER_POLL) -> Column:
    """What the activity chart shows for a batch's count. It can be negative."""
    return capacity - count


def add_batch_headroom(
    counts: DataFrame, capacity: int = MAX_ITEMS_PER_POLL
) -> DataFrame:
    """Add ``headroom``, ``time_label`` and the ``position`` in the batch to per-batch counts."""
    in_batch = Window.partitionBy("batch_time").orderBy(
        F.desc("repo_count"), "language"
    )
    return counts.withColumns(
        {
            "headroom": headroom(F.col("repo_count"), capacity),
            "time_label": batch_time_label("batch_time"),
            "position": F.row_number().over(in_batch).cast("bigint"),
        }
    )


def count_recently_pushed(
    observations: DataFrame, seconds: int = BATCH_SECONDS, lookback: int = BATCH_SECONDS
) -> DataFrame:
    """Different repositories per batch and language pushed in its last ``lookback`` seconds.

    All sightings count, since a repository's first one in a batch may predate its push.
    """
    sightings = assign_batches(drop_null_language(observations), "observed_at", seconds)
    time = F.col("pushed_at")
    end = F.col("batch_time")
    pushed = sightings.where((time >= add_seconds(end, -lookback)) & (time < end))
    return pushed.groupBy(*BATCH_KEYS).agg(
        F.count_distinct("full_name").alias("pushed_count")
    )


def get_latest_batch_times(series: DataFrame, n: int) -> list[Column]:
    """The times of the ``n`` newest batches of a series as literals, oldest first."""
    ends = series.select(F.unix_seconds("batch_time").alias("end")).distinct()
    newest = sorted(row.end for row in ends.orderBy(F.desc("end")).take(n))
    return [F.timestamp_seconds(F.lit(end)) for end in newest]


def number_batches(series: DataFrame) -> DataFrame:
    """The batches of a series as ``batch_time, batch_no``, numbered from 1 without gaps."""
    batches = series.select("batch_time").distinct()
    return materialize(
        add_running_aggregates(
            batches, order_by_day("batch_time"), F.sum, {"batch_no": F.lit(1)}
        )
    )


def add_cumulative_totals(series: DataFrame, sums: Mapping[str, str]) -> DataFrame:
    """Extend a per-batch series with running sums; ``sums`` maps each to the column it adds up.

    From its first batch on, a language has a row in every batch of the series. While it is idle,
    its sums repeat and its per-batch columns are 0. Each row is stretched over the batches up to
    the language's next one, so the work equals the size of the result.
    """
    series = materialize(series.select(*BATCH_KEYS, *sums.values()))
    batches = number_batches(series)
    history = batch_series_window("language")
    last_no = batches.select(F.max("batch_no")).scalar()
    spans = series.join(batches, "batch_time").select(
        "language",
        *sums.values(),
        *(F.sum(column).over(history).alias(name) for name, column in sums.items()),
        F.col("batch_no").alias("from_no"),
        (F.lead("batch_no").over(history) - 1).alias("to_no"),
    )
    covered = F.sequence("from_no", F.coalesce("to_no", last_no))
    is_active = F.col("batch_no") == F.col("from_no")
    return (
        spans.withColumn("batch_no", F.explode(covered))
        .join(batches, "batch_no")
        .select(
            *BATCH_KEYS,
            *(F.when(is_active, F.col(c)).otherwise(0).alias(c) for c in sums.values()),
            *sums,
        )
    )


def build_count_history(counts: DataFrame) -> DataFrame:
    """Per-batch counts as ``batch_count``, with ``repo_count`` the total since the start."""
    series = counts.withColumnRenamed("repo_count", "batch_count")
    return add_cumulative_totals(series, {"repo_count": "batch_count"})


def running_avg_stars(records: DataFrame) -> DataFrame:
    """Each language's records and their mean stars since the start, after every batch."""
    totals = add_cumulative_totals(
        aggregate_star_metrics(records, *BATCH_KEYS),
        {"records": "repo_count", "stars": "star_sum"},
    )
    return totals.select(
        *BATCH_KEYS,
        F.col("records").alias("repo_count"),
        safe_mean("stars", "records").alias("star_average"),
    )


def distinct_repo_totals(observations: DataFrame) -> DataFrame:
    """Different repositories per batch and language: seen, new, and in total so far."""
    sightings = assign_batches(drop_null_language(observations), "observed_at")
    seen = sightings.select(*BATCH_KEYS, "full_name").distinct()
    is_new = F.row_number().over(batch_series_window("full_name", "language")) == 1
    per_batch = (
        seen.withColumn("is_new", is_new)
        .groupBy(*BATCH_KEYS)
        .agg(F.count("*").alias("seen_repos"), F.count_if("is_new").alias("new_repos"))
    )
    return per_batch.withColumn(
        "repo_count", F.sum("new_repos").over(batch_series_window("language"))
    )


def activity_spikes(
    counts: DataFrame, lookback: int = 15, min_history: int = 5, factor: float = 2.0
) -> DataFrame:
    """Batches whose count exceeds ``factor`` times the median of the language's recent ones."""
    recent = batch_series_window("language").rowsBetween(-lookback, -1)
    compared = counts.withColumns(
        {
            "baseline": moving_median("repo_count", recent),
            "history": F.count("*").over(recent),
        }
    )
    is_spike = F.col("repo_count") > factor * F.col("baseline")
    return compared.where(is_spike & (F.col("history") >= min_history)).drop("history")


def headroom_vs_pushed(
    observations: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """How closely the charted headroom follows the true count of recent pushes, per language."""
    counts = batch_counts(
        filter_languages(deduplicate_per_batch(observations), languages)
    )
    pushes = count_recently_pushed(filter_languages(observations, languages))
    charted = headroom(F.col("repo_count"))
    pushed = F.coalesce("pushed_count", F.lit(0))
    spread = F.stddev_pop(charted) * F.stddev_pop(pushed)
    return (
        counts.join(pushes, BATCH_KEYS, "left")
        .groupBy("language")
        .agg(
            F.count("*").alias("batch_count"),
            F.avg(charted).alias("mean_headroom"),
            F.avg(pushed).alias("mean_pushed"),
            F.avg(F.abs(charted - pushed)).alias("mean_abs_gap"),
            F.when(
                (F.min(charted) < F.max(charted)) & (F.min(pushed) < F.max(pushed)),
                F.try_divide(F.covar_pop(charted, pushed), spread),
            ).alias("correlation"),
        )
    )
