"""Core analysis jobs over stored data: totals, recent pushes and average stars per language."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.config import (
    BATCH_SECONDS,
    MAX_ITEMS_PER_POLL,
    STARS,
    TRACKED_LANGUAGES,
)
from forgepulse.functions.clock import utc_date
from forgepulse.operators import displays, payloads, series, words
from forgepulse.operators.records import filter_languages
from forgepulse.plans.inputs import load_collected_records, load_received_records
from forgepulse.sinks.files import replace_partitions
from forgepulse.sinks.snapshots import SnapshotStore
from forgepulse.sources import lines
from forgepulse.sources.tables import read_table
from forgepulse.workspace import new_scratch_dir, materialize

LANGUAGE_OVERVIEW = """
    SELECT language, repo_count, star_average, coalesce(vocabulary, 0) AS vocabulary,
           bigint(row_number() OVER (ORDER BY repo_count, language)) AS position
    FROM totals
    JOIN stars USING (language)
    LEFT JOIN (SELECT language, count(*) AS vocabulary FROM word_counts GROUP BY language)
        USING (language)
"""


def decode_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode and validate all feed lines, also writing malformed ones to a quarantine directory."""
    raw_lines = read_table(spark, data_dir, "wire_lines")
    rejected = lines.invalid_lines(raw_lines).withColumn(
        "received_date", utc_date("received_at")
    )
    replace_partitions(
        rejected, output_dir or new_scratch_dir(spark, "quarantine"), "received_date"
    )
    return lines.decode_lines(raw_lines).drop("received_at", "value")


def batch_counts(
    spark: SparkSession, data_dir: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count received records per batch and language."""
    return series.batch_counts(load_received_records(spark, data_dir, batch_seconds))


def batch_headroom(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: int = BATCH_SECONDS,
    capacity: int = MAX_ITEMS_PER_POLL,
) -> DataFrame:
    """Count received records per batch and language, with the activity chart's headroom."""
    return series.add_batch_headroom(
        batch_counts(spark, data_dir, batch_seconds), capacity
    )


def batch_avg_stars(
    spark: SparkSession, data_dir: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute the average stars of received records per batch and language."""
    return series.batch_avg_stars(load_received_records(spark, data_dir, batch_seconds))


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all received records per language."""
    return series.running_counts(load_received_records(spark, data_dir))


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the language totals by ascending count, the order in which they are published."""
    return series.order_counts(running_counts(spark, data_dir))


def recently_pushed_counts(
    spark: SparkSession,
    data_dir: str,
    batch_seconds: int = BATCH_SECONDS,
    lookback_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count distinct repositories per language pushed in each batch's last ``lookback_seconds``."""
    observations = read_table(spark, data_dir, "observations")
    return series.count_recently_pushed(observations, batch_seconds, lookback_seconds)


def running_avg_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative average stars per language as of each batch."""
    return series.running_avg_stars(load_collected_records(spark, data_dir))


def distinct_repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct repositories per batch and language: observed, new and cumulative."""
    return series.distinct_repo_totals(read_table(spark, data_dir, "observations"))


def activity_spikes(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Return batches in which a language's count is more than twice its trailing median."""
    return series.activity_spikes(
        filter_languages(batch_counts(spark, data_dir), languages)
    )


def sql_over_results(
    spark: SparkSession, data_dir: str, statement: str = LANGUAGE_OVERVIEW
) -> DataFrame:
    """Run a SQL statement against the ``totals``, ``stars`` and ``word_counts`` results."""
    combined_counts = materialize(
        words.count_records_and_words(load_collected_records(spark, data_dir))
    )
    totals = words.select_record_counts(combined_counts)
    results = {
        "totals": totals.select("language", "repo_count"),
        "stars": totals.select("language", "star_average"),
        "word_counts": words.select_word_counts(combined_counts),
    }
    return displays.query_results(results, statement)


def publish_batch_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Publish the six JSON payloads for each batch and return those that contain counts.

    The stars payloads are stored but excluded from the result, because their unrounded
    averages cannot be compared reliably as text.
    """
    store = SnapshotStore(
        spark, output_dir or new_scratch_dir(spark, "payloads"), "payload string"
    )
    batch_payloads = payloads.build_batch_payloads(
        load_received_records(spark, data_dir), languages
    )
    store.publish(batch_payloads.withColumnRenamed("result_name", "name"))
    stored = store.read_all().select(
        "batch_time", F.col("name").alias("result_name"), "payload"
    )
    return stored.where(F.col("result_name") != STARS.name)


def _publish_batch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SnapshotStore:
    path = output_dir or new_scratch_dir(spark, "snapshots")
    store = SnapshotStore(spark, path, "repo_count bigint, star_average double")
    metrics = series.aggregate_star_metrics(
        load_received_records(spark, data_dir), *series.BATCH_KEYS
    )
    store.publish(metrics.withColumnRenamed("language", "name"))
    return store


def publish_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-batch metrics keyed by language and return all stored versions."""
    store = _publish_batch_metrics(spark, data_dir, output_dir)
    return store.read_all().withColumnRenamed("name", "language")


def latest_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish per-batch metrics keyed by language and return each language's latest version."""
    store = _publish_batch_metrics(spark, data_dir, output_dir)
    return store.latest().withColumnRenamed("name", "language")
