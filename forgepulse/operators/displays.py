"""Presentation helpers: language labels, chart series, the summary report and ad-hoc SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.config import (
    BATCH_SECONDS,
    CHART_POINTS,
    DEFAULT_TOP_K,
    TRACKED_LANGUAGES,
    display_label,
)
from forgepulse.functions.aggregates import format_mean
from forgepulse.functions.clock import batch_end, batch_time_label
from forgepulse.operators.series import BATCH_KEYS, headroom, count_recently_pushed
from forgepulse.operators.words import (
    select_record_counts,
    count_records_and_words,
    top_words,
    format_top_words,
    select_word_counts,
)
from forgepulse.workspace import materialize


def create_language_df(spark: SparkSession, languages: Sequence[str]) -> DataFrame:
    """Create a ``language, label, place`` lookup table, where ``place`` is the 1-based position."""
    rows = [
        F.struct(F.lit(language), F.lit(display_label(language)), F.lit(position))
        for position, language in enumerate(languages, start=1)
    ]
    entries = F.array(*rows).cast(
        "array<struct<language string, label string, place bigint>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries))


def label_languages(result_df: DataFrame, languages_df: DataFrame) -> DataFrame:
    """Filter to the tracked languages and add their ``label``. Missing languages are not added."""
    return languages_df.select("language", "label").join(result_df, "language")


def zero_fill_totals(totals_df: DataFrame, languages_df: DataFrame) -> DataFrame:
    """Return one labelled total per tracked language, filling missing counts with 0."""
    labelled_df = languages_df.select("language", "label").join(
        totals_df, "language", "left"
    )
    return labelled_df.fillna({"repo_count": 0})


def pivot_series(
    counts_df: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Pivot to one row per batch with a ``<label>_headroom`` column per language, null if idle."""
    headroom_cols = [
        F.max(
            F.when(F.col("language") == language, headroom(F.col("repo_count")))
        ).alias(f"{display_label(language).lower()}_headroom")
        for language in languages
    ]
    time_label = batch_time_label("batch_time").alias("time_label")
    return counts_df.groupBy("batch_time").agg(time_label, *headroom_cols)


def trailing_points(
    observations: DataFrame, languages_df: DataFrame, n: int = CHART_POINTS
) -> DataFrame:
    """Count recent pushes per tracked language in the latest ``n`` batches; null if there are none.

    The batch times are collected first, so the count scans only the most recent observations.
    """
    batch_ends_df = observations.select(
        F.unix_seconds(batch_end("observed_at", BATCH_SECONDS)).alias("end")
    )
    latest_ends = sorted(
        row.end for row in batch_ends_df.distinct().orderBy(F.desc("end")).take(n)
    )
    start_time = F.timestamp_seconds(F.lit(min(latest_ends, default=0) - BATCH_SECONDS))
    counts_df = count_recently_pushed(
        observations.where(F.col("observed_at") >= start_time)
    )
    time_axis = F.posexplode(F.lit(latest_ends).cast("array<bigint>")).alias(
        "index", "end"
    )
    points_df = languages_df.select("language", "label", time_axis).select(
        F.timestamp_seconds("end").alias("batch_time"),
        "language",
        "label",
        (F.col("index") + 1).cast("bigint").alias("point_no"),
    )
    return points_df.join(counts_df, BATCH_KEYS, "left")


def build_summary_report(
    records: DataFrame,
    time_col: str = "observed_at",
    languages: Sequence[str] = TRACKED_LANGUAGES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build the run summary as ``line_no, line`` rows. The result is empty if there are no records.

    The first line is ``start:end`` in epoch seconds. It is followed by ``label:count:mean`` for
    each language, then ``label:(word,count),...`` for each language.
    """
    time_bounds = [
        F.min(F.unix_seconds(time_col)).alias("start"),
        F.max(F.unix_seconds(time_col)).alias("end"),
    ]
    counts_df = materialize(
        count_records_and_words(records, languages, extra=time_bounds)
    )
    totals_df = select_record_counts(counts_df)
    mean = format_mean(F.col("star_sum"), F.col("repo_count"))
    time_range = F.concat_ws(":", F.min("start"), F.max("end")).alias("line")
    header_df = totals_df.select(F.lit(1).cast("bigint").alias("line_no"), time_range)
    metrics_line = (1 + F.col("place"), F.concat_ws(":", "label", "repo_count", "mean"))
    words_line = (
        1 + len(languages) + F.col("place"),
        F.concat_ws(":", "label", "top_words"),
    )
    body_df = (
        create_language_df(records.sparkSession, languages)
        .join(totals_df.withColumn("mean", mean), "language", "left")
        .join(
            format_top_words(top_words(select_word_counts(counts_df), k)),
            "language",
            "left",
        )
        .fillna({"repo_count": 0, "mean": "0.0", "top_words": ""})
        .select(F.stack(F.lit(2), *metrics_line, *words_line).alias("line_no", "line"))
    )
    return header_df.unionByName(body_df).where(totals_df.exists())


def query_results(results: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each result as a temporary view under its name, then run the SQL ``query``."""
    for name, result_df in results.items():
        result_df.createOrReplaceTempView(name)
    return next(iter(results.values())).sparkSession.sql(query)
