"""Data quality audits for ingestion: dropped rows, late arrivals, text loss and inflated counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import exact_sum, safe_mean
from forgepulse.functions.clock import HOUR, MINUTE, hour_start, seconds_between
from forgepulse.functions.text import clean_description, has_letter
from forgepulse.operators.records import (
    deduplicate_per_batch,
    deduplicate_observations,
    drop_null_language,
)
from forgepulse.operators.scans import build_balanced_order, add_running_aggregates


def ingest_funnel(observations: DataFrame) -> DataFrame:
    """Count duplicate, null-language, repeated-in-batch and retained rows per hour and feed."""
    keys = ["hour_start", "query_language"]
    hourly = observations.withColumn("hour_start", hour_start("observed_at"))
    raw_counts = (
        hourly.groupBy("seq", *keys, F.col("language").isNull().alias("lacks_language"))
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("raw_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_if("lacks_language").alias("no_language"),
        )
    )
    retained_counts = deduplicate_per_batch(hourly).groupBy(*keys).count()
    record_count = F.coalesce("count", F.lit(0))
    return raw_counts.join(retained_counts, keys, "left").select(
        *keys,
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "no_language",
        (F.col("distinct_rows") - F.col("no_language") - record_count).alias(
            "seen_again"
        ),
        record_count.alias("record_count"),
    )


def feed_language_matrix(observations: DataFrame, tracked: DataFrame) -> DataFrame:
    """Count observations per search term and language, flagging the pairs listed in ``tracked``."""
    keys = ["query_language", "language"]
    deduplicated = deduplicate_observations(
        drop_null_language(observations), *keys, "full_name"
    )
    counts = deduplicated.groupBy(*keys).agg(
        F.count("*").alias("sightings"),
        F.count_distinct("full_name").alias("repo_count"),
    )
    feed_total = F.sum("sightings").over(Window.partitionBy("query_language"))
    return (
        counts.withColumn("feed_share", F.col("sightings") / feed_total)
        .join(tracked.select(*keys, F.lit(True).alias("is_expected")), keys, "left")
        .fillna({"is_expected": False})
    )


def late_arrival_report(observations: DataFrame) -> DataFrame:
    """Report per hour how far rows lag behind the latest event time ingested before them."""
    with_watermark = add_running_aggregates(
        deduplicate_observations(observations, "observed_at"),
        build_balanced_order(observations, "seq"),
        F.max,
        {"newest_so_far": F.col("observed_at")},
    )
    lateness = seconds_between("observed_at", "newest_so_far")
    return with_watermark.groupBy(hour_start("observed_at").alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        F.count_if(lateness > 0).alias("late_rows"),
        F.count_if(lateness > MINUTE).alias("over_minute"),
        F.count_if(lateness > HOUR).alias("over_hour"),
        F.max(lateness).alias("max_late_seconds"),
    )


def cleaning_loss(observations: DataFrame) -> DataFrame:
    """Count the descriptions and characters lost to text cleaning, per language."""
    # Measure before deduplicating so the shuffle carries three scalars instead of the full text.
    with_text_stats = observations.withColumns(
        {
            "before": F.length("description"),
            "deleted": F.length("description")
            - F.length(clean_description("description")),
            "keeps_letter": has_letter("description"),
        }
    )
    is_modified = F.col("deleted") > 0
    keeps_letter = F.col("keeps_letter")
    return (
        deduplicate_per_batch(with_text_stats)
        .groupBy("language")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("before").isNull()).alias("missing"),
            F.count_if(~is_modified).alias("untouched"),
            F.count_if(is_modified & ~keeps_letter).alias("emptied"),
            F.count_if(is_modified & keeps_letter).alias("altered"),
            F.coalesce(F.sum("before"), F.lit(0)).alias("chars_before"),
            F.coalesce(F.sum("deleted"), F.lit(0)).alias("chars_deleted"),
        )
    )


def repeat_bias_report(records: DataFrame) -> DataFrame:
    """Compare record-level and repository-level counts and mean stars for each language."""
    repos = records.groupBy("language", "full_name").agg(
        F.count("*").alias("records"),
        exact_sum("stars").alias("star_sum"),
        F.max_by("stars", "batch_time").alias("latest_stars"),
    )
    return repos.groupBy("language").agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("repo_count"),
        safe_mean(F.sum("star_sum"), F.sum("records")).alias("record_mean"),
        safe_mean(exact_sum("latest_stars"), F.count("*")).alias("repo_mean"),
        F.min_by("full_name", F.struct(-F.col("records"), "full_name")).alias(
            "top_repo"
        ),
        F.max("records").alias("top_repo_records"),
    )
