"""Batch, deduplicate and clean raw repository observations into records for analysis."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import (
    BATCH_SECONDS,
    FEED_LANGUAGE_ORDER,
    PAGE_SIZE,
    TRACKED_LANGUAGES,
)
from forgepulse.functions.clock import batch_end
from forgepulse.functions.text import clean_description, fill_missing_description
from forgepulse.operators.ranking import (
    first_per_key,
    first_per_key_salted,
    add_row_numbers,
    top_k,
)
from forgepulse.sources.lines import valid_lines
from forgepulse.workspace import broadcast_if_small, unbuffered_task_count

MAX_SORT_POSITION = 2**63 - 1
ROWS_PER_TASK = 1_000_000


def assign_batches(
    df: DataFrame, time_col: str, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Add ``batch_time``, the end of the tumbling window that contains ``time_col``."""
    return df.withColumn("batch_time", batch_end(time_col, seconds))


def drop_null_language(observations: DataFrame) -> DataFrame:
    """Drop observations whose language is null."""
    return observations.where(F.col("language").isNotNull())


def filter_languages(
    df: DataFrame, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Keep exact ``languages`` matches. Deduplicate first, or a different duplicate may be kept."""
    return df.where(F.col("language").isin(list(languages)))


def deduplicate_observations(observations: DataFrame, *columns: str) -> DataFrame:
    """Select ``seq`` and the given columns, dropping duplicate deliveries of an observation."""
    return observations.select("seq", *columns).distinct()


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union separately ingested feeds. Duplicates are kept, and ``seq`` preserves the order."""
    return reduce(DataFrame.unionByName, feeds)


def pushed_at_desc_key() -> Column:
    """Return an ascending sort key that puts the latest ``pushed_at`` first and nulls last."""
    return F.coalesce(-F.unix_micros("pushed_at"), F.lit(MAX_SORT_POSITION))


def observation_order() -> list[Column]:
    """Return sort keys for the order in which the collector processes stored observations."""
    return [F.col("poll_id"), pushed_at_desc_key(), F.col("seq")]


def item_order(feeds: Sequence[str] = FEED_LANGUAGE_ORDER) -> list[Column]:
    """Return the collector's sort keys for page items. Unknown feeds sort last, by name."""
    feed_position = F.nullif(
        F.array_position(F.lit(list(feeds)), F.col("query_language")), F.lit(0)
    )
    feed_order = [
        F.coalesce(feed_position, F.lit(MAX_SORT_POSITION)),
        F.col("query_language"),
    ]
    return [F.col("poll_id"), pushed_at_desc_key(), *feed_order, F.col("position")]


def deduplicate_per_batch(
    observations: DataFrame,
    order: Sequence[Column] | None = None,
    seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Keep the first observation of each repository in each batch, across all feeds.

    Rows with a null language are dropped first, so they cannot displace a valid duplicate. Small
    inputs are sorted in their input partitions. Large inputs are first repartitioned by repository
    and batch into partitions of bounded size, which also spreads out a very active repository.
    Hot keys within a single batch are split further.
    """
    spark = observations.sparkSession
    keys = ["full_name", "batch_time"]
    batched_df = assign_batches(
        drop_null_language(observations), "observed_at", seconds
    )
    order = order or observation_order()
    row_count = observations.count()
    num_partitions = unbuffered_task_count(spark, row_count)
    if num_partitions > spark.sparkContext.defaultParallelism:
        return first_per_key_salted(batched_df, keys, order, row_count, num_partitions)
    return first_per_key(batched_df, keys, order)


def clean_records(observations: DataFrame) -> DataFrame:
    """Fill missing descriptions and sanitize them for the line feed format."""
    cleaned_description = clean_description(fill_missing_description("description"))
    return observations.withColumn("description", cleaned_description)


def collect_records(
    observations: DataFrame, order: Sequence[Column] | None = None
) -> DataFrame:
    """Return one record per repository and batch, with a cleaned description."""
    return clean_records(deduplicate_per_batch(observations, order))


def project_records(records: DataFrame) -> DataFrame:
    """Select the columns sent to the analysis job, along with the observation time."""
    return records.select("observed_at", "language", "stars", "description")


def parse_line_records(lines: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Parse valid lines into records for the analysis job, batched by ``received_at``."""
    return assign_batches(valid_lines(lines), "received_at", seconds)


def get_latest_per_repo(observations: DataFrame) -> DataFrame:
    """Return the latest observation with a non-null language for each repository."""
    newest_first = [F.desc("observed_at"), F.desc("seq")]
    return first_per_key(drop_null_language(observations), ["full_name"], newest_first)


def latest_per_feed(observations: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return the ``n`` most recently pushed items per feed and poll, with their ``feed_rank``."""
    page_keys = ["poll_id", "query_language"]
    items_df = deduplicate_observations(
        observations, *page_keys, "full_name", "pushed_at"
    )
    ranked_df = top_k(
        items_df, page_keys, [F.desc_nulls_last("pushed_at"), "seq"], n, "feed_rank"
    )
    return ranked_df.select(*page_keys, "feed_rank", "seq", "full_name", "pushed_at")


def order_by_pushed(
    observations: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Rank the items of each poll by latest push as ``poll_rank``, breaking ties by ``seq``.

    Each poll is ranked in a single task unless it has more than ``rows_per_task`` rows.
    """
    items_df = deduplicate_observations(
        observations, "poll_id", "full_name", "pushed_at"
    )
    order = [F.desc_nulls_last("pushed_at"), "seq"]
    poll_sizes_df = observations.groupBy("poll_id").count()
    oversized_polls_df = broadcast_if_small(
        poll_sizes_df.where(F.col("count") > rows_per_task).select("poll_id")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("poll_id").orderBy(*order))
        .cast("bigint")
    )
    ranked_df = items_df.join(oversized_polls_df, "poll_id", "left_anti").withColumn(
        "poll_rank", rank
    )
    if not oversized_polls_df.isEmpty():
        skewed_df = items_df.join(oversized_polls_df, "poll_id", "left_semi")
        ranked_df = ranked_df.unionByName(
            add_row_numbers(skewed_df, order, "poll_rank", ["poll_id"])
        )
    return ranked_df.select("poll_id", "poll_rank", "seq", "full_name", "pushed_at")
