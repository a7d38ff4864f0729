"""Operators on feed pages: forward-filling failed requests, emitting lines and quality metrics.

The feed key has low cardinality, so nothing here sorts a whole feed in one task; see ``scans``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import POLLS_PER_EPOCH
from forgepulse.functions.clock import hour_start, seconds_between
from forgepulse.operators.ranking import first_per_key
from forgepulse.operators.records import clean_records, item_order
from forgepulse.operators.scans import (
    BlockedOrder,
    build_balanced_order,
    add_running_aggregates,
)
from forgepulse.sources.lines import encode_lines
from forgepulse.sources.pages import (
    PAGE_COLUMNS,
    parse_distinct_pages,
    explode_items,
    is_complete_item,
)
from forgepulse.workspace import broadcast_if_small, materialize

FEED_KEYS = ["query_language"]
# Sufficient for counting and comparing pages, and much faster to parse than the full item schema.
NAME_ONLY_SCHEMA = "full_name string"


def _item_count() -> Column:
    """Return the number of items in a parsed page, or null if the request failed."""
    return F.array_size("items").alias("item_count")


def _get_page_sizes(pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages with their ``item_count``."""
    return materialize(
        parse_distinct_pages(pages, _item_count(), item_fields=NAME_ONLY_SCHEMA)
    )


def _with_last_successful_page(
    page_sizes_df: DataFrame, poll_order: BlockedOrder
) -> DataFrame:
    """Add ``source``, the feed's latest successful page at or before the current one."""
    page = F.struct("poll_id", "observed_at", "item_count")
    successful_page = F.when(F.col("item_count").isNotNull(), page)
    return add_running_aggregates(
        page_sizes_df, poll_order, F.max, {"source": successful_page}, FEED_KEYS
    )


def forward_fill_pages(pages: DataFrame) -> DataFrame:
    """Map each page to its feed's last successful page, and report how stale that page is."""
    filled_df = _with_last_successful_page(
        _get_page_sizes(pages), build_balanced_order(pages, "poll_id")
    )
    return filled_df.select(
        "poll_id",
        "query_language",
        F.col("source.poll_id").alias("source_poll_id"),
        F.coalesce(F.col("source.poll_id") < F.col("poll_id"), F.lit(False)).alias(
            "is_carried"
        ),
        F.coalesce("source.item_count", F.lit(0)).cast("bigint").alias("item_count"),
        seconds_between("source.observed_at", "observed_at").alias("stale_seconds"),
    )


def assign_epochs(
    pages: DataFrame,
    poll_order: BlockedOrder,
    polls_per_epoch: int,
    poll_offset: int = 0,
) -> DataFrame:
    """Return ``poll_id, epoch`` for each poll in ``pages``, given ``poll_offset`` earlier polls."""
    polls_df = add_running_aggregates(
        pages.select("poll_id").distinct(), poll_order, F.sum, {"poll_no": F.lit(1)}
    )
    epoch = F.floor((F.col("poll_no") + poll_offset - 1) / polls_per_epoch)
    return polls_df.select("poll_id", epoch.alias("epoch"))


def with_item_counts(parsed_df: DataFrame) -> DataFrame:
    """Replace each page's items with ``item_count`` and materialize the result for cheap reuse."""
    return materialize(parsed_df.select(*PAGE_COLUMNS, _item_count()))


def deduplicate_items_per_epoch(
    parsed_df: DataFrame,
    page_sizes_df: DataFrame,
    epochs_df: DataFrame,
    poll_order: BlockedOrder,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the first item per repository and epoch, with its encoded line as ``value``.

    A failed request reuses its feed's last successful page in ``parsed_df``, even if that poll is
    not in ``epochs_df``. Source pages are resolved on ``page_sizes_df``, the output of
    ``with_item_counts``, and the items are joined afterwards. An epoch has only a few pages, which
    go to one partition before being exploded, so individual items are never shuffled. If
    ``num_partitions`` is set, the ``task`` column of ``epochs_df`` is the partition ID. Otherwise
    Spark range-partitions by epoch, which runs the join a second time for sampling.
    """
    epoch_keys = ["task", "epoch"] if num_partitions else ["epoch"]
    # Reusing a page within an epoch only produces duplicates, so keep just its first use.
    first_uses_df = (
        _with_last_successful_page(page_sizes_df, poll_order)
        .join(epochs_df, "poll_id")
        .groupBy(
            *epoch_keys,
            "query_language",
            F.col("source.poll_id").alias("source_poll_id")
        )
        .agg(F.min("poll_id").alias("poll_id"))
    )
    page_items_df = parsed_df.select(
        "query_language", F.col("poll_id").alias("source_poll_id"), "items"
    )
    joined_df = first_uses_df.join(page_items_df, ["query_language", "source_poll_id"])
    partitioned_df = (
        joined_df.repartitionById(num_partitions, "task")
        if num_partitions
        else joined_df.repartitionByRange("epoch")
    )
    items_df = explode_items(partitioned_df)
    deduplicated_df = first_per_key(
        items_df.where(is_complete_item()), ["full_name", *epoch_keys], item_order()
    )
    return encode_lines(clean_records(deduplicated_df)).drop("source_poll_id")


def collect_lines(
    pages: DataFrame, polls_per_epoch: int = POLLS_PER_EPOCH
) -> DataFrame:
    """Return the lines emitted by the collector as ``line_no, poll_id, value``.

    Each repository is emitted once per epoch of ``polls_per_epoch`` polls. Lines are numbered
    within their epoch, so only the per-epoch line counts are summed across partitions.
    """
    parsed_df = materialize(parse_distinct_pages(pages, "items"))
    poll_order = build_balanced_order(pages, "poll_id")
    epochs_df = assign_epochs(pages, poll_order, polls_per_epoch)
    lines_df = deduplicate_items_per_epoch(
        parsed_df, with_item_counts(parsed_df), epochs_df, poll_order
    )
    row_number = F.row_number().over(Window.partitionBy("epoch").orderBy(*item_order()))
    numbered_df = materialize(
        lines_df.select("epoch", row_number.alias("place"), "poll_id", "value")
    )
    epoch_sizes_df = numbered_df.groupBy("epoch").agg(
        F.min("poll_id").alias("poll_id"), F.count("*").alias("n")
    )
    cumulative_df = add_running_aggregates(
        materialize(epoch_sizes_df), poll_order, F.sum, {"last_line": F.col("n")}
    )
    offsets_df = broadcast_if_small(
        cumulative_df.selectExpr("epoch", "last_line - n AS lines_before")
    )
    joined_df = numbered_df.join(offsets_df, "epoch")
    return joined_df.selectExpr("lines_before + place AS line_no", "poll_id", "value")


def feed_health(pages: DataFrame) -> DataFrame:
    """Count successful, refused and unparseable pages per hour and feed, with item statistics."""
    item_count = F.col("item_count")
    is_readable = F.col("is_readable")
    parsed_df = parse_distinct_pages(
        pages, is_readable, "is_incomplete", _item_count(), item_fields=NAME_ONLY_SCHEMA
    )
    return parsed_df.groupBy(
        hour_start("observed_at").alias("hour_start"), *FEED_KEYS
    ).agg(
        F.count("*").alias("page_count"),
        F.count(item_count).alias("good_pages"),
        F.count_if(is_readable & item_count.isNull()).alias("refused_pages"),
        F.count_if(~is_readable).alias("unreadable_pages"),
        F.count_if(item_count == 0).alias("empty_pages"),
        F.count_if(item_count.isNotNull() & F.col("is_incomplete")).alias(
            "incomplete_pages"
        ),
        F.coalesce(F.sum(item_count), F.lit(0)).alias("item_count"),
    )


def find_feed_outages(pages: DataFrame) -> DataFrame:
    """Find each run of consecutive failed requests per feed, with its start and recovery times.

    The failed pages of a run and the successful page that ends it share the same previous
    successful page, which serves as the grouping key.
    """
    is_successful = F.col("item_count").isNotNull()
    streaks_df = add_running_aggregates(
        _get_page_sizes(pages),
        build_balanced_order(pages, "poll_id"),
        F.max,
        {"previous_good": F.when(is_successful, F.col("poll_id"))},
        FEED_KEYS,
        include_own=False,
    )
    failed_poll_id = F.when(~is_successful, F.col("poll_id"))
    outages_df = streaks_df.groupBy(*FEED_KEYS, "previous_good").agg(
        F.min(failed_poll_id).alias("first_poll_id"),
        F.max(failed_poll_id).alias("last_poll_id"),
        F.count(failed_poll_id).alias("failed_pages"),
        F.min_by("observed_at", "poll_id").alias("started_at"),
        F.max(F.when(is_successful, F.col("observed_at"))).alias("recovered_at"),
    )
    return outages_df.where(F.col("failed_pages") > 0).drop("previous_good")


def feed_turnover(pages: DataFrame) -> DataFrame:
    """Count retained, new and removed repositories between a feed's consecutive successful pages.

    If two pages do not overlap, repositories that appeared between the polls may have been missed.
    """
    repo_names = F.array_distinct(F.array_compact(F.col("items.full_name"))).alias(
        "names"
    )
    parsed_df = parse_distinct_pages(pages, repo_names, item_fields=NAME_ONLY_SCHEMA)
    successful_df = materialize(parsed_df.where(F.col("names").isNotNull()))
    with_previous_df = add_running_aggregates(
        successful_df,
        build_balanced_order(pages, "poll_id"),
        F.max,
        {"previous": F.struct("poll_id", "names")},
        FEED_KEYS,
        include_own=False,
    )
    current_count = F.size("names")
    previous_count = F.size("previous.names")
    overlap_count = F.size(F.array_intersect("names", "previous.names")).cast("bigint")
    return with_previous_df.where(F.col("previous").isNotNull()).select(
        "poll_id",
        "query_language",
        F.col("previous.poll_id").alias("previous_poll_id"),
        overlap_count.alias("kept_repos"),
        (current_count - overlap_count).alias("new_repos"),
        (previous_count - overlap_count).alias("gone_repos"),
        ((overlap_count == 0) & (current_count > 0) & (previous_count > 0)).alias(
            "may_have_missed"
        ),
    )
