"""Collector jobs that turn raw search responses into observations, records and the line feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.config import PAGE_SIZE, POLLS_PER_EPOCH
from forgepulse.functions.clock import utc_date
from forgepulse.maintenance.archive import DailyArchive
from forgepulse.operators import feeds, records
from forgepulse.plans.inputs import load_collected_records
from forgepulse.sinks import files
from forgepulse.sources import lines, pages
from forgepulse.sources.tables import read_table
from forgepulse.workspace import new_scratch_dir


def parse_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw search responses into one typed row per listed repository."""
    return pages.parse_search_pages(read_table(spark, data_dir, "search_pages")).select(
        "poll_id",
        "query_language",
        "position",
        "observed_at",
        "full_name",
        "language",
        "stars",
        "pushed_at",
        "description",
    )


def carry_forward_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each request with the last successful page and report its staleness."""
    return feeds.forward_fill_pages(read_table(spark, data_dir, "search_pages"))


def latest_per_feed(
    spark: SparkSession, data_dir: str, n: int = PAGE_SIZE
) -> DataFrame:
    """Keep the ``n`` most recently pushed items per poll and feed, matching the search query."""
    return records.latest_per_feed(read_table(spark, data_dir, "observations"), n)


def collect_pages_to_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    polls_per_epoch: int = POLLS_PER_EPOCH,
) -> DataFrame:
    """Convert search responses to the line feed, write it as text and return the numbered lines.

    A late-arriving page can shift every later epoch, so a rerun overwrites the job's entire
    ``feed=lines`` partition. The write is skipped if the lines are unchanged.
    """
    feed_lines = feeds.collect_lines(
        read_table(spark, data_dir, "search_pages"), polls_per_epoch
    )
    output_dir = output_dir or new_scratch_dir(spark, "lines")
    if not files.contains_exact_lines(f"{output_dir}/feed=lines", feed_lines):
        files.write_lines(
            feed_lines.withColumn("feed", F.lit("lines")), output_dir, "feed", "line_no"
        )
    return feed_lines


def write_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the collected records as text partitioned by poll date, then read the lines back."""
    output_dir = output_dir or new_scratch_dir(spark, "lines")
    dated_records = load_collected_records(spark, data_dir).withColumn(
        "poll_date", utc_date("observed_at")
    )
    files.write_lines(lines.encode_lines(dated_records), output_dir, "poll_date")
    return lines.read_lines(spark, output_dir).select("value")


def backfill_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Backfill the daily observation and record tables and return summary metrics of the records.

    If ``days`` is given, only those partitions are overwritten. Otherwise the whole archive is
    rebuilt, then its latest day is reprocessed to pick up pages that arrived during the rebuild.
    """
    archive = DailyArchive(spark, output_dir or new_scratch_dir(spark, "archive"))
    if not days:
        archive.rebuild(read_table(spark, data_dir, "search_pages"))
        days = archive.newest_days(1)
    for day in days:
        archive.rebuild(read_table(spark, data_dir, "search_pages"), day)
    return archive.record_figures()
