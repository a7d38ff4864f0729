"""Observation and record tables rebuilt from search responses, partitioned by UTC date."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.clock import utc_date
from forgepulse.operators.records import collect_records, item_order
from forgepulse.sinks.files import replace_partitions
from forgepulse.sources.pages import is_complete_item, parse_search_pages
from forgepulse.sources.tables import read_output

ITEM_SCHEMA = """
    poll_id bigint, query_language string, position bigint, observed_at timestamp,
    full_name string, language string, stars bigint, pushed_at timestamp, description string,
    record_date date
"""


class DailyArchive:
    """Both tables under one path. No batch spans midnight, so daily partitions are independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.observations_path = f"{path}/observations"
        self.records_path = f"{path}/records"

    def observations(self) -> DataFrame:
        """Read all items parsed from valid pages."""
        return read_output(self.spark, self.observations_path, ITEM_SCHEMA)

    def records(self) -> DataFrame:
        """Read the cleaned records: the first item per repository and batch."""
        return read_output(
            self.spark, self.records_path, f"batch_time timestamp, {ITEM_SCHEMA}"
        )

    def rebuild(self, pages: DataFrame, day: date | None = None) -> None:
        """Overwrite the partition for ``day``, or for every day in ``pages``, in both tables."""
        if day is not None:
            start = datetime.combine(day, time.min, UTC)
            observed_at = F.col("observed_at")
            pages = pages.where(
                (observed_at >= start) & (observed_at < start + timedelta(days=1))
            )
        items = parse_search_pages(pages).withColumn(
            "record_date", utc_date("observed_at")
        )
        replace_partitions(items, self.observations_path, "record_date")

        stored = self.observations().where(is_complete_item())
        if day is not None:
            stored = stored.where(F.col("record_date") == day)
        replace_partitions(
            collect_records(stored, item_order()), self.records_path, "record_date"
        )

    def newest_days(self, n: int) -> list[date]:
        """Return the latest ``n`` dates that have observations."""
        days = self.observations().select("record_date").distinct()
        return [row.record_date for row in days.orderBy(F.desc("record_date")).take(n)]

    def record_figures(self) -> DataFrame:
        """Compute summary metrics for the record table per day and language."""
        return (
            self.records()
            .groupBy("record_date", "language")
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct("full_name").alias("repo_count"),
                F.sum("stars").alias("star_sum"),
                F.sum(F.length("description")).alias("description_chars"),
            )
        )
