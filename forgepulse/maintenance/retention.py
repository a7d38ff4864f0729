"""A line store that retains the latest day in full and rolls earlier days up into summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import exact_sum
from forgepulse.functions.clock import utc_date
from forgepulse.functions.text import split_words
from forgepulse.operators.words import (
    select_record_counts,
    top_words,
    format_top_words,
    select_word_counts,
)
from forgepulse.sinks.keyed_table import KeyedTable

LINE_SCHEMA = (
    "day date, line_id bigint, language string, stars bigint, description string"
)
SUMMARY_SCHEMA = """
    day date, language string, word string, uses bigint, star_sum decimal(38,0), last_id bigint
"""
SUMMARY_KEYS = ["day", "language", "word"]


class LineStore:
    """The ``lines`` and ``summaries`` tables under one path.

    A daily summary holds per-word counts, plus a null-word row with the line count and star sum,
    so all-time metrics stay exact. Expiry writes both tables with the same version, summaries
    first. If it is interrupted, the next call completes it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.lines = KeyedTable(spark, f"{path}/lines", LINE_SCHEMA, ["day", "line_id"])
        self.summaries = KeyedTable(
            spark, f"{path}/summaries", SUMMARY_SCHEMA, SUMMARY_KEYS
        )

    def add(self, records: DataFrame) -> None:
        """Upsert the valid lines past the ``line_id`` watermark. Ids increase in arrival order."""
        if self._is_half_expired():
            self.expire()
        expired_ids = self.summaries.read().where(F.isnull("word")).select("last_id")
        watermark = (
            expired_ids.union(self.lines.read().select("line_id"))
            .agg(F.max("last_id"))
            .first()[0]
        )
        new_records = (
            records
            if watermark is None
            else records.where(F.col("line_id") > watermark)
        )
        if not new_records.isEmpty():
            self.lines.upsert(
                new_records.withColumn("day", utc_date("received_at")),
                self.lines.next_version(),
            )

    def expire(self) -> None:
        """Merge the lines before the latest day into the summaries, then delete those lines."""
        stored = self.lines.read()
        version = self.lines.next_version()
        is_expired = _is_before_latest_day(stored)
        if not stored.where(is_expired).isEmpty():
            self.summaries.merge(
                _summarise_lines(stored.where(is_expired)), version, _merge_summaries
            )
            self.lines.rewrite(stored.where(~is_expired), version)

    def figures(self) -> DataFrame:
        """Return all-time ``language, expired_lines, kept_lines, star_average, top_words``."""
        retained = self.lines.read()
        if self._is_half_expired():
            retained = retained.where(~_is_before_latest_day(retained))
        expired = self.summaries.read().withColumn("expired_lines", F.col("uses"))
        combined = expired.unionByName(
            _summarise_lines(retained).withColumn("expired_lines", F.lit(0))
        )
        sums = (
            F.sum(name).alias(name) for name in ("uses", "star_sum", "expired_lines")
        )
        totals = combined.groupBy("language", "word").agg(*sums)
        top_word_lists = format_top_words(top_words(select_word_counts(totals)))
        return (
            select_record_counts(totals)
            .join(top_word_lists, "language", "left")
            .select(
                "language",
                "expired_lines",
                (F.col("repo_count") - F.col("expired_lines")).alias("kept_lines"),
                "star_average",
                F.coalesce("top_words", F.lit("")).alias("top_words"),
            )
        )

    def _is_half_expired(self) -> bool:
        return self.summaries.newest_version() == self.lines.next_version()


def _is_before_latest_day(lines: DataFrame) -> Column:
    return F.col("day") < F.lit(lines.select(F.max("day")).first()[0]).cast("date")


def _summarise_lines(lines: DataFrame) -> DataFrame:
    word_or_null = F.explode(F.array_append(split_words("description"), F.lit(None)))
    return (
        lines.withColumn("word", word_or_null)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.count("*").alias("uses"),
            exact_sum(F.when(F.isnull("word"), F.col("stars"))).alias("star_sum"),
            F.max("line_id").alias("last_id"),
        )
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("uses", "star_sum"))
    return summaries.groupBy(*SUMMARY_KEYS).agg(
        *sums, F.max("last_id").alias("last_id")
    )
