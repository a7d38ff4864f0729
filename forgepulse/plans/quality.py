"""Data quality reports on feed reliability and on how ingestion affects the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.operators import audits, feeds, series
from forgepulse.plans.inputs import load_collected_records
from forgepulse.sources.tables import read_table


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, rejected and malformed search responses per hour and feed."""
    return feeds.feed_health(read_table(spark, data_dir, "search_pages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive failed requests per feed, with its start and recovery times."""
    return feeds.find_feed_outages(read_table(spark, data_dir, "search_pages"))


def feed_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each page with the previous one to check whether polling is frequent enough."""
    return feeds.feed_turnover(read_table(spark, data_dir, "search_pages"))


def feed_language_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the language distribution of each search term's results, flagging mismatches."""
    tracked_df = read_table(spark, data_dir, "tracked_languages")
    return audits.feed_language_matrix(
        read_table(spark, data_dir, "observations"), tracked_df
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by outcome: exact duplicate, null language, already seen, or retained."""
    return audits.ingest_funnel(read_table(spark, data_dir, "observations"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late observations arrive, to help choose a stream's allowed lateness."""
    return audits.late_arrival_report(read_table(spark, data_dir, "observations"))


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much description text cleaning removes before word counting, per language."""
    return audits.cleaning_loss(read_table(spark, data_dir, "observations"))


def headroom_vs_pushed(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Evaluate the charted headroom as a proxy for the actual number of recent pushes."""
    return series.headroom_vs_pushed(
        read_table(spark, data_dir, "observations"), languages
    )


def repeat_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how recounting repositories across batches inflates totals and biases mean stars."""
    return audits.repeat_bias_report(load_collected_records(spark, data_dir))
