"""Individual steps of the collector and word count pipelines, for row-level debugging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.functions import clock, text
from forgepulse.operators import records, words
from forgepulse.plans.inputs import load_collected_records, load_received_records
from forgepulse.sources import lines
from forgepulse.sources.tables import read_table


def order_by_pushed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank observations within each poll by push time, which decides the duplicate to keep."""
    return records.order_by_pushed(read_table(spark, data_dir, "observations"))


def drop_null_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop observations with a null language."""
    return records.drop_null_language(read_table(spark, data_dir, "observations"))


def dedup_in_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first observation per repository and batch, before cleaning."""
    return records.deduplicate_per_batch(read_table(spark, data_dir, "observations"))


def default_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's description, replacing nulls with the placeholder."""
    description_col = text.fill_missing_description("description").alias("description")
    return read_table(spark, data_dir, "observations").select("seq", description_col)


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's description before and after cleaning."""
    cleaned_col = text.clean_description("description").alias("cleaned")
    return read_table(spark, data_dir, "observations").select(
        "seq", "description", cleaned_col
    )


def project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the record columns that are sent downstream to the analysis job."""
    return records.project_records(load_collected_records(spark, data_dir))


def encode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record as a comma-separated line."""
    return lines.encode_lines(project_records(spark, data_dir))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to a batch based on its arrival time."""
    lines_df = read_table(spark, data_dir, "wire_lines")
    return records.assign_batches(
        lines_df.select("line_id", "received_at"), "received_at"
    )


def batch_time_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct batch in the line feed with its label for the chart's time axis."""
    batches_df = assign_batches(spark, data_dir).select("batch_time").distinct()
    return batches_df.withColumn("time_label", clock.batch_time_label("batch_time"))


def filter_languages(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Filter valid lines to the languages included in the word count."""
    filtered_df = records.filter_languages(
        load_received_records(spark, data_dir), languages
    )
    return filtered_df.select("line_id", "language", "description")


def drop_blank_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of tracked languages, dropping those with a blank description."""
    return words.drop_blank_descriptions(filter_languages(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the non-blank descriptions on spaces into one row per token."""
    return words.tokenize(drop_blank_descriptions(spark, data_dir))


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty tokens, leaving the words to be counted."""
    return words.drop_empty_tokens(tokenize(spark, data_dir))
