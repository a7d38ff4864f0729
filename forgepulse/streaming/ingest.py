"""Streaming jobs that ingest raw text lines, observations and posted results into typed tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import TRACKED_LANGUAGES, build_result_formats
from forgepulse.functions.aggregates import exact_sum
from forgepulse.operators.records import (
    clean_records,
    drop_null_language,
    observation_order,
)
from forgepulse.sinks.files import append_idempotent
from forgepulse.sources.lines import decode_lines, invalid_lines, valid_lines
from forgepulse.sources.posts import parse_valid_posts
from forgepulse.sources.tables import read_output
from forgepulse.streaming.job import StreamJob, batch_window, apply_watermark


@dataclass
class LineIngest(StreamJob):
    """Appends valid lines to a typed table and malformed lines, unchanged, to a quarantine table."""

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.table_path = self.output_path("lines")
        self.quarantine_path = self.output_path("quarantine")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("received_at", "value")

    def publish(self, changes: DataFrame, version: int) -> None:
        append_idempotent(valid_lines(changes), self.table_path, version)
        append_idempotent(invalid_lines(changes), self.quarantine_path, version)

    def typed_lines(self) -> DataFrame:
        """Return the valid lines ingested so far."""
        schema = (
            "received_at timestamp, language string, stars bigint, description string"
        )
        return read_output(self.spark, self.table_path, schema)

    def quarantined_lines(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return read_output(
            self.spark, self.quarantine_path, "received_at timestamp, value string"
        )

    def result(self) -> DataFrame:
        """Summarize both outputs by language (the first field); ``star_sum`` is null on overflow."""
        rejected = decode_lines(self.quarantined_lines()).select("language")
        lines = self.typed_lines().unionByName(rejected, allowMissingColumns=True)
        metrics = lines.groupBy("language").agg(
            F.count("stars").alias("valid_lines"),
            F.count_if(F.col("stars").isNull()).alias("invalid_lines"),
            exact_sum("stars").alias("star_sum"),
            F.sum(F.length("description")).alias("description_chars"),
        )
        return metrics.fillna(0).withColumn(
            "star_sum", F.col("star_sum").try_cast("bigint")
        )


@dataclass
class RecordCollector(StreamJob):
    """Maintains the records table: each repository's first observation per batch, cleaned.

    A record is published immediately and replaced if an earlier observation arrives late.
    """

    max_lateness: str | None = None

    def declare_outputs(self) -> None:
        schema = """
            batch_time timestamp, full_name string, seq bigint, observed_at timestamp,
            language string, stars bigint, description string
        """
        self.records = self.output_table("records", schema, ["batch_time", "full_name"])

    def transform(self, stream: DataFrame) -> DataFrame:
        observations = apply_watermark(
            drop_null_language(stream), "observed_at", self.max_lateness
        )
        row = F.struct("seq", "observed_at", "language", "stars", "description")
        first_observations = observations.groupBy(
            "full_name", batch_window("observed_at")
        ).agg(F.min_by(row, F.struct(*observation_order())).alias("first"))
        batch_time = F.col("window.end").alias("batch_time")
        return clean_records(
            first_observations.select(batch_time, "full_name", "first.*")
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        self.records.upsert(changes, version)

    def result(self) -> DataFrame:
        return self.records.read()


@dataclass
class PostReceiver(StreamJob):
    """Stores the latest valid post for each result. Invalid and superseded posts are ignored."""

    languages: Sequence[str] = TRACKED_LANGUAGES

    def declare_outputs(self) -> None:
        schema = """
            result_name string, post_id bigint, posted_at timestamp, payload string,
            entry_count bigint
        """
        self.store = self.output_table("posts", schema, ["result_name"])

    def transform(self, stream: DataFrame) -> DataFrame:
        post = F.struct(
            "posted_at", "post_id", "payload", F.size("labels").alias("entry_count")
        )
        valid_posts = parse_valid_posts(stream, build_result_formats(self.languages))
        posts = valid_posts.select("result_name", post.alias("post"))
        latest_posts = posts.groupBy("result_name").agg(F.max("post").alias("post"))
        return latest_posts.select("result_name", "post.*")

    def publish(self, changes: DataFrame, version: int) -> None:
        self.store.upsert(changes, version)

    def result(self) -> DataFrame:
        return self.store.read()
