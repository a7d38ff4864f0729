"""Streaming jobs that count lines and detect gaps in the line feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import BATCH_SECONDS, TRACKED_LANGUAGES
from forgepulse.functions.clock import add_seconds, batch_end, seconds_between
from forgepulse.operators.records import parse_line_records
from forgepulse.operators.series import (
    BATCH_KEYS,
    batch_counts,
    build_count_history,
    running_counts,
)
from forgepulse.sources.lines import valid_lines
from forgepulse.sources.tables import build_stream_reader
from forgepulse.streaming.job import StreamJob, batch_window, apply_watermark
from forgepulse.streaming.lateness import EventTimeClock

# 9999-12-31 in epoch seconds, the sentinel end time of an ongoing gap.
MAX_EPOCH_SECONDS = 253_402_214_400
TOTAL_SCHEMA = "language string, repo_count bigint"
COUNT_SCHEMA = "batch_time timestamp, language string, repo_count bigint"


@dataclass
class RunningTotals(StreamJob):
    """Maintains a running count of valid lines per language."""

    def declare_outputs(self) -> None:
        self.totals = self.output_table("totals", TOTAL_SCHEMA, ["language"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return running_counts(valid_lines(stream))

    def publish(self, changes: DataFrame, version: int) -> None:
        self.totals.upsert(changes, version)

    def result(self) -> DataFrame:
        return self.totals.read()


@dataclass
class TotalsHistory(StreamJob):
    """Publishes each language's count and cumulative total for every batch.

    A late line changes the totals of all later batches, so the history is recomputed from
    the earliest batch affected by each micro-batch.
    """

    def declare_outputs(self) -> None:
        schema = "batch_time timestamp, language string, batch_count bigint, repo_count bigint"
        self.counts = self.output_table("counts", COUNT_SCHEMA, BATCH_KEYS)
        self.totals = self.output_table("totals", TOTAL_SCHEMA, ["language"])
        self.history = self.output_table("history", schema, BATCH_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return batch_counts(parse_line_records(stream))

    def publish(self, changes: DataFrame, version: int) -> None:
        signed_changes = self.counts.signed_changes(changes, version)
        deltas = signed_changes.withColumn(
            "repo_count", F.col("sign") * F.col("repo_count")
        )
        self.counts.upsert(changes, version)
        self.totals.add(deltas, version)
        min_batch_seconds = changes.select(F.min(F.unix_seconds("batch_time"))).first()[
            0
        ]
        # Collapse earlier history into one baseline batch: the totals minus the later batches.
        baseline_time = F.timestamp_seconds(F.lit(min_batch_seconds - BATCH_SECONDS))
        later_counts = self.counts.read().where(F.col("batch_time") > baseline_time)
        baseline_counts = (
            self.totals.read()
            .union(later_counts.select("language", -F.col("repo_count")))
            .groupBy(baseline_time.alias("batch_time"), "language")
            .agg(F.sum("repo_count").alias("repo_count"))
        )
        counts = later_counts.unionByName(
            baseline_counts.where(F.col("repo_count") > 0)
        )
        self.history.upsert(
            build_count_history(counts).where(F.col("batch_time") > baseline_time),
            version,
        )

    def result(self) -> DataFrame:
        return self.history.read()


@dataclass
class FinalizedBatchCounts(StreamJob):
    """Counts lines per batch with bounded state, appending each batch once when it closes.

    A batch closes when event time is ``grace_seconds`` past its end. Its state is then evicted,
    and any late lines for it are dropped. ``clock`` tracks the number of dropped lines; Spark's
    own late-row metric is unsuitable because it is measured after lines are aggregated.
    """

    grace_seconds: int = 120

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.counts = self.output_table("counts", COUNT_SCHEMA, BATCH_KEYS)
        self.clock = EventTimeClock(self, "lines")
        self.ticks_path = self.output_path("ticks")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit counts for closed batches, plus every line's event time for counting late lines.

        Ticks are heartbeat rows with no language. They advance the watermark and are not counted.
        """
        tick_glob = f"{self.ticks_path}/*.parquet"
        ticks = (
            build_stream_reader(self.spark)
            .schema("received_at timestamp")
            .parquet(tick_glob)
        )
        lines = valid_lines(stream).select("received_at", "language")
        events = lines.unionByName(ticks, allowMissingColumns=True)
        counts = (
            events.withWatermark("received_at", f"{self.grace_seconds} seconds")
            .groupBy(batch_window("received_at"), "language")
            .agg(F.count("language").alias("repo_count"))
        )
        closed_batches = counts.where(F.col("repo_count") > 0).select(
            F.col("window.end").alias("batch_time"), "language", "repo_count"
        )
        return closed_batches.unionByName(events, allowMissingColumns=True)

    def publish(self, changes: DataFrame, version: int) -> None:
        closed_batches = changes.where(F.col("repo_count").isNotNull())
        if not closed_batches.isEmpty():
            self.counts.upsert(closed_batches, version)
        # Spark drops late rows using the watermark that the previous micro-batch ran with.
        watermark = add_seconds(self.clock.now(before=version - 1), -self.grace_seconds)
        is_closed = batch_end("received_at", BATCH_SECONDS) <= watermark
        self.clock.advance(
            changes, "received_at", is_closed & F.isnotnull("language"), version
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def close_batches(self, lines: DataFrame) -> None:
        """Write a tick so the next trigger closes every batch of ``lines``, once the feed ends."""
        closing_time = add_seconds(
            F.max("received_at"), BATCH_SECONDS + self.grace_seconds
        )
        tick = lines.select(closing_time.alias("received_at")).dropna()
        tick.write.mode("append").parquet(self.ticks_path)


@dataclass
class SilenceAlerts(StreamJob):
    """Reports every gap longer than ``seconds`` in a tracked language's lines.

    Such a gap cannot fit inside a slot of that length, so only each slot's first and last timestamps
    are stored, regardless of volume. Alerts invalidated by late lines are retracted.
    """

    languages: Sequence[str] = TRACKED_LANGUAGES
    seconds: int = BATCH_SECONDS
    max_lateness: str | None = None

    def declare_outputs(self) -> None:
        self.slots = self.output_table(
            "slots",
            "slot timestamp, language string, first_at timestamp, last_at timestamp",
            ["slot", "language"],
        )
        schema = """
            until timestamp, language string, silent_from timestamp, resumed_at timestamp,
            silent_seconds double
        """
        self.alerts = self.output_table("alerts", schema, ["until", "language"])

    def transform(self, stream: DataFrame) -> DataFrame:
        """Aggregate by slot and language. Untracked languages map to null and only advance time."""
        lines = apply_watermark(valid_lines(stream), "received_at", self.max_lateness)
        tracked_language = F.when(
            F.col("language").isin(*self.languages), F.col("language")
        )
        return (
            lines.groupBy(
                batch_window("received_at", self.seconds),
                tracked_language.alias("language"),
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
            )
            .withColumn("slot", F.col("window.start"))
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        self.slots.upsert(changes, version)
        earliest_slot = F.timestamp_seconds(
            F.lit(changes.select(F.min(F.unix_seconds("slot"))).first()[0])
        )
        lookback_start = add_seconds(earliest_slot, -self.seconds)
        is_affected = F.col("until") >= earliest_slot
        stale_alerts = self.alerts.read(before=version).where(is_affected)
        # A language's last line before the lookback window is the start of one of its stored gaps.
        gap_start = F.col("silent_from")
        seed_slots = stale_alerts.where(gap_start < lookback_start).select(
            gap_start, "language", gap_start, gap_start
        )
        slots = (
            self.slots.read().where(F.col("slot") >= lookback_start).union(seed_slots)
        )
        self.alerts.upsert(
            self._silences(slots).where(is_affected), version, replacing=stale_alerts
        )

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .where(F.col("silent_seconds") > self.seconds)
            .drop("until")
        )

    def _silences(self, slots: DataFrame) -> DataFrame:
        """Return gaps after these slots that exceed ``seconds``, plus ongoing gaps of any length."""
        max_event_time = slots.select(F.max("last_at")).scalar()
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("language").orderBy("slot")
        )
        gap_seconds = seconds_between(
            "silent_from", F.coalesce("resumed_at", max_event_time)
        )
        gap_end = F.coalesce(
            "resumed_at", F.timestamp_seconds(F.lit(MAX_EPOCH_SECONDS))
        )
        return (
            slots.where(F.col("language").isNotNull())
            .withColumns({"silent_from": F.col("last_at"), "resumed_at": resumed_at})
            .withColumns({"silent_seconds": gap_seconds, "until": gap_end})
            .where((F.col("silent_seconds") > self.seconds) | F.isnull("resumed_at"))
        )
