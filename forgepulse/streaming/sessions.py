"""Sessionize repository activity, with either unbounded lateness or finalized sessions.

Spark's session windows cannot emit a session before it is final, and would hold a hot repository's
whole session in one state entry. Instead, new observations are pre-aggregated into time slots as
long as the session gap, and the slots are merged into the stored sessions within that gap. To count
distinct pushes, each push is stored once per session, with a timestamp inside that session.
"""

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.clock import add_seconds, batch_end, seconds_between
from forgepulse.operators.ranking import first_per_key
from forgepulse.sinks.files import append_idempotent
from forgepulse.sources.tables import read_output
from forgepulse.streaming.blocks import (
    BLOCK_KEYS,
    BlockPartitioning,
    plan_block_partitioning,
)
from forgepulse.streaming.job import StreamJob
from forgepulse.streaming.lateness import EventTimeClock
from forgepulse.workspace import broadcast_if_small, materialize

SESSION_SCHEMA = """
    full_name string, first_seen timestamp, last_seen timestamp,
    sightings bigint, push_count bigint, max_stars bigint
"""
SESSION_KEYS = ["full_name", "first_seen", "last_seen"]
PUSH_SCHEMA = "pushed_at timestamp, full_name string, observed_at timestamp"


@dataclass
class _BaseSessionJob(StreamJob):
    """Base class for session jobs. A gap of more than ``gap_seconds`` starts a new session."""

    gap_seconds: int = 300

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.seen = self.output_table(
            "seen", "seq bigint, observed_at timestamp", ["seq"]
        )
        self.pushes = self.output_table(
            "pushes", PUSH_SCHEMA, ["pushed_at", "full_name", "observed_at"]
        )
        self.sessions = self.output_table(
            "sessions", SESSION_SCHEMA, ["last_seen", "full_name"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", "full_name", "observed_at", "pushed_at", "stars")


@dataclass
class ActivitySessions(_BaseSessionJob):
    """Publishes sessions, including open ones, and updates them as late rows extend or merge them.

    Rows are deduplicated against a table of the IDs seen so far. IDs increase as rows are stored,
    so a micro-batch usually reads only the tail of that table.

    New observations are split into runs within each time block. Most runs are complete sessions
    and are written without another shuffle. Only the rest are merged with nearby runs and sessions.
    """

    def publish(self, changes: DataFrame, version: int) -> None:
        blocks = plan_block_partitioning(changes, self.gap_seconds)
        partitioned, bursts = self._unseen(changes, blocks, version)
        # Unlike a checkpoint, a cache preserves partitioning and sort order.
        partitioned.persist(StorageLevel.DISK_ONLY)
        try:
            new_rows = partitioned.drop("block").unionByName(bursts)
            reopened = self._within_reach(new_rows, version)
            runs = materialize(_aggregate_runs(partitioned, self.gap_seconds))
            is_complete = self._is_whole(blocks, new_rows, reopened)
            self.seen.upsert(new_rows, version)
        finally:
            partitioned.unpersist()

        partials = reopened.unionByName(
            runs.where(~is_complete), allowMissingColumns=True
        )
        sessions, pushes = self._extend(partials, bursts, version)
        complete_sessions, complete_pushes = _runs_to_sessions(runs.where(is_complete))
        self.pushes.upsert(pushes.unionByName(complete_pushes), version)
        self.sessions.upsert(
            sessions.unionByName(complete_sessions), version, replacing=reopened
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, df: DataFrame, version: int) -> DataFrame:
        since = add_seconds(F.min("observed_at"), -self.gap_seconds)
        until = add_seconds(F.max("observed_at"), self.gap_seconds)
        time_bounds = df.groupBy("full_name").agg(
            since.alias("since"), until.alias("until")
        )
        is_recent = F.col("last_seen") >= _collect_time_literal(df, since)
        candidates = self.sessions.lookup(
            time_bounds, before=version, where=is_recent
        ).join(time_bounds, "full_name")
        overlapping = candidates.where("last_seen >= since AND first_seen <= until")
        return materialize(overlapping.select(*self.sessions.columns))

    def _unseen(
        self, df: DataFrame, blocks: BlockPartitioning, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate within and across micro-batches; return block-partitioned and burst rows."""
        seen_ids = self.seen.lookup(df, before=version)
        partitioned = blocks.gather(df.join(seen_ids, "seq", "left_anti"))
        bursts = blocks.bursts(df).distinct().join(seen_ids, "seq", "left_anti")
        dedup_keys = [*BLOCK_KEYS, "observed_at", "seq", "pushed_at", "stars"]
        return first_per_key(partitioned, dedup_keys, ["seq"]), materialize(bursts)

    def _is_whole(
        self, blocks: BlockPartitioning, df: DataFrame, reopened: DataFrame
    ) -> Column:
        """Return a predicate for runs that cannot merge with other blocks or stored sessions."""
        if not df.where(F.isnull("observed_at")).isEmpty():
            # A row with a null timestamp joins its repository's first session, in any block.
            return F.lit(False)
        gap = seconds_between(
            _collect_time_literal(reopened, F.max("last_seen")), "first_seen"
        )
        is_after_stored = F.coalesce(gap > self.gap_seconds, F.lit(True))
        return is_after_stored & blocks.is_inside("first_seen", "last_seen")

    def _extend(
        self, summaries: DataFrame, new_rows: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Merge stored sessions, runs and ``new_rows``; return the sessions and new pushes."""
        partials = materialize(_assign_sessions(summaries, new_rows, self.gap_seconds))
        exploded = partials.select(
            *SESSION_KEYS, F.explode("pushes").alias("pushed_at")
        )
        pushes = exploded.distinct()
        stored = self.pushes.lookup(
            exploded.select("pushed_at", "full_name").dropna(), before=version
        )
        is_stored = _is_push_in_session() & (
            F.col("push.pushed_at") == F.col("session.pushed_at")
        )
        new_pushes = pushes.alias("session").join(
            stored.alias("push"), is_stored, "left_anti"
        )
        new_pushes = materialize(
            new_pushes.withColumn("observed_at", F.col("first_seen"))
        )

        deltas = new_pushes.select(*SESSION_KEYS, F.lit(1).alias("push_count"))
        deltas = deltas.unionByName(self._counted_twice(partials, version))
        return (
            _merge_partial_sessions(
                partials.unionByName(deltas, allowMissingColumns=True)
            ),
            new_pushes,
        )

    def _counted_twice(self, partials: DataFrame, version: int) -> DataFrame:
        """Return negative ``push_count`` deltas for pushes double-counted when sessions merge."""
        stored = partials.where(F.isnull("slot_end")).groupBy(*SESSION_KEYS)
        merged = stored.agg(F.count("*").alias("n"), F.sum("push_count").alias("apart"))
        merged = merged.where(F.col("n") > 1)
        since = _collect_time_literal(merged, F.min("first_seen"))
        repo_names = merged.select("full_name")
        pushes = self.pushes.lookup(
            repo_names, before=version, where=F.col("observed_at") >= since
        )
        session_pushes = merged.alias("session").join(
            pushes.alias("push"), _is_push_in_session()
        )
        delta = (F.count_distinct("pushed_at") - F.max("apart")).alias("push_count")
        return session_pushes.groupBy(
            "session.full_name", "first_seen", "last_seen"
        ).agg(delta)


@dataclass
class FinalizedSessions(_BaseSessionJob):
    """Appends each session to ``closed`` once event time passes its end by the gap plus grace.

    A row that is ``grace_seconds`` or more behind an earlier micro-batch is dropped and counted
    in ``clock``. The state holds only open sessions, their pushes and IDs within the grace period.
    """

    grace_seconds: int = 120

    def declare_outputs(self) -> None:
        super().declare_outputs()
        self.clock = EventTimeClock(self, "rows")
        self.closed_path = self.output_path("closed")

    def publish(self, changes: DataFrame, version: int) -> None:
        watermark = add_seconds(self.clock.now(before=version), -self.grace_seconds)
        is_late = F.coalesce(F.col("observed_at") <= watermark, F.lit(False))
        on_time_rows = changes.where(~is_late)
        late_rows = changes.where(is_late).distinct()
        self.clock.advance(
            on_time_rows.union(late_rows), "observed_at", is_late, version
        )
        seen_ids = self.seen.read(before=version)
        new_rows = on_time_rows.join(
            broadcast_if_small(seen_ids.select("seq")), "seq", "left_anti"
        )

        watermark = add_seconds(self.clock.now(), -self.grace_seconds)
        is_open = add_seconds("last_seen", self.gap_seconds) > watermark
        aggregates = materialize(self._tally(new_rows, is_open, version))
        append_idempotent(
            aggregates.where(~is_open).drop("pushed_at"), self.closed_path, version
        )
        all_ids = seen_ids.unionByName(new_rows.select(*self.seen.columns))
        self.seen.rewrite(
            all_ids.where(F.col("observed_at") > watermark).distinct(), version
        )
        open_sessions = aggregates.where(is_open).withColumn(
            "observed_at", F.col("first_seen")
        )
        self.pushes.rewrite(
            open_sessions.dropna(subset="pushed_at").hint("rebalance"), version
        )
        self.sessions.rewrite(_merge_partial_sessions(open_sessions), version)

    def closed_sessions(self) -> DataFrame:
        """Return the finalized sessions, which will not change again."""
        return read_output(self.spark, self.closed_path, SESSION_SCHEMA)

    def result(self) -> DataFrame:
        """Return the closed sessions and the current state of the open ones."""
        return self.closed_sessions().unionByName(self.sessions.read())

    def _tally(self, new_rows: DataFrame, is_open: Column, version: int) -> DataFrame:
        """Merge ``new_rows`` into the stored sessions; open ones get one row per ``pushed_at``."""
        stored_pushes = self.pushes.read(before=version).select(
            "full_name",
            F.col("observed_at").alias("first_seen"),
            F.array("pushed_at").alias("pushes"),
        )
        stored = self.sessions.read(before=version).unionByName(
            stored_pushes, allowMissingColumns=True
        )
        partials = _assign_sessions(stored, new_rows, self.gap_seconds)
        pushes = partials.select(
            "*", F.posexplode_outer("pushes").alias("place", "push")
        )
        observation_count = F.when(F.col("place") > 0, 0).otherwise(F.col("sightings"))
        return pushes.groupBy(
            *SESSION_KEYS, F.when(is_open, F.col("push")).alias("pushed_at")
        ).agg(
            F.sum(observation_count).alias("sightings"),
            F.count_distinct("push").alias("push_count"),
            F.max("max_stars").alias("max_stars"),
        )


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per session."""
    sums = (F.sum(name).alias(name) for name in ("sightings", "push_count"))
    return (
        partials.groupBy(*SESSION_KEYS)
        .agg(*sums, F.max("max_stars").alias("max_stars"))
        .fillna(0)
    )


def _figures(observation_id: Column | str) -> list[Column]:
    """Return the aggregates for a partial session, counting each ``observation_id`` once."""
    return [
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.size(F.collect_set(observation_id)).alias("sightings"),
        F.max("stars").alias("max_stars"),
        F.collect_set("pushed_at").alias("pushes"),
    ]


def _aggregate_runs(partitioned: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each run (the part of a session within one block) to a row with a slot's schema."""
    time_window = Window.partitionBy(*BLOCK_KEYS).orderBy("observed_at")
    gap = seconds_between(F.lag("observed_at").over(time_window), "observed_at")
    observation_id = F.when(F.isnotnull("seq"), F.struct("slot_end", "seq"))
    return (
        partitioned.withColumn("follows_gap", gap > gap_seconds)
        .withColumn("run_no", F.count_if("follows_gap").over(time_window))
        .withColumn("slot_end", batch_end("observed_at", gap_seconds))
        .groupBy(*BLOCK_KEYS, "run_no")
        .agg(F.max("slot_end").alias("slot_end"), *_figures(observation_id))
        .drop("block", "run_no")
    )


def _runs_to_sessions(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert runs that are complete sessions into rows for the sessions and pushes tables."""
    sessions = runs.select(
        *SESSION_KEYS, "sightings", F.size("pushes").alias("push_count"), "max_stars"
    )
    pushes = runs.select(*SESSION_KEYS, F.explode("pushes").alias("pushed_at"))
    return sessions.fillna(0), pushes.withColumn("observed_at", F.col("first_seen"))


def _assign_sessions(
    stored: DataFrame, new_rows: DataFrame, gap_seconds: int
) -> DataFrame:
    """Label stored sessions and the slots of new rows with the bounds of their merged session.

    Each slot counts duplicate rows once and collects its distinct ``pushes``.
    """
    slots = new_rows.groupBy(
        "full_name", batch_end("observed_at", gap_seconds).alias("slot_end")
    ).agg(*_figures("seq"))
    time_window = Window.partitionBy("full_name").orderBy("first_seen", "slot_end")
    previous_end = F.max("last_seen").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("full_name", "session_no")
    return (
        slots.unionByName(stored, allowMissingColumns=True)
        .withColumn(
            "follows_gap", seconds_between(previous_end, "first_seen") > gap_seconds
        )
        .withColumn("session_no", F.count_if("follows_gap").over(time_window))
        .withColumn("first_seen", F.min("first_seen").over(session_window))
        .withColumn("last_seen", F.max("last_seen").over(session_window))
    )


def _is_push_in_session() -> Column:
    """Return the join condition matching a ``push`` row to the ``session`` it was observed in."""
    is_same_repo = F.col("push.full_name") == F.col("session.full_name")
    return is_same_repo & F.col("push.observed_at").between(
        F.col("first_seen"), F.col("last_seen")
    )


def _collect_time_literal(df: DataFrame, time_agg: Column) -> Column:
    """Collect a timestamp aggregate as a literal, so filters on it can be pushed down to scans."""
    return F.timestamp_micros(
        F.lit(df.select(F.unix_micros(time_agg)).first()[0]).cast("bigint")
    )
