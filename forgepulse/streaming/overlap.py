"""Detect repositories that appear in two feeds at about the same time.

A stream self-join would pair every observation of a hot repository with all nearby observations.
Instead, each feed's observations in a time slot are aggregated into one interval, and each
observation is checked against the other feeds' intervals in its own and the two adjacent slots.
Observations with no other feed in those slots are filtered out first, during deduplication.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import BATCH_SECONDS
from forgepulse.functions.clock import add_seconds, floor_time
from forgepulse.operators.ranking import first_per_key
from forgepulse.streaming.blocks import BLOCK_KEYS, plan_block_partitioning
from forgepulse.streaming.job import StreamJob
from forgepulse.workspace import materialize

OBSERVATION_SCHEMA = """
    slot timestamp, full_name string, seq bigint, query_language string, observed_at timestamp
"""
MATCH_SCHEMA = """
    full_name string, query_language string, other_feed string,
    matched_rows bigint, first_matched timestamp, last_matched timestamp
"""
MATCH_KEYS = ["full_name", "query_language", "other_feed"]


@dataclass
class CrossFeedOverlap(StreamJob):
    """Counts each feed's observations that have a match in another feed within ``seconds``.

    Observations are kept in a table rather than the state store, so an arbitrarily late row can
    be matched by reading only the surrounding slots.
    """

    seconds: int = BATCH_SECONDS

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.sightings = self.output_table(
            "sightings", OBSERVATION_SCHEMA, ["slot", "full_name", "seq"]
        )
        self.matches = self.output_table("matches", MATCH_SCHEMA, MATCH_KEYS)

    def transform(self, stream: DataFrame) -> DataFrame:
        with_slot = stream.withColumn("slot", floor_time("observed_at", self.seconds))
        return with_slot.select(*self.sightings.columns)

    def publish(self, changes: DataFrame, version: int) -> None:
        """Add the matches created by this micro-batch, for both new and stored observations."""
        # A new observation can match a row one slot away, which may already match two slots away.
        offsets = F.explode(
            F.lit([step * self.seconds for step in range(-2, 3)])
        ).alias("step")
        expanded = changes.select("slot", "full_name").distinct().select("*", offsets)
        lookup_keys = expanded.select(
            add_seconds("slot", F.col("step")).alias("slot"), "full_name"
        )
        neighbours = materialize(self.sightings.lookup(lookup_keys, before=version))
        flagged = materialize(_flag_match_candidates(neighbours, changes, self.seconds))
        self.sightings.upsert(flagged.where("is_new"), version)
        current = find_cross_feed_matches(flagged.where("may_match"), self.seconds)
        previous = find_cross_feed_matches(neighbours, self.seconds)
        signed = current.unionByName(
            previous.withColumn("matched_rows", -F.col("matched_rows"))
        )
        deltas = _aggregate_matches(signed).where(F.col("matched_rows") > 0)
        self.matches.merge(deltas, version, _aggregate_matches)

    def result(self) -> DataFrame:
        return self.matches.read()


def find_cross_feed_matches(observations: DataFrame, seconds: int) -> DataFrame:
    """Count matches in deduplicated rows whose ``slot`` is their time floored to ``seconds``."""
    keys = ["full_name", "slot", "query_language"]
    event_time = F.col("observed_at")
    # Observations share their poll's timestamp, so even a burst aggregates to only a few rows.
    timestamp_counts = observations.groupBy(*keys, event_time).count()
    interval = F.struct(
        F.col("query_language").alias("feed"),
        add_seconds(F.min(event_time), -seconds).alias("start"),
        add_seconds(F.max(event_time), seconds).alias("end"),
    )
    # Replicate each interval to adjacent slots, so no task receives a repository's full history.
    slot_intervals = (
        timestamp_counts.groupBy(*keys)
        .agg(interval.alias("span"))
        .withColumn("step", F.explode(F.lit([-seconds, 0, seconds])))
        .groupBy("full_name", add_seconds("slot", F.col("step")).alias("slot"))
        .agg(F.collect_list("span").alias("spans"))
    )

    def is_match(other: Column) -> Column:
        return (other.feed != F.col("query_language")) & event_time.between(
            other.start, other.end
        )

    return (
        timestamp_counts.join(slot_intervals, ["full_name", "slot"])
        .withColumn(
            "other_feed", F.explode(F.array_distinct(F.filter("spans", is_match).feed))
        )
        .groupBy(*MATCH_KEYS)
        .agg(
            F.sum("count").alias("matched_rows"),
            F.min(event_time).alias("first_matched"),
            F.max(event_time).alias("last_matched"),
        )
    )


def _flag_match_candidates(
    stored_df: DataFrame, new_df: DataFrame, seconds: int
) -> DataFrame:
    """Deduplicate observations and add the flags ``is_new`` (in ``new_df``) and ``may_match``.

    A row may match if its own and the two adjacent slots contain multiple feeds, or if its task
    does not see all of those slots, as happens at block boundaries and in bursts.
    """
    combined = stored_df.withColumn("is_new", F.lit(False))
    combined = combined.unionByName(new_df.withColumn("is_new", F.lit(True))).drop(
        "slot"
    )
    blocks = plan_block_partitioning(combined, seconds)
    slot = floor_time("observed_at", seconds)
    dedup_keys = ["seq", "query_language", "observed_at"]

    # Both windows share a key prefix, so they need only one sort.
    partitioned = blocks.gather(combined).withColumn("second", F.unix_seconds(slot))
    partitioned = first_per_key(
        partitioned, [*BLOCK_KEYS, "second", *dedup_keys], [F.desc("is_new")]
    )
    window = (
        Window.partitionBy(*BLOCK_KEYS)
        .orderBy("second")
        .rangeBetween(-seconds, seconds)
    )
    feeds_differ = F.min("query_language").over(window) != F.max("query_language").over(
        window
    )
    may_match = feeds_differ | ~blocks.is_inside("observed_at", "observed_at")
    flagged = partitioned.select(
        "full_name", *dedup_keys, "is_new", may_match.alias("may_match")
    )

    bursts = (
        blocks.bursts(combined)
        .groupBy("full_name", *dedup_keys)
        .agg(F.max("is_new").alias("is_new"))
    )
    return flagged.unionByName(bursts.withColumn("may_match", F.lit(True))).withColumn(
        "slot", slot
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*MATCH_KEYS).agg(
        F.sum("matched_rows").alias("matched_rows"),
        F.min("first_matched").alias("first_matched"),
        F.max("last_matched").alias("last_matched"),
    )
