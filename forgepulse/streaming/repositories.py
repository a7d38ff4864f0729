"""Streaming jobs for repository metrics: recent pushes, current stats and star milestones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import bitmask_agg, safe_mean
from forgepulse.functions.clock import HOUR, MINUTE, add_seconds, seconds_between
from forgepulse.operators.records import drop_null_language
from forgepulse.operators.repositories import observation_struct
from forgepulse.streaming.job import StreamJob, apply_watermark

STAR_MILESTONES = (10, 100, 1_000, 10_000, 100_000)


@dataclass
class RecentPushes(StreamJob):
    """Counts the distinct repositories that were both observed and pushed in each sliding window.

    Windows are ``minutes`` long and slide by one minute. The state holds one bitmask per repository
    and hour, with one bit per window. Bitmasks are partially aggregated before the shuffle, whereas
    deduplicating rows would send all observations of a hot repository to one task.
    """

    minutes: int = 5
    max_lateness: str | None = None

    def declare_outputs(self) -> None:
        self.masks = self.output_table(
            "masks",
            "hour_start timestamp, full_name string, language string, mask bigint",
            ["hour_start", "full_name", "language"],
        )
        self.counts = self.output_table(
            "pushed_counts",
            "window_end timestamp, language string, pushed_count bigint",
            ["window_end", "language"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build hourly bitmasks, where bit n is the window whose last minute is minute n."""
        pushed_at = F.col("pushed_at")
        window = F.window("observed_at", f"{self.minutes} minutes", "1 minute")
        last_minute = F.pmod(F.unix_seconds("window.end") - MINUTE, HOUR) / MINUTE
        return (
            apply_watermark(
                drop_null_language(stream), "observed_at", self.max_lateness
            )
            .where(
                F.abs(seconds_between(pushed_at, "observed_at")) < self.minutes * MINUTE
            )
            .select(window, "language", "full_name", pushed_at)
            .where(
                (pushed_at >= F.col("window.start")) & (pushed_at < F.col("window.end"))
            )
            .withColumn("last_minute", last_minute)
            .groupBy(
                F.window("window", "1 hour").alias("hour"), "full_name", "language"
            )
            .agg(bitmask_agg("last_minute").alias("mask"))
            .select(
                F.col("hour.start").alias("hour_start"), "full_name", "language", "mask"
            )
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        window_end = add_seconds("hour_start", (F.col("minute") + 1) * MINUTE).alias(
            "window_end"
        )
        deltas = (
            self.masks.signed_changes(changes, version)
            .withColumn(
                "minute", F.explode(F.sequence(F.lit(0), F.lit(HOUR // MINUTE - 1)))
            )
            .where(F.bit_get("mask", "minute") == 1)
            .groupBy(window_end, "language")
            .agg(F.sum("sign").alias("pushed_count"))
        )
        self.masks.upsert(changes, version)
        self.counts.add(deltas.where(F.col("pushed_count") > 0), version)

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class CurrentRepoStats(StreamJob):
    """Maintains totals and mean stars per language from each repository's latest observation.

    When a repository changes, its stored row is retracted from the totals and the new one added.
    """

    def declare_outputs(self) -> None:
        self.repos = self.output_table(
            "repos", "full_name string, language string, stars bigint", ["full_name"]
        )
        self.figures = self.output_table(
            "figures",
            "language string, repo_count bigint, star_sum bigint",
            ["language"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        latest = F.max(observation_struct("language", "stars")).alias("latest")
        repos = drop_null_language(stream).groupBy("full_name").agg(latest)
        return repos.select("full_name", "latest.language", "latest.stars")

    def publish(self, changes: DataFrame, version: int) -> None:
        sign = F.col("sign")
        deltas = (
            self.repos.signed_changes(changes, version)
            .groupBy("language")
            .agg(
                F.sum(sign).alias("repo_count"),
                F.sum(sign * F.col("stars")).alias("star_sum"),
            )
        )
        self.repos.upsert(changes, version)
        self.figures.add(deltas, version)

    def result(self) -> DataFrame:
        metrics = self.figures.read().where(F.col("repo_count") > 0)
        return metrics.withColumn("star_average", safe_mean("star_sum", "repo_count"))


@dataclass
class StarMilestones(StreamJob):
    """Emits one alert when a repository first reaches a star milestone that it started below.

    The state holds each repository's first observation and its first at or above each milestone.
    A late row can change an alert's time, or change the baseline and so emit or retract an alert.
    """

    milestones: Sequence[int] = STAR_MILESTONES

    def declare_outputs(self) -> None:
        schema = """
            full_name string, milestone bigint, reached_at timestamp, stars bigint, is_alert boolean
        """
        self.crossings = self.output_table(
            "milestones", schema, ["full_name", "milestone"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        observation = observation_struct("stars")
        stars = F.col("stars")
        milestone_aggs = [
            F.struct(
                F.lit(m).alias("milestone"),
                F.min(F.when(stars >= m, observation)).alias("at"),
            )
            for m in self.milestones
        ]
        return (
            stream.groupBy("full_name")
            .agg(
                F.min(observation).alias("first"),
                F.array(*milestone_aggs).alias("reached"),
            )
            .select("full_name", "first", F.inline("reached"))
            .where(F.col("at").isNotNull())
            .select(
                "full_name",
                "milestone",
                F.col("at.observed_at").alias("reached_at"),
                "at.stars",
                (F.col("first.stars") < F.col("milestone")).alias("is_alert"),
            )
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        self.crossings.upsert(changes, version)

    def result(self) -> DataFrame:
        return self.crossings.read().where("is_alert").drop("is_alert")
