"""Streaming jobs for cumulative, sliding-window and approximate counts of description words."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import DEFAULT_TOP_K, TRACKED_LANGUAGES
from forgepulse.operators.words import (
    count_words,
    merge_top_words,
    top_words,
    explode_words,
)
from forgepulse.sources.lines import valid_lines
from forgepulse.streaming.job import StreamJob, apply_watermark


@dataclass
class RunningWordCounts(StreamJob):
    """Maintains cumulative word counts; each micro-batch upserts only the words it contains."""

    languages: Sequence[str] = TRACKED_LANGUAGES

    def declare_outputs(self) -> None:
        schema = """
            language string, word string, word_count bigint,
            first_seen timestamp, last_seen timestamp
        """
        self.counts = self.output_table("word_counts", schema, ["language", "word"])

    def transform(self, stream: DataFrame) -> DataFrame:
        occurrences = explode_words(valid_lines(stream), self.languages)
        return occurrences.groupBy("language", "word").agg(
            F.count("*").alias("word_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        self.counts.upsert(changes, version)

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class SlidingTopWords(StreamJob):
    """Maintains the top ``k`` words per language and sliding window.

    A window's ranking is computed from its previous ranking and the updated counts. Rankings never
    shrink, so upserting by rank fully replaces the previous one.
    """

    languages: Sequence[str] = TRACKED_LANGUAGES
    length: str = "10 minutes"
    slide: str = "5 minutes"
    k: int = DEFAULT_TOP_K
    max_lateness: str | None = None

    def declare_outputs(self) -> None:
        schema = """
            window_end timestamp, language string, word_rank bigint, word string, word_count bigint
        """
        self.lists = self.output_table(
            "top_words", schema, ["window_end", "language", "word_rank"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = apply_watermark(valid_lines(stream), "received_at", self.max_lateness)
        window = F.window("received_at", self.length, self.slide)
        counts = count_words(lines, self.languages, [window])
        return counts.withColumn("window_end", F.col("window.end")).drop("window")

    def publish(self, changes: DataFrame, version: int) -> None:
        batch_top_words = top_words(changes, self.k, ["window_end"])
        candidates = self.lists.lookup(changes, before=version).unionByName(
            batch_top_words
        )
        self.lists.upsert(merge_top_words(candidates, self.k, ["window_end"]), version)

    def result(self) -> DataFrame:
        return self.lists.read()


@dataclass
class FrequentWords(StreamJob):
    """Finds words with a frequency of at least ``min_share``, using a fixed-size sketch per language.

    The frequent-items sketch tracks at least ``counters`` words. Regardless of arrival order, its
    error is at most about ``2.6 / counters`` of the language's total word count.
    """

    languages: Sequence[str] = TRACKED_LANGUAGES
    min_share: float = 0.004
    counters: int = 6000

    def declare_outputs(self) -> None:
        self.summaries = self.output_table(
            "frequent_words",
            "language string, total_words bigint, words array<struct<item string, count bigint>>",
            ["language"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Request twice as many words as can reach min_share, to allow for the sketch's error.
        k = min(self.counters, math.ceil(2 / self.min_share))
        top_k = F.call_function(
            "approx_top_k", F.col("word"), F.lit(k), F.lit(self.counters)
        )
        return (
            explode_words(valid_lines(stream), self.languages)
            .groupBy("language")
            .agg(F.count("*").alias("total_words"), top_k.alias("words"))
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        self.summaries.upsert(changes, version)

    def result(self) -> DataFrame:
        estimate_cols = F.inline("words").alias("word", "word_estimate")
        estimates = self.summaries.read().select(
            "language", estimate_cols, "total_words"
        )
        return estimates.where(
            F.col("word_estimate") >= self.min_share * F.col("total_words")
        )
