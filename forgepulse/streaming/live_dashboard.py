"""End-to-end streaming pipeline from search responses to dashboard metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.operators.displays import create_language_df
from forgepulse.operators.ranking import first_per_key
from forgepulse.operators.records import clean_records, filter_languages, item_order
from forgepulse.operators.words import (
    merge_top_words,
    select_record_counts,
    count_records_and_words,
    top_words,
    format_top_words,
    select_word_counts,
)
from forgepulse.streaming.job import StreamJob
from forgepulse.streaming.push_chart import PushChart, extract_batched_items

RECORD_SCHEMA = """
    batch_time timestamp, full_name string, language string, stars bigint, description string,
    poll_id bigint, pushed_at timestamp, query_language string, position bigint
"""
RECORD_KEYS = ["batch_time", "full_name"]
COUNT_SCHEMA = "language string, word string, uses bigint, star_sum decimal(38,0)"
TOP_WORDS_SCHEMA = "language string, word_rank bigint, word string, word_count bigint"
METRICS_SCHEMA = """
    language string, repo_count bigint, star_average double, pushed_count bigint, top_words string
"""


@dataclass
class LiveDashboard(StreamJob):
    """Maintains cumulative totals, mean stars and top words, and the ``chart`` of recent pushes.

    The job does not use Spark's state store: items are deduplicated against the stored records of
    their batches, keeping the first observation. If a late page replaces a record, the old record
    is retracted from the counts, so the metrics stay exact without a full recomputation.
    """

    languages: Sequence[str] = TRACKED_LANGUAGES

    output_mode = "append"

    def declare_outputs(self) -> None:
        self.records = self.output_table("records", RECORD_SCHEMA, RECORD_KEYS)
        self.tallies = self.output_table("tallies", COUNT_SCHEMA, ["language", "word"])
        self.leaders = self.output_table(
            "leaders", TOP_WORDS_SCHEMA, ["language", "word_rank"]
        )
        self.figures = self.output_table("figures", METRICS_SCHEMA, ["language"])
        self.chart = PushChart(self)

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_batched_items(stream).select(*self.records.columns)

    def publish(self, changes: DataFrame, version: int) -> None:
        def deduplicate(items: DataFrame) -> DataFrame:
            return first_per_key(items, RECORD_KEYS, item_order())

        new_records = clean_records(
            deduplicate(changes.where(F.isnotnull("full_name")))
        )
        self.records.merge(new_records, version, deduplicate)
        signed_changes = filter_languages(self.records.newest_changes(), self.languages)
        self.tallies.add(
            count_records_and_words(signed_changes, self.languages, "sign"), version
        )
        self._update_leaders(version)
        self.chart.update(
            changes, create_language_df(self.spark, self.languages), version
        )
        self.figures.rewrite(self._figures(), version)

    def result(self) -> DataFrame:
        """Return one row of metrics per language, including languages with no records yet."""
        languages = create_language_df(self.spark, self.languages).select("language")
        metrics = languages.join(self.figures.read(), "language", "left")
        return metrics.fillna({"repo_count": 0, "pushed_count": 0, "top_words": ""})

    def _update_leaders(self, version: int) -> None:
        """Update the top words by ranking the previous ones with the words whose counts changed.

        Any other word can enter the list only if a top word's count decreased. Only in that case
        is the language's full vocabulary re-ranked.
        """
        previous = self.leaders.read(before=version)
        changed = self.tallies.newest_rows()
        decreased = previous.join(changed, ["language", "word"]).where(
            "uses < word_count"
        )
        stale_languages = [
            row.language for row in decreased.select("language").distinct().collect()
        ]
        candidates = previous.unionByName(top_words(select_word_counts(changed)))
        merged = merge_top_words(
            candidates.where(~F.col("language").isin(stale_languages))
        )
        reranked = top_words(
            select_word_counts(filter_languages(self.tallies.read(), stale_languages))
        )
        self.leaders.rewrite(merged.unionByName(reranked), version)

    def _figures(self) -> DataFrame:
        latest_pushed_count = F.max_by("pushed_count", "point_no").alias("pushed_count")
        metric_dfs = (
            select_record_counts(self.tallies.read()),
            self.chart.points.read().groupBy("language").agg(latest_pushed_count),
            format_top_words(self.leaders.read()),
        )
        metrics = create_language_df(self.spark, self.languages)
        for metric_df in metric_dfs:
            metrics = metrics.join(metric_df, "language", "left")
        return metrics
