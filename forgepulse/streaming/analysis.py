"""Streaming job that updates analysis results from the line feed and posts them to the dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.config import (
    ACTIVITY,
    CHART_POINTS,
    CONSOLE_ROWS,
    DEFAULT_TOP_K,
    STARS,
    TOTALS,
    TRACKED_LANGUAGES,
    build_result_formats,
    word_results,
)
from forgepulse.functions.aggregates import safe_mean
from forgepulse.functions.text import map_lookup, split_words
from forgepulse.operators.payloads import build_result_payloads
from forgepulse.operators.ranking import add_row_numbers, top_k
from forgepulse.operators.records import parse_line_records
from forgepulse.operators.series import (
    BATCH_KEYS,
    headroom,
    get_latest_batch_times,
    aggregate_star_metrics,
)
from forgepulse.sinks.console import print_rows
from forgepulse.sinks.files import append_idempotent
from forgepulse.sources.tables import SCHEMAS, read_output
from forgepulse.streaming.job import StreamJob

ENTRY_SCHEMA = "result_name string, label string, value double"
ENTRY_KEYS = ["result_name", "label"]
BATCH_SCHEMA = (
    "batch_time timestamp, language string, repo_count bigint, star_sum decimal(38,0)"
)
POST_IDS_PER_VERSION = 2**20


@dataclass
class LineAnalysis(StreamJob):
    """Publishes totals, activity, mean stars and per-language word counts as named results.

    Each micro-batch upserts only the changed entries into ``results``. The top rows of each result
    are written to ``heads`` and to the console. They are derived from the previous top rows and the
    changes, so updating them never scans the full vocabulary. The same results are appended as JSON
    documents to ``result_posts.parquet``, so the output directory can serve as the data directory
    for the dashboard jobs.

    Spark's state store holds only totals and word counts. Metrics for the few batches on the chart
    are stored in ``batches``. A batch that leaves the chart never reappears, so it is evicted.
    """

    languages: Sequence[str] = TRACKED_LANGUAGES

    def declare_outputs(self) -> None:
        self.results = self.output_table(
            "results", ENTRY_SCHEMA, ENTRY_KEYS, ["result_name"]
        )
        self.heads = self.output_table(
            "heads", f"{ENTRY_SCHEMA}, position bigint", ["result_name", "position"]
        )
        self.batches = self.output_table("batches", BATCH_SCHEMA, BATCH_KEYS)
        self.posts_path = self.output_path("result_posts.parquet")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the updated running counts with each line's ``batch_time, language, stars``."""
        records = parse_line_records(stream)
        result_names = {
            language: result.name
            for language, result in word_results(self.languages).items()
        }
        words = F.when(
            F.col("language").isin(list(result_names)), split_words("description")
        )
        labels = F.array_prepend(F.coalesce(words, F.array()), F.col("language"))
        entries = records.select(
            "language", F.posexplode(labels).alias("index", "label")
        )
        result_name = F.when(F.col("index") == 0, TOTALS.name).otherwise(
            map_lookup("language", result_names)
        )
        counts = entries.groupBy(result_name.alias("result_name"), "label")
        counts = counts.agg(F.count("*").cast("double").alias("value"))
        return counts.unionByName(
            records.select(*BATCH_KEYS, "stars"), allowMissingColumns=True
        )

    def publish(self, changes: DataFrame, version: int) -> None:
        counts = changes.where(F.isnotnull("result_name")).select(*self.results.columns)
        latest_batch_time = self._update_batches(
            changes.where(F.isnull("result_name")), version
        )
        metrics = {
            ACTIVITY.name: headroom(F.col("repo_count")),
            STARS.name: F.col("star_average"),
        }
        metric_map = F.create_map(
            *(arg for name, value in metrics.items() for arg in (F.lit(name), value))
        )
        latest_metrics = self.batch_figures().where(
            F.col("batch_time") == latest_batch_time
        )
        latest_metrics = latest_metrics.select(
            F.col("language").alias("label"),
            F.explode(metric_map).alias("result_name", "value"),
        )
        stale_metrics = self.results.read(before=version).where(
            F.col("result_name").isin(*metrics)
        )
        self.results.upsert(
            counts.unionByName(latest_metrics), version, replacing=stale_metrics
        )
        self._update_heads(counts, version)
        self._post(latest_batch_time, version)
        self._print_heads()

    def result(self, name: str | None = None) -> DataFrame:
        """Return all entries of one or all results. Stars are unranked, so their position is null."""
        entries = self.results.read()
        if name is not None:
            entries = entries.where(F.col("result_name") == name)
        ranked = add_row_numbers(entries, _display_order(), "position", ["result_name"])
        has_order = F.col("result_name") != STARS.name
        return ranked.withColumn("position", F.when(has_order, F.col("position")))

    def totals(self) -> DataFrame:
        """Return the running totals as ``language, repo_count``."""
        entries = self.results.read().where(F.col("result_name") == TOTALS.name)
        return entries.select("label", F.col("value").cast("bigint")).toDF(
            "language", "repo_count"
        )

    def batch_figures(self) -> DataFrame:
        """Return ``repo_count`` and ``star_average`` per language for each batch on the chart."""
        return self.batches.read().withColumn(
            "star_average", safe_mean("star_sum", "repo_count")
        )

    def word_lists(self) -> DataFrame:
        """Return each language's top words as ``language, word_rank, word, word_count``."""
        language_by_result = {
            result.name: language
            for language, result in word_results(self.languages).items()
        }
        top_words = self.heads.read().where(_is_word_list())
        columns = (
            map_lookup("result_name", language_by_result),
            "position",
            "label",
            F.col("value").cast("bigint"),
        )
        return top_words.select(*columns).toDF(
            "language", "word_rank", "word", "word_count"
        )

    def posts(self) -> DataFrame:
        """Return all documents posted so far, with the ``result_posts`` schema."""
        return read_output(self.spark, self.posts_path, SCHEMAS["result_posts"])

    def _update_batches(self, lines: DataFrame, version: int) -> Column:
        """Merge the lines into the charted batches' metrics and return the latest batch time."""
        new_metrics = aggregate_star_metrics(lines, *BATCH_KEYS).select(
            *self.batches.columns
        )
        combined = self.batches.read(before=version).unionByName(new_metrics)
        chart_times = get_latest_batch_times(combined, CHART_POINTS)
        sums = (F.sum(name).alias(name) for name in ("repo_count", "star_sum"))
        recent = combined.where(F.col("batch_time") >= chart_times[0])
        self.batches.rewrite(recent.groupBy(*BATCH_KEYS).agg(*sums), version)
        return chart_times[-1]

    def _update_heads(self, counts: DataFrame, version: int) -> None:
        combined = self.heads.read(before=version).drop("position").unionByName(counts)
        # Word counts only increase, so an unchanged word outside the top rows cannot move up.
        words = (
            combined.where(_is_word_list())
            .groupBy(*ENTRY_KEYS)
            .agg(F.max("value").alias("value"))
        )
        candidates = self.results.read().where(~_is_word_list()).unionByName(words)
        top_rows = top_k(
            candidates, ["result_name"], _display_order(), CONSOLE_ROWS, "position"
        )
        is_shown = ~_is_word_list() | (F.col("position") <= DEFAULT_TOP_K)
        self.heads.rewrite(top_rows.where(is_shown), version)

    def _post(self, latest_batch_time: Column, version: int) -> None:
        """Append posts stamped with their batch time, so late-data corrections supersede them."""
        totals, top_words = (
            df.withColumn("batch_time", latest_batch_time)
            for df in (self.totals(), self.word_lists())
        )
        documents = build_result_payloads(
            totals, self.batch_figures(), top_words, self.languages
        )
        # Only two documents per charted batch and one per other result, so one task can assign IDs.
        sorted_documents = documents.repartition(1).sortWithinPartitions(
            "batch_time", "result_name"
        )
        post_id = F.monotonically_increasing_id() + version * POST_IDS_PER_VERSION
        posts = sorted_documents.select(
            post_id.alias("post_id"), "*"
        ).withColumnRenamed("batch_time", "posted_at")
        append_idempotent(posts, self.posts_path, version)

    def _print_heads(self) -> None:
        top_rows = sorted(self.heads.read().collect(), key=lambda row: row.position)
        for result in build_result_formats(self.languages):
            rows = [row for row in top_rows if row.result_name == result.name]
            print_rows(result.name, rows, ["label", "value"])


def _is_word_list() -> Column:
    return ~F.col("result_name").isin(TOTALS.name, ACTIVITY.name, STARS.name)


def _display_order() -> list[Column]:
    """Return sort keys: word counts descending, other results ascending, ties broken by label."""
    value = F.col("value")
    return [F.when(_is_word_list(), -value).otherwise(value), F.col("label")]
