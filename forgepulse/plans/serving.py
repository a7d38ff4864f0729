"""Jobs that build dashboard data and reports from posted results or directly from source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.config import CHART_POINTS, TOTALS, TRACKED_LANGUAGES
from forgepulse.operators import dashboard, displays, payloads, series, words
from forgepulse.plans.inputs import load_collected_records, load_received_records
from forgepulse.sinks import console, files
from forgepulse.sources import posts
from forgepulse.sources.tables import read_table
from forgepulse.workspace import new_scratch_dir, materialize


def serve_dashboard(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Build all dashboard panels: totals, activity chart, mean stars bar chart and top words."""
    return dashboard.build_dashboard_panels(
        read_table(spark, data_dir, "result_posts"), languages
    )


def dashboard_state_per_load(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Return the totals and their staleness as of each page load, or the first missing result."""
    loads_df, posts_df = (
        read_table(spark, data_dir, name)
        for name in ("dashboard_loads", "result_posts")
    )
    return dashboard.get_dashboard_state_per_load(loads_df, posts_df, languages)


def totals_across_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counter resets caused by producer restarts and sum the runs into lifetime totals."""
    return dashboard.compute_totals_across_restarts(
        read_table(spark, data_dir, "result_posts")
    )


def unpack_posted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the log of posted results into a long-format table of labels and values."""
    return posts.unpack_posts(read_table(spark, data_dir, "result_posts"))


def from_column_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all parseable totals posts, skipping validation to expose misaligned arrays."""
    posts_df = read_table(spark, data_dir, "result_posts")
    payloads_df = posts_df.where(F.col("result_name") == TOTALS.name).select(
        "post_id", "payload"
    )
    column_types = {TOTALS.label_key: "string", TOTALS.value_key: TOTALS.value_type}
    return posts.from_column_json(payloads_df, column_types)


def to_column_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each language's current top words as one column-oriented JSON document."""
    top_words_df = words.top_words(
        words.count_words(load_received_records(spark, data_dir))
    )
    columns = {"word": F.col("word"), "count": F.col("word_count")}
    return payloads.to_column_json(top_words_df, columns, ["word_rank"], ["language"])


def zero_fill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled total for every tracked language, defaulting to 0 if it has no data."""
    totals_df = series.running_counts(load_received_records(spark, data_dir))
    return displays.zero_fill_totals(
        totals_df, read_table(spark, data_dir, "tracked_languages")
    )


def label_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled mean stars for the bar chart, omitting tracked languages with no data."""
    metrics_df = series.aggregate_star_metrics(
        load_received_records(spark, data_dir), "language"
    )
    tracked_df = read_table(spark, data_dir, "tracked_languages")
    return displays.label_languages(
        metrics_df.select("language", "star_average"), tracked_df
    )


def pivot_series(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Pivot the full activity time series to one row per batch and one column per language."""
    return displays.pivot_series(
        series.batch_counts(load_received_records(spark, data_dir)), languages
    )


def trailing_points(
    spark: SparkSession, data_dir: str, n: int = CHART_POINTS
) -> DataFrame:
    """Return line chart data: recent pushes per tracked language in the latest ``n`` batches."""
    tracked_df = read_table(spark, data_dir, "tracked_languages")
    return displays.trailing_points(
        read_table(spark, data_dir, "observations"), tracked_df, n
    )


def word_count_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked language's top words as an array and as a word-to-count map."""
    tracked_df = read_table(spark, data_dir, "tracked_languages")
    records_df = load_received_records(spark, data_dir).join(
        tracked_df, "language", "left_semi"
    )
    top_words_df = words.top_words(words.count_words(records_df, languages=None))
    return displays.label_languages(words.word_count_map(top_words_df), tracked_df)


def console_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a timestamp and the first totals in ascending order, and return the printed rows."""
    totals_df = series.running_counts(load_received_records(spark, data_dir))
    return console.console_report(totals_df, TOTALS.name, ["repo_count", "language"])


def summary_report(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Build the run summary from the lines received by the analysis job."""
    return displays.build_summary_report(
        load_received_records(spark, data_dir), "received_at", languages
    )


def run_summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Write a run's time range, counts, mean stars and top words to a single text file."""
    records_df = load_collected_records(spark, data_dir)
    report_df = materialize(
        displays.build_summary_report(records_df, "observed_at", languages)
    )
    # The report has only two lines per language plus a header, so coalesce(1) is safe.
    lines_df = report_df.coalesce(1).withColumns(
        {"report": F.lit("summary"), "value": F.col("line")}
    )
    files.write_lines(
        lines_df, output_dir or new_scratch_dir(spark, "report"), "report", "line_no"
    )
    return report_df
