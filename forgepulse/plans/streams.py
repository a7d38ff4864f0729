"""Streaming jobs, each of which reads one input table incrementally.

Common options:

* ``output_dir`` and ``state_dir``: the output and checkpoint locations. A run with the same
  directories resumes where the previous one stopped.
* ``interval``: the micro-batch trigger interval. If set, the job runs indefinitely. Otherwise it
  processes all available input and returns its published output.
* ``max_lateness`` (windowed jobs only): the allowed lateness. Older windows are evicted to bound
  the state size. If unset, rows are included no matter how late they arrive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import POLLS_PER_EPOCH, TRACKED_LANGUAGES
from forgepulse.sources.lines import read_lines, stream_lines
from forgepulse.sources.tables import read_table, stream_table
from forgepulse.streaming.analysis import LineAnalysis
from forgepulse.streaming.chain import DashboardPipeline
from forgepulse.streaming.collector import LineCollector
from forgepulse.streaming.counts import (
    FinalizedBatchCounts,
    RunningTotals,
    SilenceAlerts,
    TotalsHistory,
)
from forgepulse.streaming.ingest import LineIngest, PostReceiver, RecordCollector
from forgepulse.streaming.live_dashboard import LiveDashboard
from forgepulse.streaming.overlap import CrossFeedOverlap
from forgepulse.streaming.push_chart import LivePushChart
from forgepulse.streaming.repositories import (
    CurrentRepoStats,
    RecentPushes,
    StarMilestones,
)
from forgepulse.streaming.sessions import ActivitySessions, FinalizedSessions
from forgepulse.streaming.words import FrequentWords, RunningWordCounts, SlidingTopWords


def stream_pages_to_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    polls_per_epoch: int = POLLS_PER_EPOCH,
) -> DataFrame:
    """Run the live collector, appending each new poll's lines to the ``lines`` text directory."""
    job = LineCollector(spark, output_dir, state_dir, polls_per_epoch=polls_per_epoch)
    return job.run(stream_table(spark, data_dir, "search_pages"), interval)


def analyse_line_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Run the analysis job, incrementally updating totals, activity, mean stars and top words.

    Reads ``wire_lines`` or the collector's text directory. Posted results are written to
    ``result_posts`` in the output directory, so dashboard jobs can use it as their ``data_dir``.
    """
    job = LineAnalysis(spark, output_dir, state_dir, languages=languages)
    return job.run(stream_lines(spark, data_dir), interval)


def replay_dashboard_from_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Analyse, post and serve in one run, logging mismatches between the panels and analysis."""
    job = DashboardPipeline(spark, output_dir, state_dir, languages=languages)
    return job.run(stream_lines(spark, data_dir), interval)


def stream_pages_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Run the end-to-end pipeline from search responses to language metrics and the line chart."""
    job = LiveDashboard(spark, output_dir, state_dir, languages=languages)
    return job.run(stream_table(spark, data_dir, "search_pages"), interval)


def stream_push_chart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the line chart of recent pushes per tracked language in the latest batches."""
    tracked_df = read_table(spark, data_dir, "tracked_languages")
    job = LivePushChart(spark, output_dir, state_dir, tracked=tracked_df)
    return job.run(stream_table(spark, data_dir, "search_pages"), interval)


def stream_collect_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Run the collector as a stream, maintaining a table of cleaned, deduplicated observations."""
    job = RecordCollector(spark, output_dir, state_dir, max_lateness=max_lateness)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def store_posted_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Store the latest valid version of each posted result for the dashboard."""
    job = PostReceiver(spark, output_dir, state_dir, languages=languages)
    return job.run(stream_table(spark, data_dir, "result_posts"), interval)


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain cumulative line counts per language, resuming from checkpointed state."""
    job = RunningTotals(spark, output_dir, state_dir)
    return job.run(stream_table(spark, data_dir, "wire_lines"), interval)


def stream_totals_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the history of per-batch and cumulative counts for each language."""
    job = TotalsHistory(spark, output_dir, state_dir)
    return job.run(stream_table(spark, data_dir, "wire_lines"), interval)


def stream_running_word_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Maintain cumulative word counts, writing only the counts that changed."""
    job = RunningWordCounts(spark, output_dir, state_dir, languages=languages)
    return job.run(stream_table(spark, data_dir, "wire_lines"), interval)


def stream_sliding_top_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    max_lateness: str | None = None,
) -> DataFrame:
    """Compute top words over a ten-minute window that slides every five minutes."""
    job = SlidingTopWords(
        spark, output_dir, state_dir, languages=languages, max_lateness=max_lateness
    )
    return job.run(stream_table(spark, data_dir, "wire_lines"), interval)


def approx_top_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
) -> DataFrame:
    """Approximate each language's top words without storing its unbounded vocabulary."""
    job = FrequentWords(spark, output_dir, state_dir, languages=languages)
    return job.run(stream_table(spark, data_dir, "wire_lines"), interval)


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    max_lateness: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a language has no data for longer than one batch interval."""
    job = SilenceAlerts(
        spark, output_dir, state_dir, languages=languages, max_lateness=max_lateness
    )
    return job.run(stream_table(spark, data_dir, "wire_lines"), interval)


def stream_recently_pushed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Count the repositories pushed to in a five-minute window that slides every minute."""
    job = RecentPushes(spark, output_dir, state_dir, max_lateness=max_lateness)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def stream_current_repo_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain totals and mean stars per language from each repository's latest observation."""
    job = CurrentRepoStats(spark, output_dir, state_dir)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each repository's observations using a five-minute inactivity gap."""
    job = ActivitySessions(spark, output_dir, state_dir)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def stream_sessions_with_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    grace_seconds: int = 120,
) -> DataFrame:
    """Append each session once it is finalized, dropping rows later than the grace period."""
    job = FinalizedSessions(spark, output_dir, state_dir, grace_seconds=grace_seconds)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def stream_star_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit one alert when a repository's star count first reaches a power of ten."""
    job = StarMilestones(spark, output_dir, state_dir)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def stream_cross_feed_overlap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Find repositories that appear in two feeds within one minute."""
    job = CrossFeedOverlap(spark, output_dir, state_dir)
    return job.run(stream_table(spark, data_dir, "observations"), interval)


def ingest_line_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each new text file in a directory exactly once, quarantining malformed lines."""
    job = LineIngest(spark, output_dir, state_dir)
    return job.run(read_lines(spark, data_dir, streaming=True), interval)


def stream_closed_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    interval: str | None = None,
    feed_has_ended: bool = False,
) -> DataFrame:
    """Count lines per batch with bounded state, dropping lines behind a two-minute watermark.

    The number of dropped lines is logged and written to the ``clock`` output on every micro-batch.
    If ``feed_has_ended`` is set, any batches that are still open are finalized and included.
    """
    job = FinalizedBatchCounts(spark, output_dir, state_dir)
    job.run(stream_table(spark, data_dir, "wire_lines"), interval)
    if feed_has_ended:
        job.close_batches(read_table(spark, data_dir, "wire_lines"))
        job.run(stream_table(spark, data_dir, "wire_lines"))
    job.clock.report()
    return job.result()
