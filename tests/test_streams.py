"""Tests for streaming jobs with out-of-order data, restarts and failures."""

import inspect
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forgepulse import filesystem
from forgepulse.plans import streams
from forgepulse.sinks import keyed_table
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.sources.tables import stream_table
from forgepulse.streaming.analysis import LineAnalysis
from forgepulse.streaming.counts import FinalizedBatchCounts, RunningTotals
from forgepulse.streaming.ingest import RecordCollector
from forgepulse.streaming.live_dashboard import LiveDashboard
from forgepulse.streaming.sessions import ActivitySessions
from tests import awkward
from tests.building import (
    at,
    item,
    lines,
    make_observation,
    page,
    settings,
    write_table,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    get_reference_sql,
)

SOURCE_BY_JOB = {
    streams.analyse_line_stream: "wire_lines",
    streams.store_posted_results: "result_posts",
    streams.stream_activity_sessions: "observations",
    streams.stream_collect_records: "observations",
    streams.stream_cross_feed_overlap: "observations",
    streams.stream_current_repo_stats: "observations",
    streams.stream_pages_to_dashboard: "search_pages",
    streams.stream_recently_pushed: "observations",
    streams.stream_running_totals: "wire_lines",
    streams.stream_running_word_counts: "wire_lines",
    streams.stream_silence_alerts: "wire_lines",
    streams.stream_sliding_top_words: "wire_lines",
    streams.stream_star_milestones: "observations",
    streams.stream_totals_history: "wire_lines",
}
MAX_TABLES = 6
WINDOWED_JOBS = [
    job for job in SOURCE_BY_JOB if "max_lateness" in inspect.signature(job).parameters
]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and runs a job from its last checkpoint."""

    def run(job, rows, **options):
        data_dir = write_table(tmp_path, SOURCE_BY_JOB[job], rows)
        return job(
            spark,
            data_dir,
            str(tmp_path / "output"),
            str(tmp_path / "state"),
            **options,
        )

    return run


@pytest.mark.parametrize("job", SOURCE_BY_JOB)
def test_result_matches_sql_after_each_out_of_order_batch(deliver, tmp_path, job):
    rows = awkward.generate_tables(seed=2)[SOURCE_BY_JOB[job]]
    midpoint = len(rows) // 2
    for batch in (rows[:midpoint], rows[midpoint:-4], rows[-4:]):
        assert_matches_sql(deliver(job, batch), get_reference_sql(job), tmp_path)


@pytest.mark.parametrize("job", SOURCE_BY_JOB)
def test_output_is_exactly_once_despite_failure_after_each_write(
    deliver, tmp_path, monkeypatch, job
):
    rows = awkward.generate_tables(seed=3)[SOURCE_BY_JOB[job]]
    deliver(job, rows[::2])
    original_write = KeyedTable._write

    def fail_after_writing(*args):
        original_write(*args)
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(KeyedTable, "_write", fail_after_writing)
    pending, failures = rows[1::2], 0
    while True:
        try:
            result = deliver(job, pending)
            break
        except StreamingQueryException as error:
            assert "made up for the test" in str(error) and failures < MAX_TABLES
            pending, failures = [], failures + 1
    assert failures
    assert_matches_sql(result, get_reference_sql(job), tmp_path)


@pytest.mark.parametrize(
    ("job_type", "job"),
    [
        (LiveDashboard, streams.stream_pages_to_dashboard),
        (ActivitySessions, streams.stream_activity_sessions),
    ],
)
def test_run_tolerates_compaction_and_cache_eviction(
    spark, tmp_path, monkeypatch, job_type, job
):
    rows = awkward.generate_tables(seed=5)[SOURCE_BY_JOB[job]]
    for part in range(6):
        data_dir = write_table(tmp_path, SOURCE_BY_JOB[job], rows[part::6])
    original_upsert = KeyedTable.upsert

    def clear_cache_and_upsert(*args, **kwargs):
        spark.catalog.clearCache()
        return original_upsert(*args, **kwargs)

    monkeypatch.setattr(KeyedTable, "upsert", clear_cache_and_upsert)
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 4)
    stream_df = stream_table(spark, data_dir, SOURCE_BY_JOB[job], max_files=1)
    result = job_type(spark, str(tmp_path / "output")).run(stream_df)
    assert any(tmp_path.glob("output/*/commit=0_3_*"))
    assert_matches_sql(result, get_reference_sql(job), data_dir)


@pytest.mark.parametrize("job", WINDOWED_JOBS)
def test_rows_within_allowed_lateness_are_included(deliver, tmp_path, job):
    rows = awkward.generate_tables(seed=4)[SOURCE_BY_JOB[job]]
    for batch in (rows[::2], rows[1::2]):
        result = deliver(job, batch, max_lateness="30 days")
    assert_matches_sql(result, get_reference_sql(job), tmp_path)


def test_watermark_evicts_state_and_preserves_output(spark, tmp_path):
    rows = [make_observation(n, n * 600, f"a/{n}") for n in range(5)]
    data_dir = write_table(tmp_path, "observations", rows)
    job = RecordCollector(spark, str(tmp_path / "output"), max_lateness="1 minute")
    query = job.start(stream_table(spark, data_dir, "observations"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert job.result().count() == 5


def test_restart_resumes_from_checkpoint_without_reprocessing(spark, tmp_path):
    def start_query():
        stream_df = stream_table(spark, str(tmp_path), "wire_lines", max_files=1)
        return RunningTotals(spark, str(tmp_path / "output")).start(
            stream_df, interval="0 seconds"
        )

    for first_id, n_lines in ((0, 3), (10, 2)):
        write_table(
            tmp_path,
            "wire_lines",
            lines(*[(0, "Java,1,")] * n_lines, first_id=first_id),
        )
        query = start_query()
        query.processAllAvailable()
        query.stop()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress) == n_lines
        )
    assert_rows(RunningTotals(spark, str(tmp_path / "output")).result(), [("Java", 5)])


def test_resume_rejects_mismatched_directories_settings_or_job(
    spark, deliver, tmp_path
):
    job = streams.stream_running_word_counts
    deliver(job, lines((0, "Java,1,web")))
    for dir_names in (("output", "other-state"), ("other-output", "state")):
        with pytest.raises(ValueError, match="not the state folder"):
            job(spark, str(tmp_path), *(str(tmp_path / name) for name in dir_names))
    with pytest.raises(ValueError, match="other settings"):
        deliver(job, [], languages=["Java", "Go"])
    with pytest.raises(ValueError, match="another job"):
        deliver(streams.stream_running_totals, [])
    assert deliver(job, [], languages=["Python", "Java", "C#"]).count() == 1


def test_small_micro_batch_is_written_as_one_file(deliver, tmp_path):
    deliver(streams.stream_running_word_counts, awkward.generate_tables()["wire_lines"])
    assert len(list(tmp_path.glob("output/word_counts/*/part-*"))) == 1


def _list_published_partitions(base_dir: Path) -> set[Path]:
    return set(base_dir.glob("output/results/*/result_name=*"))


def test_only_changed_results_are_republished(spark, deliver, tmp_path):
    job = streams.analyse_line_stream
    initial_rows = collect_sorted_rows(
        deliver(job, lines((0, "Java,4,web"), (0, "Python,2,snake")))
    )
    published = _list_published_partitions(tmp_path)
    assert_rows(
        deliver(job, lines((60, "a torn line, made up"), first_id=10)), initial_rows
    )
    assert _list_published_partitions(tmp_path) == published

    deliver(job, lines((120, "Java,6,web"), first_id=20))
    republished = {
        path.name.split("=")[1]
        for path in _list_published_partitions(tmp_path) - published
    }
    assert republished == {"totals", "activity", "stars", "java_words"}
    python_words_df = LineAnalysis(spark, str(tmp_path / "output")).result(
        "python_words"
    )
    assert_rows(python_words_df, [("python_words", "snake", 1.0, 1)])


def test_printed_previews_match_first_rows_of_full_results(
    spark, deliver, tmp_path, capsys
):
    rows = awkward.generate_tables()["wire_lines"] + lines(
        *((0, f"L{n},0,") for n in range(30))
    )
    for batch in (rows[::2], rows[1::2]):
        capsys.readouterr()
        result = deliver(streams.analyse_line_stream, batch)
    limit = F.when(F.col("result_name").endswith("_words"), 10).otherwise(20)
    preview_df = LineAnalysis(spark, str(tmp_path / "output")).heads.read()
    expected = collect_sorted_rows(result.where(F.col("position") <= limit))
    assert_rows(
        preview_df.where(F.col("result_name") != "stars").select(*result.columns),
        expected,
    )

    stdout_lines = capsys.readouterr().out.splitlines()
    assert sum("UTC]" in line for line in stdout_lines) == 6
    assert len(stdout_lines) == 2 * 6 + preview_df.count()


def test_late_page_retracts_superseded_record_from_metrics(deliver):
    job = streams.stream_pages_to_dashboard
    languages = ["Java", "Go"]
    deliver(
        job, [page(1, [item("a/one", "Java", 4, 15, "old old")])], languages=languages
    )
    result = deliver(
        job, [page(0, [item("a/one", "Go", 2, -9, "new")])], languages=languages
    )
    assert_rows(result, [("Java", 0, None, 1, ""), ("Go", 1, 2.0, 0, "(new,1)")])

    after_failed_poll_df = deliver(job, [page(4, None)], languages=languages)
    assert_rows(after_failed_poll_df.select("pushed_count"), [(0,), (0,)])


def test_late_row_merges_sessions_with_gap_of_exactly_five_minutes(deliver):
    job = streams.stream_activity_sessions
    times = (0, 600, 900.000001)
    assert (
        deliver(
            job, [make_observation(int(t), t, "a/one", pushed=0) for t in times]
        ).count()
        == 3
    )
    assert_rows(
        deliver(job, [make_observation(300, 300, "a/one", stars=5, pushed=1)] * 2),
        [
            ("a/one", at(0), at(600), 3, 2, 5),
            ("a/one", at(times[2]), at(times[2]), 1, 1, 0),
        ],
    )


def test_late_rows_emit_and_retract_milestones(deliver):
    job = streams.stream_star_milestones
    assert_rows(deliver(job, [make_observation(1, 60, "a/one", stars=150)]), [])
    emitted_df = deliver(job, [make_observation(2, 30, "a/one", stars=9)])
    assert_rows(emitted_df, [("a/one", 10, at(60), 150), ("a/one", 100, at(60), 150)])
    corrected_df = deliver(job, [make_observation(3, 0, "a/one", stars=10)])
    assert_rows(corrected_df, [("a/one", 100, at(60), 150)])


def test_late_line_retracts_silence_alert(deliver):
    job = streams.stream_silence_alerts
    alerts_df = deliver(job, lines((0, "Java,0,"), (120, "Java,0,"), (180.5, "Go,0,")))
    open_alert = ("Java", at(120), None, 60.5)
    assert_rows(alerts_df, [("Java", at(0), at(120), 120.0), open_alert])
    assert_rows(deliver(job, lines((60, "Java,0,"), first_id=10)), [open_alert])


def test_row_with_earlier_and_later_matches_is_counted_once(deliver):
    job = streams.stream_cross_feed_overlap
    deliver(
        job,
        [
            make_observation(1, 0, "a/one", feed="Python"),
            make_observation(2, 60, "a/one"),
        ],
    )
    new_rows = [
        make_observation(seq, t, "a/one", feed="Python")
        for seq, t in ((3, 120), (4, 120.000001))
    ]
    assert_rows(
        deliver(job, new_rows),
        [
            ("a/one", "Java", "Python", 1, at(60), at(60)),
            ("a/one", "Python", "Java", 2, at(0), at(120)),
        ],
    )


def test_batches_are_finalized_once_and_dropped_late_lines_are_counted(spark, tmp_path):
    job = FinalizedBatchCounts(spark, str(tmp_path / "output"))
    event_times_per_run = [[0, 179], [59, 400], [1, 2, 3, 281]]
    finalized = [(at(60), "Java", 2), (at(180), "Java", 1)]
    for i, (times, expected) in enumerate(
        zip(event_times_per_run, [[], finalized, finalized])
    ):
        rows = lines(*((seconds, "Java,0,") for seconds in times), first_id=10 * i)
        data_dir = write_table(tmp_path, "wire_lines", rows)
        query = job.start(stream_table(spark, data_dir, "wire_lines"))
        query.awaitTermination()
        assert_rows(job.result(), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    assert job.clock.overdue() == 3

    result = streams.stream_closed_counts(
        spark, data_dir, job.output_dir, feed_has_ended=True
    )
    assert_rows(result, [*finalized, (at(300), "Java", 1), (at(420), "Java", 1)])


def test_dropped_line_count_is_readable_while_query_is_active(spark, tmp_path):
    job = FinalizedBatchCounts(spark, str(tmp_path / "output"))
    backlog = [[0], [600], [1, 200], [2, 300, 590]]
    for times in backlog:
        data_dir = write_table(
            tmp_path, "wire_lines", lines(*((t, "Java,0,") for t in times))
        )
    for mtime, file in enumerate(sorted(tmp_path.glob("wire_lines.parquet/*"))):
        os.utime(file, (mtime, mtime))
    query = job.start(
        stream_table(spark, data_dir, "wire_lines", max_files=1), "0 seconds"
    )
    query.processAllAvailable()
    n_dropped = job.clock.overdue()
    query.stop()
    counts_df = streams.stream_closed_counts(
        spark, data_dir, job.output_dir, feed_has_ended=True
    )
    assert n_dropped >= 2
    assert sum(row.repo_count for row in counts_df.collect()) + n_dropped == sum(
        map(len, backlog)
    )


def test_backfilled_file_with_month_old_mtime_is_processed_once(
    spark, deliver, tmp_path
):
    feed_dir = tmp_path / "feed"
    old_mtime = time.time() - 30 * 86_400
    feed_dir.mkdir()
    (feed_dir / "new.txt").write_text("Java,1,a\n")
    deliver(streams.stream_running_totals, lines((0, "Java,1,a")))
    streams.ingest_line_folder(spark, str(feed_dir), str(tmp_path / "ingested"))

    (feed_dir / "restored.txt").write_text("Java,1,a\n")
    write_table(tmp_path, "wire_lines", lines((0, "Java,1,a"), first_id=1))
    for file in (
        feed_dir / "restored.txt",
        tmp_path / "wire_lines.parquet" / "part-001.parquet",
    ):
        os.utime(file, (old_mtime, old_mtime))
    assert_rows(deliver(streams.stream_running_totals, []), [("Java", 2)])
    metrics_df = streams.ingest_line_folder(
        spark, str(feed_dir), str(tmp_path / "ingested")
    )
    assert_rows(metrics_df, [("Java", 2, 0, 2, 2)])


def test_star_sums_are_exact_or_null_on_overflow(spark, tmp_path):
    max_stars = "9" * 18
    feed_text = (
        f"Java,{max_stars},\n" * 10
        + f"Java,-{max_stars},\n" * 10
        + f"Go,{max_stars},\n" * 10
        + "Ada\n"
    )
    (tmp_path / "feed.txt").write_text(feed_text)
    metrics_df = streams.ingest_line_folder(spark, str(tmp_path)).select(
        "language", "star_sum"
    )
    assert_rows(metrics_df, [("Java", 0), ("Go", None), ("Ada", 0)])


def test_startup_can_be_retried_after_failure_between_marker_writes(
    deliver, monkeypatch
):
    original_create = filesystem.create_empty_file

    def fail_in_state_dir(spark, path):
        if "/state/" in path:
            raise OSError("a failure made up for the test")
        original_create(spark, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "create_empty_file", fail_in_state_dir)
        deliver(streams.stream_running_totals, lines((0, "Java,1,")))
    assert_rows(deliver(streams.stream_running_totals, []), [("Java", 1)])


def test_line_analysis_uses_rocksdb_and_keeps_no_per_minute_state(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    rows = lines(*((60 * minute, "Java,1,web") for minute in range(50)))
    job = LineAnalysis(isolated_spark)
    data_dir = write_table(tmp_path, "wire_lines", rows)
    query = job.start(stream_table(isolated_spark, data_dir, "wire_lines"))
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 2 and job.batches.read().count() == 6
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
