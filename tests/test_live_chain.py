"""End-to-end tests from search pages to dashboard panels, plus state eviction and retention."""

from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from forgepulse import filesystem
from forgepulse.functions.clock import DAY
from forgepulse.maintenance.retention import LineStore
from forgepulse.plans import analysis, serving, streams, upkeep
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.streaming.chain import DashboardPipeline
from forgepulse.streaming.collector import LineCollector
from forgepulse.streaming.live_dashboard import LiveDashboard
from forgepulse.streaming.sessions import FinalizedSessions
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
from tests.comparing import assert_matches_sql, assert_rows, get_reference_sql

FOUR_LANGUAGES = ["Python", "Java", "C#", "Go"]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def fail_once_after(monkeypatch, target, name: str) -> None:
    original = getattr(target, name)

    def call_then_fail(*args):
        monkeypatch.setattr(target, name, original)
        original(*args)
        raise OSError("a failure made up for the test")

    monkeypatch.setattr(target, name, call_then_fail)


def test_pipeline_builds_panels_from_pages_across_restart(spark, tmp_path):
    initial_items = [
        item("a/one", "Java", 4, 1, "web, web"),
        item("a/two", "Go", 1, 2, "cli"),
    ]
    batches = [
        [page(0, initial_items), page(1, None)],
        [
            page(2, None),
            page(3, [item("a/one"), item("a/new", "Go", 3, 9, "fast cli")]),
            page(4, None),
        ],
    ]
    collector_dir = str(tmp_path / "collected")
    analysis_dir = str(tmp_path / "analysed")
    for pages in batches:
        streams.stream_pages_to_lines(
            spark, write_table(tmp_path, "search_pages", pages), collector_dir
        )
        panels_df = streams.replay_dashboard_from_lines(
            spark, f"{collector_dir}/lines", analysis_dir, languages=["Java", "Go"]
        )
    assert_rows(
        panels_df.where("panel IN ('totals', 'words')"),
        [
            ("totals", "Java", 1, None, 2.0),
            ("totals", "Go", 1, None, 3.0),
            ("words", "Java", 1, "web", 2.0),
            ("words", "Go", 1, "cli", 3.0),
            ("words", "Go", 2, "fast", 2.0),
        ],
    )
    assert set(
        serving.serve_dashboard(spark, analysis_dir, ["Java", "Go"]).collect()
    ) == set(panels_df.collect())
    assert (
        streams.store_posted_results(
            spark, analysis_dir, languages=["Java", "Go"]
        ).count()
        == 5
    )


def test_late_lines_update_published_points_and_reconciliation_detects_mismatch(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    on_time_lines = [
        (60 * minute, f"{language},2,word")
        for minute in range(8)
        for language in FOUR_LANGUAGES
    ]
    late_lines = [(0, "Go,0,"), (120, "Go,0,"), (420, "Go,5,")]
    for feed in (lines(*on_time_lines), lines(*late_lines, first_id=100)):
        data_dir = write_table(tmp_path, "wire_lines", feed)
        panels_df = streams.replay_dashboard_from_lines(
            spark, data_dir, output_dir, languages=FOUR_LANGUAGES
        )
    activity_points = enumerate([148.0, 149.0, 149.0, 149.0, 149.0, 148.0], 1)
    expected = [
        ("activity", n, f"00:0{n + 2}:00", value) for n, value in activity_points
    ]
    expected += [
        ("totals", 1, None, 11.0),
        ("stars", 1, None, 3.5),
        ("words", 1, "word", 8.0),
    ]
    assert_rows(panels_df.where("language = 'Go'").drop("language"), expected)

    pipeline = DashboardPipeline(spark, output_dir, languages=FOUR_LANGUAGES)
    assert pipeline.differences() == []
    pipeline.panels.rewrite(panels_df.where("NOT value <=> 3.5"), version=99)
    assert pipeline.differences() == [("analysed", "stars", "Go", 1, None, 3.5)]
    payloads = analysis.publish_batch_payloads(
        spark, data_dir, languages=FOUR_LANGUAGES
    ).collect()
    assert ("go_words", '{"Gowords":["word"],"count":[8]}') in [
        row[1:] for row in payloads
    ]


def test_collector_appends_each_line_exactly_once_across_failures(
    spark, tmp_path, monkeypatch
):
    rows = sorted(awkward.generate_tables()["search_pages"], key=lambda row: row[0])
    polls = [list(pages) for _, pages in groupby(rows, lambda row: row[0])]
    output_dir, files = tmp_path / "output", {}
    for batch in (polls[:3], polls[2:10], polls[10:]):
        data_dir = write_table(tmp_path, "search_pages", sum(batch, []))
        if files:
            fail_once_after(monkeypatch, filesystem, "move_file")
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                streams.stream_pages_to_lines(spark, data_dir, str(output_dir))
        lines_df = streams.stream_pages_to_lines(spark, data_dir, str(output_dir))
        previous_files = files
        files = {
            f: f.read_text("utf-8") for f in sorted(output_dir.glob("lines/part-*"))
        }
        assert previous_files.items() <= files.items()
    assert_matches_sql(
        lines_df, get_reference_sql(streams.stream_pages_to_lines), data_dir
    )
    assert "".join(files.values()) == "".join(
        f"{row.value}\n" for row in sorted(lines_df.collect())
    )
    names_df = LineCollector(spark, str(output_dir)).names.read()
    assert names_df.where(f"epoch < {len(polls) // 4}").isEmpty()


def test_live_chart_retains_six_batches_and_applies_late_data(spark, tmp_path):
    def make_push_page(minute: int, name: str, second: int) -> tuple:
        return page(
            4 * minute + len(name), [item(name, "Go", pushed=60 * minute + second)]
        )

    late_pages = [
        make_push_page(0, "bb", 0),
        make_push_page(1, "bb", 59),
        make_push_page(2, "bb", 60),
        make_push_page(3, "a", 9),
    ]
    for pages in (
        [*(make_push_page(minute, "a", 0) for minute in range(6)), page(40, None)],
        late_pages,
    ):
        data_dir = write_table(tmp_path, "search_pages", pages)
        streams.stream_pages_to_dashboard(
            spark, data_dir, str(tmp_path / "out"), languages=FOUR_LANGUAGES
        )
    chart = LiveDashboard(spark, str(tmp_path / "out")).chart
    points_df = (
        chart.points.read().where("language = 'Go'").select("point_no", "pushed_count")
    )
    assert_rows(points_df, enumerate([2, 1, 1, 1, 1, None], 1))
    assert chart.pushes.read().select("batch_time").distinct().count() == 6


def test_closed_sessions_are_final_and_evicted_from_state(spark, tmp_path, monkeypatch):
    job = FinalizedSessions(spark, str(tmp_path / "output"))

    def run_batch(*rows):
        data_dir = write_table(tmp_path, "observations", rows)
        return streams.stream_sessions_with_lateness(spark, data_dir, job.output_dir)

    watermark_row = make_observation(2, 419, "a/clock")
    run_batch(make_observation(1, 0, "a/one", pushed=0), watermark_row)
    assert job.closed_sessions().isEmpty()
    fail_once_after(monkeypatch, filesystem, "move_file")
    late_row = make_observation(3, 299, "a/one", stars=9)
    on_time_row = make_observation(4, 300, "a/one", pushed=0)
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_batch(
            watermark_row,
            late_row,
            on_time_row,
            make_observation(5, 720, "a/clock", pushed=7),
        )
    result_df = run_batch()

    closed_session = ("a/one", at(0), at(300), 2, 1, 0)
    assert_rows(job.closed_sessions(), [closed_session])
    open_sessions = [
        ("a/clock", at(419), at(419), 1, 0, 0),
        ("a/clock", at(720), at(720), 1, 1, 0),
    ]
    assert_rows(result_df, [closed_session, *open_sessions])
    assert job.clock.overdue() == 1
    assert_rows(job.pushes.read(), [(at(7), "a/clock", at(720))])
    assert_rows(job.seen.read(), [(5, at(720))])


def test_interrupted_expiry_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "store")
    data_dir = write_table(
        tmp_path, "wire_lines", lines((DAY - 1, "Go,1,b a"), (DAY, "Go,2,b"))
    )
    fail_once_after(monkeypatch, KeyedTable, "merge")
    with pytest.raises(OSError, match="made up for the test"):
        upkeep.expire_old_lines(spark, data_dir, output_dir)
    assert_rows(
        LineStore(spark, output_dir).figures(), [("Go", 1, 1, 1.5, "(b,2),(a,1)")]
    )

    write_table(
        tmp_path, "wire_lines", lines((2 * DAY, ",7, "), (0, "Go,6,a"), first_id=10)
    )
    for _ in range(2):
        metrics_df = upkeep.expire_old_lines(spark, data_dir, output_dir)
        assert_rows(metrics_df, [("Go", 3, 0, 3.0, "(a,2),(b,2)"), ("", 0, 1, 7.0, "")])
    assert_rows(LineStore(spark, output_dir).lines.read().select("line_id"), [(10,)])
