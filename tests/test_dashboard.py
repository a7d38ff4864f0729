"""Tests for publishing results and serving them to the dashboard."""

import json

from pyspark.sql import functions as F

from forgepulse.config import RESULTS
from forgepulse.operators.dashboard import build_dashboard_panels
from forgepulse.plans import analysis, serving
from forgepulse.sinks.snapshots import SnapshotStore
from tests.building import at, make_df, lines, write_table
from tests.comparing import assert_rows


def _make_post_rows(*entries: tuple[float, str, dict]) -> list[tuple]:
    formats = {result.name: result for result in RESULTS}
    rows = []
    for post_id, (seconds, name, values) in enumerate(entries):
        payload = {
            formats[name].label_key: [*values],
            formats[name].value_key: [*values.values()],
        }
        rows.append((post_id, at(seconds), name, json.dumps(payload)))
    return rows


def test_published_payloads_build_dashboard_panels(spark, tmp_path):
    feed = lines(
        (0, "Java,1,b a b"), (1, "Python,2,snake"), (60, "C#,3,game"), (61, "C#,4, ")
    )
    data_dir = write_table(tmp_path, "wire_lines", feed)
    store_path = str(tmp_path / "store")
    for _ in range(2):
        analysis.publish_batch_payloads(spark, data_dir, store_path)
    snapshots_df = SnapshotStore(spark, store_path, "payload string").read_all()
    assert snapshots_df.count() == 11

    posts_df = snapshots_df.toDF("result_name", "posted_at", "payload").withColumn(
        "post_id", F.lit(0)
    )
    assert_rows(
        build_dashboard_panels(posts_df),
        [
            ("totals", "Python", 1, None, 1.0),
            ("totals", "Java", 1, None, 1.0),
            ("totals", "CSharp", 1, None, 2.0),
            ("stars", "CSharp", 1, None, 3.5),
            ("activity", "Python", 1, "00:01:00", 149.0),
            ("activity", "Java", 1, "00:01:00", 149.0),
            ("activity", "CSharp", 1, "00:01:00", None),
            ("activity", "Python", 2, "00:02:00", None),
            ("activity", "Java", 2, "00:02:00", None),
            ("activity", "CSharp", 2, "00:02:00", 148.0),
            ("words", "Python", 1, "snake", 1.0),
            ("words", "Java", 1, "b", 2.0),
            ("words", "Java", 2, "a", 1.0),
            ("words", "CSharp", 1, "game", 1.0),
        ],
    )


def test_dashboard_logs_missing_result(spark, caplog):
    posts = _make_post_rows(
        (0, "totals", {"Java": 1}), (0, "activity", {"Java": 149}), (0, "stars", {})
    )
    assert_rows(build_dashboard_panels(make_df(spark, "result_posts", posts)), [])
    assert "waiting for the result 'stars'" in caplog.text


def test_dashboard_load_includes_posts_with_same_timestamp(spark, tmp_path):
    initial_posts = [
        (10 * n, result.name, {"Java": 1}) for n, result in enumerate(RESULTS)
    ]
    tied_posts = [(70, "totals", {"Java": 5}), (70, "totals", {"C#": 6})]
    write_table(tmp_path, "result_posts", _make_post_rows(*initial_posts, *tied_posts))
    data_dir = write_table(
        tmp_path, "dashboard_loads", [(n, at(n)) for n in (-1, 49, 50, 70)]
    )
    assert_rows(
        serving.dashboard_state_per_load(spark, data_dir),
        [
            (-1, "totals", None, None, None, None),
            (49, "java_words", None, None, None, None),
            (50, None, 0, 1, 0, 50.0),
            (70, None, 0, 0, 6, 60.0),
        ],
    )


def test_restart_is_detected_only_when_sum_of_totals_decreases(spark, tmp_path):
    totals = [{"Java": 5}, {"Java": 3, "Go": 2}, {"Java": 1}, {"Java": 4}, {"Go": 1}]
    posts = _make_post_rows(
        *((60 * n, "totals", values) for n, values in enumerate(totals))
    )
    assert_rows(
        serving.totals_across_restarts(
            spark, write_table(tmp_path, "result_posts", posts)
        ),
        [
            (1, "Java", at(0), at(60), 3, 3),
            (1, "Go", at(0), at(60), 2, 2),
            (2, "Java", at(120), at(180), 4, 7),
            (3, "Go", at(240), at(240), 1, 3),
        ],
    )
