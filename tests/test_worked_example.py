"""Tests against hand-computed results for two batches of observations."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import displays, payloads, records, series
from forgepulse.plans import analysis, serving, steps, vocabulary
from forgepulse.plans.inputs import load_collected_records
from forgepulse.sources.posts import from_column_json
from tests.building import at, make_observation, write_table
from tests.comparing import assert_rows

OBSERVATIONS = [
    make_observation(1, 0, "a/j1", "Java", 10, -10, "A Java tool, for the web"),
    make_observation(2, 0, "a/n1", None, 99, -20, "ignored"),
    make_observation(3, 0, "a/p1", "Python", 4, -5, "the real-time  API v2", "Python"),
    make_observation(4, 0, "a/p2", "Python", 0, -600, None, "Python"),
    make_observation(5, 0, "a/c1", "C#", 6, -120, "older copy", "Python"),
    make_observation(6, 0, "a/c1", "C#", 7, -2, "C# game café", "CSharp"),
    make_observation(7, 15, "a/j1", "Java", 11, 10, "changed"),
    make_observation(8, 15, "a/n1", "Java", 2, 5, "a tool"),
    make_observation(9, 15, "a/p3", "Python", 5, 12, "数据", "Python"),
    make_observation(10, 60, "a/j1", "Java", 30, 60, "A tool\nfor the web"),
    make_observation(11, 60, "a/g1", "Go", 1, 59, "the the", "Python"),
]
FIRST, SECOND = at(60), at(120)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_table(tmp_path_factory.mktemp("example"), "observations", OBSERVATIONS)


@pytest.fixture
def kept(spark, data_dir):
    return load_collected_records(spark, data_dir)


def test_dedup_keeps_first_observation_with_language_per_batch(spark, data_dir):
    result = steps.dedup_in_epoch(spark, data_dir).select("seq")
    assert_rows(result, [(seq,) for seq in (1, 3, 4, 6, 8, 9, 10, 11)])


def test_longer_dedup_window_drops_duplicate_in_second_minute(kept):
    result = records.deduplicate_per_batch(kept, seconds=120).select("seq")
    assert_rows(result, [(seq,) for seq in (1, 3, 4, 6, 8, 9, 11)])


def test_headroom_per_batch(kept):
    assert_rows(
        series.add_batch_headroom(series.batch_counts(kept)),
        [
            (FIRST, "Python", 3, 147, "00:01:00", 1),
            (FIRST, "Java", 2, 148, "00:01:00", 2),
            (FIRST, "C#", 1, 149, "00:01:00", 3),
            (SECOND, "Go", 1, 149, "00:02:00", 1),
            (SECOND, "Java", 1, 149, "00:02:00", 2),
        ],
    )


def test_running_average_is_weighted_by_record_count(kept):
    is_java = F.col("language") == "Java"
    batch_avg_df = series.batch_avg_stars(kept)
    running_avg_df = series.running_avg_stars(kept)
    assert_rows(
        batch_avg_df.where(is_java), [(FIRST, "Java", 6.0), (SECOND, "Java", 30.0)]
    )
    assert_rows(
        running_avg_df.where(is_java),
        [(FIRST, "Java", 2, 6.0), (SECOND, "Java", 3, 14.0)],
    )


def test_running_metrics_are_forward_filled_for_idle_language(kept):
    python_df = series.running_avg_stars(kept).where(F.col("language") == "Python")
    assert_rows(python_df, [(FIRST, "Python", 3, 3.0), (SECOND, "Python", 3, 3.0)])


def test_push_counts_include_observations_dropped_by_dedup(spark, data_dir):
    result = analysis.recently_pushed_counts(spark, data_dir)
    assert_rows(result, [(FIRST, "Java", 2), (FIRST, "Python", 1), (SECOND, "Java", 1)])


def test_batch_length_and_lookback_are_independent(spark, data_dir):
    result = analysis.recently_pushed_counts(
        spark, data_dir, batch_seconds=120, lookback_seconds=61
    )
    assert_rows(result, [(SECOND, "Java", 1), (SECOND, "Go", 1)])


def test_previously_seen_repository_is_not_counted_as_new(spark, data_dir):
    java_df = analysis.distinct_repo_totals(spark, data_dir).where(
        F.col("language") == "Java"
    )
    assert_rows(java_df, [(FIRST, "Java", 2, 2, 2), (SECOND, "Java", 1, 0, 2)])


def test_top_words_breaks_ties_by_code_point_order(spark, data_dir):
    result = vocabulary.top_words(spark, data_dir, ["Java", "Go"], k=3)
    expected = [("Java", 1, "A", 2), ("Java", 2, "the", 2), ("Java", 3, "tool", 2)]
    assert_rows(result, [*expected, ("Go", 1, "the", 2)])


def test_totals_zero_fill_missing_languages_and_exclude_untracked(spark, kept):
    totals_df = series.running_counts(kept.where(F.col("seq") >= 10))
    result = displays.zero_fill_totals(
        totals_df, displays.create_language_df(spark, ["Java", "C#"])
    )
    assert_rows(result, [("Java", "Java", 1), ("C#", "CSharp", 0)])


def test_totals_round_trip_through_column_json(kept):
    columns = {"language": F.col("language"), "repo_count": F.col("repo_count")}
    totals_df = series.running_counts(kept)
    json_df = payloads.to_column_json(totals_df, columns, ["repo_count", "language"])
    assert_rows(
        json_df, [('{"language":["C#","Go","Java","Python"],"repo_count":[1,1,3,3]}',)]
    )
    parsed_df = from_column_json(
        json_df, {"language": "string", "repo_count": "bigint"}
    )
    assert_rows(
        parsed_df, [(1, "C#", 1), (2, "Go", 1), (3, "Java", 3), (4, "Python", 3)]
    )


def test_named_results_can_be_queried_with_sql(spark, data_dir):
    statement = """
        SELECT word, repo_count, star_average
        FROM word_counts JOIN totals USING (language) JOIN stars USING (language)
        WHERE word = 'the'
    """
    result = analysis.sql_over_results(spark, data_dir, statement)
    assert_rows(result, [("the", 3, 14.0), ("the", 3, 3.0)])


def test_summary_report_is_single_ordered_file_after_rerun(
    spark, data_dir, tmp_path: Path
):
    for _ in range(2):
        serving.run_summary_report(spark, data_dir, str(tmp_path))
    [report_file] = tmp_path.rglob("part-*")
    assert report_file.read_text("utf-8").splitlines() == [
        "1704067200:1704067260",
        "Python:3:3.0",
        "Java:3:14.0",
        "CSharp:1:7.0",
        "Python:(API,1),(realtime,1),(the,1),(v,1)",
        "Java:(A,2),(the,2),(tool,2),(web,2),(Java,1),(a,1),(for,1),(toolfor,1)",
        "CSharp:(C,1),(caf,1),(game,1)",
    ]
