"""Boundary tests for each report, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from forgepulse.cli import discover_jobs
from forgepulse.functions.clock import DAY, HOUR
from tests.building import at, item, lines, page, settings, write_table
from tests.building import make_observation as seen
from tests.comparing import assert_rows

JOBS = discover_jobs()
TRACKED_LANGUAGES = [("Java", "Java", "Java"), ("C#", "CSharp", "CSharp")]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks all or selected columns."""

    def assert_job_output(
        job_name: str, expected, columns: str = "*", **tables
    ) -> None:
        data_dir = tmp_path / job_name
        for table_name, rows in {
            "tracked_languages": TRACKED_LANGUAGES,
            **tables,
        }.items():
            write_table(data_dir, table_name, rows)
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            assert_rows(
                JOBS[job_name](spark, str(data_dir)).select(*columns.split()), expected
            )

    return assert_job_output


def test_top_50_breaks_ties_by_lower_seq_and_sorts_nulls_last(check):
    push_times = [None, 1, 1, *range(100, 51, -1)]
    rows = [
        seen(seq, 0, "a/one", None, pushed=pushed)
        for seq, pushed in enumerate(push_times)
    ]
    expected = [*((seq - 2, seq) for seq in range(3, 52)), (50, 1)]
    check("latest_per_feed", expected, "feed_rank seq", observations=[*rows, rows[3]])


def test_spike_requires_five_prior_batches_and_more_than_twice_their_median(check):
    counts = {
        "Java": [2, 2, 2, 2, 9, 4, 5],
        "Python": [9] * 8 + [1] * 8 + [3],
        "C#": [1] * 5 + [3],
    }
    feed = [
        (60 * minute, f"{language},0,")
        for language in counts
        for minute, count in enumerate(counts[language])
        for _ in range(count)
    ]
    expected = [
        (at(420), "Java", 5, 2.0),
        (at(1020), "Python", 3, 1.0),
        (at(360), "C#", 3, 1.0),
    ]
    check("activity_spikes", expected, wire_lines=lines(*feed))


def test_word_and_batch_boundaries(check):
    feed = lines(
        (59.999999, "Java,0,a  A a\tb a,x"), (60, "Java,0,a"), (120, "java,0,a")
    )
    expected_counts = [
        (at(60), "a", 2),
        (at(60), "A", 1),
        (at(60), "a\tb", 1),
        (at(120), "a", 1),
    ]
    check(
        "batch_word_counts",
        expected_counts,
        "batch_time word word_count",
        wire_lines=feed,
    )
    expected_series = [
        (at(60 * n), f"00:0{n}:00", None, java_value, None)
        for n, java_value in enumerate([149, 149, None], 1)
    ]
    check("pivot_series", expected_series, wire_lines=feed)


def test_word_lists_keep_top_ten_and_break_ties_by_code_point(check):
    feed = lines((0, "C#,0,z z a b c d e f g h i Z"))
    check(
        "word_count_map",
        [("CSharp", list("zZabcdefgh"))],
        "label words",
        wire_lines=feed,
    )


def test_phrases_overlap_but_never_span_lines(check):
    expected = [
        ("Java", 2, 1, "a a", 2),
        ("Java", 2, 2, "a b", 1),
        ("Java", 3, 1, "a a a", 1),
    ]
    check(
        "top_phrases",
        expected,
        wire_lines=lines((0, "Java,0,a  a a"), (0, "Java,0,a b")),
    )


def test_trending_word_requires_five_occurrences_growth_and_nonempty_previous_hour(
    check,
):
    later_text = "up " * 5 + "few " * 4 + "flat " * 5
    feed = lines(
        (0, "Java,0," + "flat " * 5),
        (HOUR, f"Java,0,{later_text}"),
        (3 * HOUR, f"Java,0,{later_text}"),
    )
    check("trending_words", [(at(HOUR), "Java", 1, "up", 5, 0, 6.0)], wire_lines=feed)


def test_distinctive_word_requires_five_repositories(check):
    descriptions = ["JVM, jvm"] + ["jvm rare"] * 4 + [None]
    rows = [
        seen(n, 0, f"a/{n}", description=text) for n, text in enumerate(descriptions)
    ]
    rows += [
        seen(10, 0, "b/py", "Python", description="jvm"),
        seen(11, 0, "b/go", "Go", description="jvm"),
    ]
    check(
        "distinctive_words",
        [("Java", 1, "jvm", 5, 1, (6 / 8) / (2 / 3))],
        observations=rows,
    )


def test_invalid_posts_are_dropped_and_higher_post_id_breaks_ties(check):
    valid_payload = '{"language":["Go","Go"],"count":[1,-2],"C_time":["00:01:00"]}'
    # These invalid payloads are synthetic.
    invalid_payloads = [
        '{"language":["Go"],"count":[]}',
        '{"language":["Go"],"count":[null]}',
        valid_payload[:-1],
    ]
    posts = [
        (1, at(9), "activity", valid_payload),
        (2, at(9), "activity", valid_payload),
        (3, at(8), "activity", valid_payload),
    ]
    posts += [
        (post_id, at(99), "activity", payload)
        for post_id, payload in enumerate(invalid_payloads, 4)
    ]
    check(
        "store_posted_results",
        [("activity", 2, at(9), valid_payload, 2)],
        result_posts=posts,
    )
    expected_entries = [(3, 1, "Go", 1.0, "00:01:00"), (3, 2, "Go", -2.0, None)]
    check(
        "unpack_posted_results",
        expected_entries,
        "post_id position label value time_label",
        result_posts=posts[2:],
    )


def test_trailing_points_are_limited_to_six(check):
    push_offsets = [0, 0, 59, 60, -1, None, 30]
    rows = [
        seen(
            minute,
            60 * minute,
            "a/one",
            pushed=None if offset is None else 60 * minute + offset,
        )
        for minute, offset in enumerate(push_offsets)
    ]
    java_points = [
        (at(60 * n + 60), "Java", n, count)
        for n, count in enumerate([1, 1, None, None, None, 1], 1)
    ]
    expected = java_points + [
        (batch_time, "C#", n, None) for batch_time, _, n, _ in java_points
    ]
    check(
        "trailing_points",
        expected,
        "batch_time language point_no pushed_count",
        observations=rows,
    )


def test_feed_health_and_turnover_distinguish_page_types(check):
    incomplete_body = '{"incomplete_results":true,"items":[]}'
    bodies = [
        [item("a"), item("a"), item("b")],
        '{"items":null}',
        [item("b"), item("c")],
        "[]",
        [item("C")],
        None,
        incomplete_body,
    ]
    pages = [page(poll_id, body) for poll_id, body in enumerate(bodies)] * 2
    check("feed_health", [(at(0), "Java", 7, 4, 1, 2, 1, 1, 6)], search_pages=pages)
    expected_turnover = [
        (2, "Java", 0, 1, 1, 1, False),
        (4, "Java", 2, 0, 1, 2, True),
        (6, "Java", 4, 0, 0, 1, False),
    ]
    check("feed_turnover", expected_turnover, search_pages=pages)


def test_sliding_windows_include_start_and_exclude_end(check):
    rows = [
        seen(1, 299, "a/one", pushed=0),
        seen(2, 300, "a/two", pushed=59),
        seen(3, 300, "a/one", pushed=60),
    ]
    check(
        "stream_recently_pushed",
        [(at(300), "Java", 1), (at(360), "Java", 1)],
        observations=rows,
    )
    expected_counts = [(at(300), 1), (at(600), 2), (at(900), 1)]
    feed = lines((299.999999, "Java,0,a"), (300, "Java,0,a"))
    check(
        "stream_sliding_top_words",
        expected_counts,
        "window_end word_count",
        wire_lines=feed,
    )


def test_each_observation_is_counted_once(check):
    duplicate_row = seen(1, 0, "a/one", stars=2, pushed=0)
    rows = [
        duplicate_row,
        duplicate_row,
        seen(2, 15, "a/one", stars=50),
        seen(3, 60, "a/one", stars=4),
    ]
    rows += [
        seen(4, 0, "a/two", pushed=59),
        seen(5, 0, "a/none", None),
        seen(6, 0, "a/odd", "java"),
    ]
    check("ingest_funnel", [(at(0), "Java", 7, 1, 1, 1, 4)], observations=rows)
    expected_matrix = [
        ("Java", "Java", 4, 2, 0.8, True),
        ("Java", "java", 1, 1, 0.2, False),
    ]
    check("feed_language_matrix", expected_matrix, observations=rows)
    expected_bias = [
        ("Java", 3, 2, 2.0, 2.0, "a/one", 2),
        ("java", 1, 1, 0.0, 0.0, "a/odd", 1),
    ]
    check("repeat_bias_report", expected_bias, observations=rows)
    check(
        "headroom_vs_pushed", [("Java", 2, 148.5, 1.0, 147.5, -1.0)], observations=rows
    )


def test_late_arrival_thresholds_are_exclusive(check):
    delays = [0, 0, 60, 60.5, HOUR, HOUR + 0.5]
    rows = [
        seen(seq, 2 * HOUR - 1 - delay, "a/one") for seq, delay in enumerate(delays)
    ]
    expected = [(at(0), 2, 2, 2, 1, 3600.5), (at(HOUR), 4, 2, 1, 0, 60.5)]
    check("late_arrival_report", expected, observations=rows * 2)


def test_cleaning_loss_distinguishes_unchanged_emptied_and_altered_descriptions(check):
    rows = [
        seen(n, 0, f"a/{n}", description=text)
        for n, text in enumerate([None, "", " ", "😀 1", "café"])
    ]
    check("cleaning_loss", [("Java", 5, 1, 2, 1, 1, 8, 3)], observations=rows)


def test_percentiles_are_discrete_and_share_is_null_when_stars_sum_to_zero(check):
    rows = [seen(n, 0, f"a/{n}", stars=n) for n in range(1, 101)]
    rows += [seen(200, 0, "b/plus", "Go", 3), seen(201, 0, "b/minus", "Go", -3)]
    expected = [
        ("Java", 100, 50.5, 50, 90, 99, 100, 100 / 5050),
        ("Go", 2, 0.0, -3, 3, 3, 3, None),
    ]
    check("star_distribution", expected, observations=rows)


def test_repositories_are_tracked_from_first_to_last_observation(check):
    rows = [seen(1, 0, "a/one", "Go", 1, 0), seen(2, DAY - 1, "a/one", "Java", 4, 0)]
    rows += [
        seen(3, 2 * DAY, "a/one", "Java", 9, 60),
        seen(4, 0, "a/two", "Go", 5),
        seen(5, 0, "b", None, 7),
    ]
    check("language_migrations", [("Go", "Java", 1, 9)], observations=rows)
    check(
        "trending_repos",
        [(date(2024, 1, 1), "Java", 1, "a/one", 3, 4)],
        observations=rows,
    )
    check(
        "owner_leaderboard",
        [(1, "a", 2, 2, 2, 14), (2, "b", 0, 1, 0, 7)],
        observations=rows,
    )
    expected_cohorts = [
        (date(2024, 1, 1), "Go", 0, 2, 2, 1.0),
        (date(2024, 1, 1), "Go", 2, 1, 2, 0.5),
    ]
    check("repo_retention_cohorts", expected_cohorts, observations=rows)


def test_repository_is_counted_per_language_but_once_in_total(check):
    rows = [seen(1, -1, "a/one", "Go"), seen(2, -1, "a/one"), seen(3, -1, "a/two")]
    periods = [("hour", at(-HOUR)), ("day", at(-DAY)), ("week", at(-7 * DAY))]
    shares = [("Java", 2, 1.0, 1), ("Go", 1, 0.5, 2)]
    check(
        "language_share_rollup",
        [p + s for p in periods for s in shares],
        observations=rows,
    )


def test_push_interval_buckets_include_their_lower_bound(check):
    rows = [
        seen(n, 719, "a/one", pushed=pushed)
        for n, pushed in enumerate([0, 59, 59, 119, 719, 720])
    ]
    expected = [("Java", 0, 1, 1), ("Java", 60, 1, 1), ("Java", 600, 1, 1)]
    check("push_frequency_distribution", expected, observations=rows)
