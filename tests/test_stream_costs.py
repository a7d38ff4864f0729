"""Test that streaming jobs read and shuffle a backlog about once and handle edge-case rows."""

from datetime import UTC

import pytest

from forgepulse.plans import streams
from forgepulse.streaming import job as stream_job
from forgepulse.streaming.blocks import SLOTS_PER_BLOCK
from tests.building import at, item, make_observation, page, settings, write_table
from tests.comparing import assert_matches_sql, assert_rows, get_reference_sql
from tests.measuring import count_shuffled_rows, collect_task_metrics

N_ROWS = 6000
REPOSITORY_KEYED_JOBS = [
    streams.stream_cross_feed_overlap,
    streams.stream_activity_sessions,
]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(stream_job, "MIN_ROWS_PER_TASK", 500)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and runs a job from its last checkpoint."""

    def run(job, rows, table="observations"):
        return job(spark, write_table(tmp_path, table, rows), str(tmp_path / "output"))

    return run


@pytest.fixture
def deliver_and_compare(deliver, tmp_path):
    """Like ``deliver``, but also assert that the result matches the job's reference SQL."""
    return lambda job, *args: assert_matches_sql(
        deliver(job, *args), get_reference_sql(job), tmp_path
    )


def make_backlog_rows() -> list[tuple]:
    """Build observations of repositories active for ten minutes at a time, one in two feeds."""
    rows = [
        make_observation(
            n, 60 * n, f"a/{n // 10 % 50}", stars=n % 7, pushed=n // 4, feed=feed
        )
        for n in range(N_ROWS)
        for feed in ["Python" if n % 500 == 3 else "Java"]
    ]
    return rows + rows[::50]


def make_burst_rows(with_duplicates: bool) -> list[tuple]:
    """Build ``N_ROWS`` rows for one repository in one minute, all distinct or mostly duplicates."""
    indices = (n % 2 if with_duplicates else n for n in range(N_ROWS))
    return [
        make_observation(
            -1 - n, 15 * (n % 4), "a/0", pushed=n % 9, feed=("Java", "Go")[n % 2]
        )
        for n in indices
    ]


def seconds_to_next_block(slot_seconds: int) -> float:
    """Return the number of seconds from ``at(0)`` to the start of the next block."""
    return -at(0).replace(tzinfo=UTC).timestamp() % (slot_seconds * SLOTS_PER_BLOCK)


def with_null_timestamp(row: tuple) -> tuple:
    return row[0], None, *row[2:]


@pytest.mark.parametrize("job", REPOSITORY_KEYED_JOBS)
def test_observations_are_shuffled_about_once(
    spark, tmp_path, deliver_and_compare, job
):
    n_shuffled = count_shuffled_rows(
        spark, tmp_path, lambda: deliver_and_compare(job, make_backlog_rows())
    )
    assert n_shuffled < 1.3 * N_ROWS


@pytest.mark.parametrize("copies", [False, True])
@pytest.mark.parametrize("job", REPOSITORY_KEYED_JOBS)
def test_burst_does_not_cause_shuffle_skew(
    spark, tmp_path, deliver_and_compare, job, copies
):
    rows = make_backlog_rows() + make_burst_rows(copies)
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: deliver_and_compare(job, rows)
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < N_ROWS / 3
    )


def test_overlap_spreads_hot_key_across_tasks(spark, tmp_path, deliver_and_compare):
    job = streams.stream_cross_feed_overlap
    rows = [
        make_observation(n, 30 * n, "a/bot", feed=("Java", "Go")[n % 2])
        for n in range(N_ROWS)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        tasks = collect_task_metrics(
            spark, tmp_path, lambda: deliver_and_compare(job, rows)
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < N_ROWS / 2
    )


def test_overlap_matches_across_block_boundaries(deliver_and_compare):
    boundary = seconds_to_next_block(60)
    offset_pairs = [
        (-60, 0),
        (-60.000001, 0),
        (-0.000001, 59.999999),
        (-0.000001, 60),
        (-30, 30),
    ]
    events = [
        (f"a/{n}", boundary + offset)
        for n, pair in enumerate(offset_pairs)
        for offset in pair
    ]
    rows = [
        make_observation(n, time, name, feed=("Java", "Go")[n % 2])
        for n, (name, time) in enumerate(events)
    ]
    for batch in (rows[:-1], rows[2:]):
        deliver_and_compare(streams.stream_cross_feed_overlap, batch)


def test_overlap_handles_nulls_and_duplicate_ids(deliver):
    job = streams.stream_cross_feed_overlap
    assert_rows(deliver(job, []), [])
    rows = [
        make_observation(1, 0, "a/one"),
        make_observation(1, 10, "a/one"),
        make_observation(None, 20, "a/one", feed="Go"),
        make_observation(2, 30, "a/one", feed=None),
        with_null_timestamp(make_observation(3, 0, "a/one", feed="Go")),
        make_observation(4, 0, None),
        make_observation(5, 0, None, feed="Go"),
    ]
    expected = [
        ("a/one", "Java", "Go", 2, at(0), at(10)),
        ("a/one", "Go", "Java", 1, at(20), at(20)),
    ]
    for batch in (rows * 2, rows):
        assert_rows(deliver(job, batch), expected)


def test_sessions_span_blocks_and_batches(deliver_and_compare):
    boundary = seconds_to_next_block(300)
    offset_pairs = [
        (-300, 0),
        (-300.000001, 0),
        (-0.000001, 299.999999),
        (-0.000001, 300),
        (900, 1500),
    ]
    first = [
        (f"a/{n}", offset) for n, pair in enumerate(offset_pairs) for offset in pair
    ]
    second = [("a/4", 1800), ("a/4", 2400), ("a/0", 9000)]
    third = [("a/4", 1200), ("a/4", 2100), ("a/0", 9000)]
    for events in (first, second, third):
        ids = map((first + second + third).index, events)
        rows = [
            make_observation(n, boundary + t, name, pushed=n % 2)
            for n, (name, t) in zip(ids, events)
        ]
        deliver_and_compare(streams.stream_activity_sessions, rows)


def test_sessions_handle_nulls_and_duplicate_ids(deliver):
    job = streams.stream_activity_sessions
    assert_rows(deliver(job, []), [])
    rows = [
        make_observation(1, 0, "a/one", pushed=0),
        make_observation(1, 10, "a/one", stars=4),
        make_observation(1, 300, "a/one"),
        make_observation(None, 320, "a/one", pushed=1),
        make_observation(2, 0, None, stars=None),
        make_observation(3, 60, None, stars=None),
    ]
    expected = [("a/one", at(0), at(320), 2, 2, 4), (None, at(0), at(60), 2, 0, 0)]
    assert_rows(deliver(job, rows * 2), expected)

    rows = [make_observation(4, 900, "a/two"), make_observation(5, 1800, "a/two")]
    rows.append(with_null_timestamp(make_observation(6, 0, "a/two", stars=9, pushed=0)))
    expected += [
        ("a/two", at(900), at(900), 2, 1, 9),
        ("a/two", at(1800), at(1800), 1, 0, 0),
    ]
    assert_rows(deliver(job, rows), expected)


def make_polled_rows(polls: range) -> list[tuple]:
    """Build search pages for two feeds that list the same slowly changing repositories.

    One feed fails for six consecutive polls at a time.
    """

    def make_items(poll: int) -> list[dict]:
        return [
            item(f"a/{n}", stars=n, pushed=n % 5)
            for n in range(10 * poll, 10 * poll + 20)
        ]

    pages = [page(3 * poll, make_items(poll)) for poll in polls]
    return pages + [
        page(3 * poll, make_items(poll) if poll % 7 == 0 else None, "Go")
        for poll in polls
    ]


def read_sent_lines(base_dir) -> list[str]:
    """Read the lines of the output text feed in file name order."""
    files = sorted(base_dir.glob("output/lines/part-*"))
    return [line for file in files for line in file.read_text("utf-8").splitlines()]


def test_collector_does_not_recompute_stages_or_shuffle_lines(spark, tmp_path, deliver):
    job = streams.stream_pages_to_lines
    deliver(job, make_polled_rows(range(6)), "search_pages")
    new_pages = make_polled_rows(range(6, 100))
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: deliver(job, new_pages, "search_pages")
    )
    n_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert (
        sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        == n_shuffled
    )
    assert n_shuffled < 10 * len(new_pages)

    sent_df = deliver(job, [], "search_pages")
    assert_matches_sql(sent_df, get_reference_sql(job), tmp_path)
    assert len(list(tmp_path.glob("output/lines/part-0000000001-*"))) > 1
    assert read_sent_lines(tmp_path) == [row.value for row in sorted(sent_df.collect())]


def test_pages_to_lines_handles_nulls_and_duplicates(tmp_path, deliver):
    job = streams.stream_pages_to_lines
    items = [item("a/one", stars=1), item(None)]
    assert_rows(deliver(job, [], "search_pages"), [])
    pages = [
        page(0, items),
        page(0, [item("a/two", stars=2)], feed=None),
        page(1, None),
        page(2, []),
        page(3, [item("a/one", stars=3)]),
    ]
    expected = [(0, 1, "Java,1, "), (4, 1, "Java,3, ")]
    assert_rows(deliver(job, pages * 2, "search_pages"), expected[:1])
    null_poll_page = (None, *page(5, items, "Go")[1:])
    assert_rows(
        deliver(job, [*pages, page(4, None), null_poll_page], "search_pages"), expected
    )
    assert read_sent_lines(tmp_path) == [value for *_, value in expected]
