"""Tests for converting search responses to lines and daily tables. Failed responses are synthetic."""

from datetime import date
from pathlib import Path

from forgepulse.operators.records import order_by_pushed, union_feeds
from forgepulse.plans import collector, quality
from tests.building import (
    at,
    make_df,
    item,
    make_observation,
    page,
    settings,
    write_table,
)
from tests.comparing import assert_rows, collect_sorted_rows

RATE_LIMIT_RESPONSE = '{"message":"rate limit"}'
POLLS_PER_DAY = 5760
FLAKY_FEED = [
    page(0, RATE_LIMIT_RESPONSE),
    page(1, [item("a/one", stars=10, pushed=10)]),
    page(2, RATE_LIMIT_RESPONSE),
    page(3, []),
    page(4, None),
    page(5, "<html>"),
]


def test_parsing_skips_invalid_pages_and_deduplicates(spark, tmp_path):
    data_dir = write_table(tmp_path, "search_pages", FLAKY_FEED * 2)
    expected = (1, "Java", 1, at(15), "a/one", "Java", 10, at(10), None)
    assert_rows(collector.parse_search_pages(spark, data_dir), [expected])


def test_forward_fill_treats_empty_page_as_valid(spark, tmp_path):
    assert_rows(
        collector.carry_forward_pages(
            spark, write_table(tmp_path, "search_pages", FLAKY_FEED)
        ),
        [
            (0, "Java", None, False, 0, None),
            (1, "Java", 1, False, 1, 0.0),
            (2, "Java", 1, True, 1, 15.0),
            (3, "Java", 3, False, 0, 0.0),
            (4, "Java", 3, True, 0, 15.0),
            (5, "Java", 3, True, 0, 30.0),
        ],
    )


def test_detects_outages_at_start_and_end_of_feed(spark, tmp_path):
    assert_rows(
        quality.feed_outages(spark, write_table(tmp_path, "search_pages", FLAKY_FEED)),
        [
            ("Java", 0, 0, 1, at(0), at(15)),
            ("Java", 2, 2, 1, at(30), at(45)),
            ("Java", 4, 5, 2, at(60), None),
        ],
    )


def test_forward_filled_page_is_emitted_again_in_next_epoch(spark, tmp_path):
    pages = [
        page(
            0,
            [
                item("a/old", pushed=1),
                item("a/both", stars=1, pushed=5, description="a, b"),
            ],
        ),
        page(
            0,
            [item("a/both", stars=2, pushed=5), item("a/new", "Go", pushed=9)],
            "Python",
        ),
        *(page(poll_id, RATE_LIMIT_RESPONSE) for poll_id in (10, 20, 30, 40, 50)),
    ]
    assert_rows(
        collector.collect_pages_to_lines(
            spark, write_table(tmp_path, "search_pages", pages)
        ),
        [
            (1, 0, "Go,0, "),
            (2, 0, "Java,1,a b"),
            (3, 0, "Java,0, "),
            (4, 40, "Java,1,a b"),
            (5, 40, "Java,0, "),
        ],
    )


def test_line_output_is_idempotent_and_ordered(spark, awkward_dir, tmp_path):
    for _ in range(2):
        lines_df = collector.collect_pages_to_lines(spark, awkward_dir, str(tmp_path))
    text = "".join(
        part_file.read_text("utf-8") for part_file in sorted(tmp_path.rglob("part-*"))
    )
    assert text == "".join(
        f"{value}\n" for _, _, value in collect_sorted_rows(lines_df)
    )


def test_lines_are_numbered_and_written_in_order_across_partitions(spark, tmp_path):
    repos_by_poll = {
        poll_id: [f"a/{poll_id}-{n}" for n in range(poll_id % 3)]
        for poll_id in range(40)
    }
    repos_by_poll |= dict.fromkeys(range(8, 12), [])
    pages = [
        page(poll_id, [item(name, stars=poll_id) for name in repos])
        for poll_id, repos in repos_by_poll.items()
    ]
    data_dir = write_table(tmp_path, "search_pages", pages)
    feed_dir = tmp_path / "feed"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_df = collector.collect_pages_to_lines(spark, data_dir, str(feed_dir))
    poll_ids = [poll_id for poll_id, repos in repos_by_poll.items() for _ in repos]
    assert_rows(
        lines_df,
        [(n, poll_id, f"Java,{poll_id}, ") for n, poll_id in enumerate(poll_ids, 1)],
    )
    file_contents = [
        part_file.read_text() for part_file in sorted(feed_dir.rglob("part-*"))
    ]
    assert len(file_contents) > 1 and "".join(file_contents) == "".join(
        f"Java,{poll_id}, \n" for poll_id in poll_ids
    )


def _list_partition_files(base_dir: Path, record_date: str) -> set[Path]:
    return set(base_dir.glob(f"*/record_date={record_date}/part-*"))


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    pages = [
        page(0, [item("a/one", stars=1)]),
        page(POLLS_PER_DAY, [item("a/one", stars=2)]),
    ]
    data_dir = write_table(tmp_path, "search_pages", pages)
    collector.backfill_records(spark, data_dir, str(archive_dir))
    original_files = _list_partition_files(archive_dir, "2024-01-02")

    late_pages = [
        page(POLLS_PER_DAY + offset, [item("a/two", stars=4)]) for offset in (-1, 1)
    ]
    write_table(tmp_path, "search_pages", late_pages)
    daily_stats_df = collector.backfill_records(
        spark, data_dir, str(archive_dir), [date(2024, 1, 1)]
    )

    expected = [
        (date(2024, 1, 1), "Java", 2, 2, 5, 2),
        (date(2024, 1, 2), "Java", 1, 1, 2, 1),
    ]
    assert_rows(daily_stats_df, expected)
    assert (
        len(original_files) == 2
        and _list_partition_files(archive_dir, "2024-01-02") == original_files
    )


def test_union_feeds_matches_columns_by_name_and_keeps_duplicates(spark):
    java_df = make_df(spark, "seq bigint, full_name string", [(1, "a/one")])
    python_df = make_df(spark, "full_name string, seq bigint", [("a/one", 2)])
    assert_rows(
        union_feeds(java_df, python_df, java_df),
        [(1, "a/one"), (2, "a/one"), (1, "a/one")],
    )


def test_late_page_before_midnight_does_not_duplicate_lines(spark, tmp_path):
    feed_dir, snapshots = tmp_path / "feed", []
    for pages in ([page(0, [item("a/one")])], [page(-1, [item("a/one", stars=1)])], []):
        collector.collect_pages_to_lines(
            spark, write_table(tmp_path, "search_pages", pages), str(feed_dir)
        )
        snapshots.append(
            {part_file: part_file.read_text() for part_file in feed_dir.rglob("part-*")}
        )
    assert "".join(snapshots[1].values()) == "Java,1, \n"
    assert snapshots[2] == snapshots[1]


def test_rejects_body_with_injected_end_marker(spark, tmp_path):
    # These malformed bodies are synthetic.
    valid_body = '{"items":[{"full_name":"a/b"}]}'
    malformed_bodies = [
        f'{valid_body},{{"_end_of_text":{marker}}}] junk' for marker in ("true", '""')
    ]
    data_dir = write_table(
        tmp_path, "search_pages", map(page, range(3), [*malformed_bodies, valid_body])
    )
    assert_rows(collector.parse_search_pages(spark, data_dir).select("poll_id"), [(2,)])


def test_writes_one_file_per_date_regardless_of_shuffle_partitions(
    spark, awkward_dir, tmp_path
):
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        collector.backfill_records(spark, awkward_dir, str(tmp_path))
        collector.write_lines(spark, awkward_dir, str(tmp_path / "lines"))
    assert {
        len(list(partition_dir.glob("part-*")))
        for partition_dir in tmp_path.glob("*/*_date=*")
    } == {1}


def test_poll_ranks_are_independent_of_rows_per_task(spark):
    rows = [
        make_observation(seq, 0, "a/one", pushed=t)
        for seq, t in enumerate([None, 5, 9, 5])
    ]
    observations_df = make_df(
        spark, "observations", [*rows, rows[1], make_observation(9, 15, "a/two")]
    )
    for rows_per_task in (2, 100):
        ranked_df = order_by_pushed(observations_df, rows_per_task).select(
            "seq", "poll_rank"
        )
        assert_rows(ranked_df, [(2, 1), (1, 2), (3, 3), (0, 4), (9, 1)])
