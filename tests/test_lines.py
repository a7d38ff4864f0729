"""Tests for encoding, decoding, writing and ingesting the feed. Malformed lines are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.operators.records import clean_records
from forgepulse.plans import analysis, serving, streams
from forgepulse.sinks.files import write_lines
from forgepulse.sources.lines import decode_lines, encode_lines, read_lines, valid_lines
from forgepulse.streaming.ingest import LineIngest
from tests.building import make_df, lines, write_table
from tests.comparing import assert_rows

DECODE_CASES = [
    ("Java,10,A tool", "Java", 10, "A tool", True),
    ("Python,0, ", "Python", 0, " ", True),
    ("Python,5,", "Python", 5, "", True),
    (",-007, a  a", "", -7, " a  a", True),
    ('Java,+1,"left,right"', "Java", 1, '"left', True),
    ("Java,x,", "Java", None, "", False),
    ("Java,1000000000000000000,", "Java", None, "", False),
    ("Java,3", "Java", 3, None, False),
    ("Java,3\n", "Java", None, None, False),
    ("12", "12", None, None, False),
    ("", "", None, None, False),
]


def test_decode_splits_on_every_comma_without_trimming(spark):
    assert_rows(
        decode_lines(make_df(spark, "value string", [row[:1] for row in DECODE_CASES])),
        DECODE_CASES,
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1 - 10**18, 10**18 - 1), st.none() | st.text()),
        min_size=20,
    )
)
def test_encode_decode_round_trip(spark, values):
    schema = "language string, stars bigint, description string"
    records_df = clean_records(
        make_df(spark, schema, [("C#", *value) for value in values])
    )
    expected = [
        ("C#", stars, " " if text is None else re.sub("[^A-Za-z ]", "", text))
        for stars, text in values
    ]
    assert_rows(valid_lines(encode_lines(records_df)), expected)


def test_malformed_lines_are_quarantined_unchanged_and_only_once(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "wire_lines", lines(*((0, row[0]) for row in DECODE_CASES))
    )
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        analysis.decode_lines(spark, data_dir, quarantine_dir)
    expected = [
        (line_id, row[0]) for line_id, row in enumerate(DECODE_CASES) if not row[-1]
    ]
    assert_rows(spark.read.parquet(quarantine_dir).select("line_id", "value"), expected)


def test_write_lines_overwrites_only_matching_partitions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours\n")
    schema = "day string, value string"
    write_lines(
        make_df(spark, schema, [("a", "old"), ("b", "é, kept")]), str(tmp_path), "day"
    )
    write_lines(make_df(spark, schema, [("a", "new")]), str(tmp_path), "day")
    result_df = read_lines(spark, str(tmp_path)).select("value")
    assert_rows(result_df, [("new",), ("é, kept",), ("not ours",)])


def test_ingest_processes_each_new_file_exactly_once(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "output")
    feed_dir.mkdir()
    assert_rows(streams.ingest_line_folder(spark, str(feed_dir), output_dir), [])
    (feed_dir / "first.txt").write_bytes("Java,1,😀\r\nJava,torn\rGo,2,ab\n\n".encode())
    streams.ingest_line_folder(spark, str(feed_dir), output_dir)
    (feed_dir / "second.txt").write_bytes("Java,1,😀".encode())
    metrics_df = streams.ingest_line_folder(spark, str(feed_dir), output_dir)

    assert_rows(
        metrics_df, [("Java", 2, 1, 2, 2), ("Go", 1, 0, 2, 2), ("", 0, 1, 0, 0)]
    )
    job = LineIngest(spark, output_dir)
    assert_rows(job.quarantined_lines().select("value"), [("Java,torn",), ("",)])
    assert job.typed_lines().where(F.col("received_at").isNull()).isEmpty()


def test_console_report_prints_timestamp_and_first_twenty_rows(spark, tmp_path, capsys):
    feed = lines(*((0, f"L{i:02},0,") for i in range(25)))
    serving.console_report(spark, write_table(tmp_path, "wire_lines", feed))
    title, header, *rows = capsys.readouterr().out.splitlines()
    assert re.fullmatch(r"\[[-\d]+ [:\d]+ UTC\] totals", title)
    assert header.split() == ["language", "repo_count"]
    assert [row.split() for row in rows] == [[f"L{i:02}", "1"] for i in range(20)]
