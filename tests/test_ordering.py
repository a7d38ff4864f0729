"""Tests for distributed row numbering and running aggregates against plain Python."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from forgepulse.operators.ranking import add_row_numbers
from forgepulse.operators.records import parse_line_records
from forgepulse.operators.scans import build_balanced_order, add_running_aggregates
from forgepulse.operators.versions import repo_change_history
from forgepulse.operators.word_history import top_words_history
from tests.building import at, make_df, lines, make_observation, settings
from tests.comparing import assert_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing so small test data spans multiple partitions, as large data would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = Random(0)
    rows = [(rng.choice("aaab"), rng.randrange(3), f"w{n}") for n in range(600)]
    df = make_df(spark, "g string, n bigint, word string", rows)
    order = [F.desc("n"), "word"]
    ranked = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert_rows(
        add_row_numbers(df, order, "rank"), [(*r, i) for i, r in enumerate(ranked, 1)]
    )
    expected_per_group = [
        (*r, i) for g in "ab" for i, r in enumerate((r for r in ranked if r[0] == g), 1)
    ]
    assert_rows(add_row_numbers(df, order, "rank", ["g"]), expected_per_group)


@pytest.mark.parametrize("include_own", [True, False])
def test_running_sums_span_blocks_and_handle_extreme_ids(spark, include_own):
    ids = [-(2**63), *range(-200, 200), *range(2**63 - 200, 2**63)]
    rows = [
        ("rare" if index % 97 == 0 else "hot", row_id, index % 7)
        for index, row_id in enumerate(ids)
    ]
    df = make_df(spark, "g string, id bigint, n bigint", rows)
    order = build_balanced_order(df, "id")
    expected = []
    for group in ("rare", "hot"):
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*r, s) for r, s in zip(group_rows, sums if include_own else [None, *sums])
        ]
    assert_rows(
        add_running_aggregates(
            df, order, F.sum, {"sum": F.col("n")}, ["g"], include_own
        ),
        expected,
    )


def test_hot_key_is_split_into_blocks_despite_identical_timestamps(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(60_000).select(
        "id",
        F.when(is_hot, "bot")
        .otherwise((F.col("id") % 5000).cast("string"))
        .alias("name"),
        F.timestamp_seconds(F.when(is_hot, 7).otherwise(F.col("id"))).alias("time"),
    )
    order = build_balanced_order(df, "time", "id", hot="name")
    block_counts = df.groupBy("name", order.block.alias("block")).count().collect()
    assert max(row["count"] for row in block_counts) < 60_000 / 8
    assert {row.block for row in block_counts if row.name != "bot"} == {0}


def test_change_history_merges_hot_key_versions_across_blocks(spark):
    rng = Random(1)
    descriptions = []
    for _ in range(40):
        descriptions += [rng.choice([None, "", "x"])] * rng.choice([1, 1, 2, 90])
    observations = [
        make_observation(n, n // 2, "bot/hot", description=t)
        for n, t in enumerate(descriptions)
    ]
    expected, start = [], 0
    for version, (description, run) in enumerate(groupby(descriptions), 1):
        end = start + len(list(run))
        valid_to = at(end // 2) if end < len(descriptions) else None
        expected.append(
            (
                "bot/hot",
                version,
                "Java",
                description,
                at(start // 2),
                valid_to,
                end - start,
            )
        )
        start = end
    assert_rows(
        repo_change_history(make_df(spark, "observations", observations * 2)), expected
    )


@pytest.mark.parametrize("batch_count", [1, 32, 45])
def test_top_words_history_matches_sequential_replay(spark, batch_count):
    rng = Random(batch_count)
    feed, expected, counts, previous_ranks = [], [], Counter(), {}
    for batch in range(batch_count):
        words = [f"w{rng.randrange(batch + 5)}" for _ in range(rng.choice([0, 2, 9]))]
        words *= 1 + batch // 9
        feed.append(
            (batch * 180, f"Java,0,{' '.join(words)}" if words else "Go,0,other")
        )
        counts.update(words)
        top_words = sorted(counts, key=lambda word: (-counts[word], word))[:3]
        ranks = {word: rank for rank, word in enumerate(top_words, 1)}
        batch_end = at(batch * 180 + 60)
        expected += [
            (batch_end, "Java", r, w, counts[w], previous_ranks.get(w))
            for w, r in ranks.items()
        ]
        previous_ranks = ranks
    records_df = parse_line_records(make_df(spark, "wire_lines", lines(*feed)))
    assert_rows(top_words_history(records_df, k=3), expected)
