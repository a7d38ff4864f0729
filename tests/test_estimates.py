"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import sketches
from forgepulse.plans import streams, trends, trends_sql, vocabulary_sql
from forgepulse.plans.inputs_sql import LINE_RECORDS
from tests.building import lines, write_table
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_repos_is_within_five_percent(spark, data_dir):
    exact_rows = collect_sorted_rows(
        run_sql(trends_sql.LANGUAGE_SHARE_ROLLUP, data_dir)
    )
    approx_rows = collect_sorted_rows(trends.approx_distinct_repos(spark, data_dir))
    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:3] == exact[:3]
        assert approx[3] >= 1 and abs(approx[3] - exact[3]) <= max(2, 0.05 * exact[3])


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    hour = F.floor(F.col("id") / 200_000)
    observations_df = spark.range(600_000).select(
        F.timestamp_seconds(hour * 3600).alias("observed_at"),
        F.lit("Java").alias("language"),
        (F.col("id") % 300_000).cast("string").alias("full_name"),
    )
    sketches_df = sketches.build_hourly_repo_sketches(observations_df)
    assert sketches_df.select(F.max(F.length("sketch"))).first()[0] < 17_000
    for row in sketches.estimate_distinct_repos(sketches_df).collect():
        assert row.repo_estimate == pytest.approx(
            200_000 if row.grain == "hour" else 300_000, 0.05
        )


def _assert_quantiles_within_tolerance(spark, data_dir):
    stars_by_group = defaultdict(list)
    query = (
        f"WITH {LINE_RECORDS} SELECT received_at::DATE, language, stars FROM records"
    )
    for day, language, stars in collect_sorted_rows(run_sql(query, data_dir)):
        stars_by_group[day, language].append(stars)
    approx_rows = collect_sorted_rows(trends.approx_star_quantiles(spark, data_dir))
    assert [row[:2] for row in approx_rows] == list(stars_by_group)
    for day, language, count, *estimates in approx_rows:
        stars = stars_by_group[day, language]
        tolerance = 0.002 * count + 1
        assert count == len(stars) and estimates == sorted(estimates)
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(stars, value) + 1
            max_rank = bisect_right(stars, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_star_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    _assert_quantiles_within_tolerance(spark, data_dir)


def test_star_quantiles_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    feed = lines(
        *((0, f"Java,{stars},") for stars in Random(0).sample(range(10**18), 120_000))
    )
    _assert_quantiles_within_tolerance(spark, write_table(tmp_path, "wire_lines", feed))


def _assert_frequent_words_within_tolerance(result_df, data_dir):
    exact_rows = collect_sorted_rows(
        run_sql(vocabulary_sql.RUNNING_WORD_COUNTS, data_dir)
    )
    totals = Counter()
    for language, _, count in exact_rows:
        totals[language] += count
    estimates = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    for language, word, count in exact_rows:
        total = totals[language]
        if (language, word) in estimates:
            estimate, total_words = estimates.pop((language, word))
            assert total_words == total and count >= 0.003 * total
            assert abs(estimate - count) <= 0.001 * total
        else:
            assert count < 0.005 * total
    assert not estimates


def test_approx_top_words_finds_frequent_words(spark, data_dir):
    _assert_frequent_words_within_tolerance(
        streams.approx_top_words(spark, data_dir), data_dir
    )


def test_approx_top_words_handles_high_cardinality_with_bounded_state(spark, tmp_path):
    output_dir = tmp_path / "output"
    for batch_id, frequent_words in enumerate(
        ["early " * 2000, "near " * 1000, "late " * 2000]
    ):
        rare_words = " ".join(f"rare{batch_id}x{n}" for n in range(120_000))
        feed = lines((0, f"Java,0,{frequent_words}{rare_words}"), first_id=batch_id)
        data_dir = write_table(tmp_path, "wire_lines", feed)
        result_df = streams.approx_top_words(spark, data_dir, str(output_dir))
    _assert_frequent_words_within_tolerance(result_df, tmp_path)
    assert {row.word for row in result_df.collect()} == {"early", "late"}
    [state] = spark.read.format("statestore").load(str(output_dir / "state")).collect()
    assert len(state.value.buf) < 400_000
