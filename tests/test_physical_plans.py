"""Tests for physical plan properties that determine performance on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from forgepulse.plans import analysis, collector, quality, serving, vocabulary
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.workspace import broadcast_if_small
from tests.building import settings
from tests.comparing import get_physical_plan


def test_top_words_reduces_rows_before_each_of_its_three_shuffles(spark, sample_dir):
    plan = get_physical_plan(vocabulary.top_words(spark, sample_dir))
    operators = re.findall(r"\d+, Partial|partial_count|(?<=\) )Exchange", plan)
    assert operators[::2] == ["1, Partial", "partial_count", "10, Partial"]
    assert operators[1::2] == ["Exchange"] * 3
    assert "PushedFilters: [IsNotNull(language)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        analysis.recently_pushed_counts,
        quality.ingest_funnel,
        quality.repeat_bias_report,
    ],
)
def test_count_jobs_prune_description_column(spark, sample_dir, job):
    assert "description" not in get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize("job", [collector.parse_search_pages, quality.feed_health])
def test_response_body_is_parsed_once_and_never_shuffled(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "body" not in plan[plan.index(") Exchange") :]


def test_trailing_points_pushes_down_time_filter(spark, sample_dir):
    assert "GreaterThanOrEqual(observed_at" in get_physical_plan(
        serving.trailing_points(spark, sample_dir)
    )


def test_lookup_pushes_down_key_range_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for version in range(3):
        table.upsert(spark.range(version * 1000, version * 1000 + 1000), version)
    matched_df = table.lookup(spark.range(2500, 2510))
    assert "GreaterThanOrEqual(id,2500), LessThanOrEqual(id,2509)" in get_physical_plan(
        matched_df
    )
    assert matched_df.count() == 10


@pytest.mark.parametrize(
    ("max_bytes", "strategy"),
    [(10**6, "BroadcastHashJoin"), (10**3, "SortMergeJoin(skew=true)")],
)
def test_falls_back_to_skew_join_when_too_large_to_broadcast(
    spark, max_bytes, strategy
):
    join_key = (
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    skewed_df = spark.range(200_000).select(join_key, F.xxhash64("id").alias("payload"))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = skewed_df.join(
            broadcast_if_small(skewed_df.groupBy("key").count(), max_bytes), "key"
        )
        assert joined_df.toArrow().num_rows == 200_000
        assert strategy in get_physical_plan(joined_df)
