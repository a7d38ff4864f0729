"""Approximate distinct counts and quantiles using mergeable, fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.clock import calendar_periods, hour_start, utc_date
from forgepulse.operators.records import drop_null_language

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# A rank error of about 0.04 percent, with 99 percent confidence.
KLL_SIZE = 8192
SKETCHES_PER_MERGE = 512


def build_hourly_repo_sketches(observations: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of repository names per hour and language."""
    hour = hour_start("observed_at").alias("hour_start")
    # Names are hashed because a sketch would ignore the empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("full_name"), HLL_LOG_REGISTERS)
    return (
        drop_null_language(observations)
        .groupBy(hour, "language")
        .agg(sketch.alias("sketch"))
    )


def estimate_distinct_repos(sketches: DataFrame) -> DataFrame:
    """Estimate distinct repositories per language by hour, day and week from hourly sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("repo_estimate")
    periods = sketches.select(
        "language", "sketch", F.inline(calendar_periods("hour_start"))
    )
    return periods.groupBy("grain", "period_start", "language").agg(estimate)


def approx_star_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate star percentiles per day and language.

    A KLL sketch stores integers unchanged, so each estimate is a value from the input. Partial
    sketches are merged in two stages so that no single task receives all of a high-volume day's.
    """
    group_cols = ["received_date", "language"]
    shard = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    daily_sketches = (
        records.withColumns({"received_date": utc_date("received_at"), "shard": shard})
        .groupBy(*group_cols, "shard")
        .agg(F.kll_sketch_agg_bigint("stars", KLL_SIZE).alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))
        .withColumn("repo_count", F.kll_sketch_get_n_bigint("sketch"))
    )
    estimates = {
        f"p{p}": F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100))
        for p in percentiles
    }
    return daily_sketches.withColumns(estimates).drop("sketch")
