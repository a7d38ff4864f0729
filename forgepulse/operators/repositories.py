"""Trend analyses for repositories, owners and languages.

A single bot can account for a large share of all observations. To avoid skew, every analysis
pre-aggregates each repository's rows and applies window functions only to the aggregated data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import DEFAULT_TOP_K
from forgepulse.functions.aggregates import safe_mean
from forgepulse.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    calendar_periods,
    floor_time,
    hour_start,
    seconds_between,
    utc_date,
)
from forgepulse.operators.ranking import top_k
from forgepulse.operators.records import drop_null_language, get_latest_per_repo
from forgepulse.workspace import materialize, task_count

GAP_BUCKETS = (MINUTE, 10 * MINUTE, HOUR, DAY, WEEK)


def observation_struct(*columns: str) -> Column:
    """Build an ``observed_at, seq, *columns`` struct, so min and max pick the first and last row."""
    return F.struct("observed_at", "seq", *columns)


def _get_first_and_last_observations(
    observations: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return language and stars of each group's ``first`` and ``last`` row with a language set."""
    observation = observation_struct("language", "stars")
    grouped = drop_null_language(observations).groupBy(*keys)
    return grouped.agg(
        F.min(observation).alias("first"), F.max(observation).alias("last")
    )


def language_share_rollup(observations: DataFrame) -> DataFrame:
    """Compute each language's count, share and rank of active repositories by hour, day and week."""
    period_keys = ["grain", "period_start"]
    hourly_df = drop_null_language(observations).select(
        hour_start("observed_at").alias("hour_start"), "language", "full_name"
    )
    # Partitioning by repository lets each one be deduplicated per period before the next
    # shuffle. A null language marks the total across all languages.
    counts_df = (
        hourly_df.distinct()
        .repartition(
            task_count(observations.sparkSession, observations.count()), "full_name"
        )
        .select("language", "full_name", F.inline(calendar_periods("hour_start")))
        .withColumn("language", F.explode(F.array("language", F.lit(None))))
        .groupBy(*period_keys, "language")
        .agg(F.count_distinct("full_name").alias("repo_count"))
    )
    # The total row sorts first: it has the highest count, and null sorts before any language.
    period_window = Window.partitionBy(*period_keys).orderBy(
        F.desc("repo_count"), "language"
    )
    shares_df = counts_df.withColumns(
        {
            "repo_share": F.col("repo_count")
            / F.first("repo_count").over(period_window),
            "language_rank": (F.row_number().over(period_window) - 1).cast("bigint"),
        }
    )
    return shares_df.where(F.col("language").isNotNull())


def trending_repos(observations: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` repositories per day and language by stars gained that day."""
    daily_df = _get_first_and_last_observations(
        observations, "full_name", utc_date("observed_at").alias("trend_date")
    )
    star_gain = (F.col("last.stars") - F.col("first.stars")).alias("star_gain")
    gains_df = daily_df.select(
        "trend_date", "last.language", "full_name", star_gain, "last.stars"
    )
    keys = ["trend_date", "language"]
    order = [F.desc("star_gain"), "full_name"]
    ranked_df = top_k(
        gains_df.where(F.col("star_gain") > 0), keys, order, k, "trend_rank"
    )
    return ranked_df.select(*keys, "trend_rank", "full_name", "star_gain", "stars")


def language_migrations(observations: DataFrame) -> DataFrame:
    """Count repositories that changed language and sum their stars, by first and last language."""
    from_language = F.col("first.language")
    to_language = F.col("last.language")
    return (
        _get_first_and_last_observations(observations, "full_name")
        .where(from_language != to_language)
        .groupBy(from_language.alias("from_language"), to_language.alias("to_language"))
        .agg(F.count("*").alias("repo_count"), F.sum("last.stars").alias("star_sum"))
    )


def star_distribution(
    repos: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact star percentiles per language and the share of stars held by the top 1%.

    ``repos`` must have one row per repository. The windows run over a histogram with one row per
    star value. It stays small, because n distinct values require about n^2 / 2 stars in total.
    """
    histogram_df = repos.groupBy("language", "stars").agg(F.count("*").alias("repos"))
    language_window = Window.partitionBy("language")
    histogram_df = histogram_df.withColumns(
        {
            "total": F.sum("repos").over(language_window),
            "up_to": F.sum("repos").over(language_window.orderBy("stars")),
        }
    )
    total = F.col("total")
    cumulative_count = F.col("up_to")
    stars = F.col("stars")
    remaining_top_count = F.ceil(total / 100) - (total - cumulative_count)
    top_repo_count = F.greatest(F.least(remaining_top_count, "repos"), F.lit(0))
    star_sum, top_star_sum = (
        F.sum(stars.cast("decimal(20,0)") * n) for n in (F.col("repos"), top_repo_count)
    )
    return histogram_df.groupBy("language").agg(
        F.sum("repos").alias("repo_count"),
        safe_mean(star_sum, F.sum("repos")).alias("star_average"),
        *(
            F.min(F.when(cumulative_count * 100 >= total * p, stars)).alias(f"p{p}")
            for p in percentiles
        ),
        F.max(stars).alias("max_stars"),
        F.try_divide(top_star_sum.cast("double"), star_sum.cast("double")).alias(
            "top_share"
        ),
    )


def owner_leaderboard(observations: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` owners by distinct pushes, with repository, language and star totals.

    The top owners are selected first, so the other metrics are computed only for those ``k``.
    """
    with_owner_df = observations.withColumn(
        "owner", F.substring_index("full_name", "/", 1)
    )
    order = [F.desc("push_count"), "owner"]
    push_count = F.count_distinct("full_name", "pushed_at").alias("push_count")
    rank = (
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("owner_rank")
    )
    top_owners_df = (
        with_owner_df.groupBy("owner").agg(push_count).orderBy(*order).limit(k)
    )
    top_owners_df = materialize(top_owners_df.select(rank, "owner", "push_count"))
    filtered_df = with_owner_df.join(F.broadcast(top_owners_df), "owner", "left_semi")
    repo_stats_df = (
        filtered_df.groupBy("full_name", "owner")
        .agg(F.max(observation_struct("stars")).alias("latest"))
        .groupBy("owner")
        .agg(F.count("*").alias("repo_count"), F.sum("latest.stars").alias("star_sum"))
    )
    language_counts_df = filtered_df.groupBy("owner").agg(
        F.count_distinct("language").alias("language_count")
    )
    leaderboard_df = top_owners_df.join(repo_stats_df, "owner").join(
        language_counts_df, "owner"
    )
    return leaderboard_df.select(
        *top_owners_df.columns, "repo_count", "language_count", "star_sum"
    )


def repo_retention_cohorts(observations: DataFrame) -> DataFrame:
    """Compute daily retention for repository cohorts, keyed by first-seen date and language."""
    cohort_keys = ["cohort_date", "language"]
    daily_df = (
        drop_null_language(observations)
        .groupBy("full_name", utc_date("observed_at").alias("day"))
        .agg(F.min(observation_struct("language")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("full_name")))
        .select(
            "day", utc_date("first.observed_at").alias("cohort_date"), "first.language"
        )
    )
    day_offset = F.date_diff("day", "cohort_date").cast("bigint").alias("day_offset")
    active_df = daily_df.groupBy(*cohort_keys, day_offset).agg(
        F.count("*").alias("active_repos")
    )
    # Every member is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("active_repos").over(Window.partitionBy(*cohort_keys))
    return active_df.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.col("active_repos") / F.col("cohort_size")
    )


def push_frequency_distribution(
    observations: DataFrame, buckets: Sequence[int] = GAP_BUCKETS
) -> DataFrame:
    """Build a per-language histogram of the gaps between a repository's consecutive pushes.

    ``buckets`` holds the ascending lower bounds after 0. Pushes are grouped into time slots as wide
    as the first bound: gaps within a slot all fall into bucket 0 and only need to be counted.
    """
    pushes_df = observations.where(F.col("pushed_at") <= F.col("observed_at"))
    slots_df = (
        pushes_df.select("full_name", "pushed_at")
        .distinct()
        .groupBy("full_name", floor_time("pushed_at", buckets[0]).alias("slot"))
        .agg(
            F.count("*").alias("n"),
            F.min("pushed_at").alias("start"),
            F.max("pushed_at").alias("end"),
        )
    )
    previous_end = F.lag("end").over(Window.partitionBy("full_name").orderBy("slot"))
    gap = F.col("gap")
    bucket = F.coalesce(
        *(F.when(gap >= bound, bound) for bound in reversed(buckets)), F.lit(0)
    )
    gap_counts = F.array(
        F.struct(F.lit(0).alias("bucket"), (F.col("n") - 1).alias("gaps")),
        F.struct(bucket.alias("bucket"), gap.isNotNull().cast("bigint").alias("gaps")),
    )
    repo_gaps_df = (
        slots_df.withColumn("gap", seconds_between(previous_end, "start"))
        .select("full_name", F.inline(gap_counts))
        .where(F.col("gaps") > 0)
        .groupBy("full_name", F.col("bucket").cast("bigint").alias("bucket_seconds"))
        .agg(F.sum("gaps").alias("gaps"))
    )
    return (
        repo_gaps_df.join(get_latest_per_repo(observations), "full_name")
        .groupBy("language", "bucket_seconds")
        .agg(F.sum("gaps").alias("gap_count"), F.count("*").alias("repo_count"))
    )
