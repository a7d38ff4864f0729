"""Exact and sketch-based trend analyses of languages, repositories and owners."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import DEFAULT_TOP_K
from forgepulse.functions.clock import utc_date
from forgepulse.operators import repositories, sketches, versions
from forgepulse.plans.inputs import load_current_repos, load_received_records
from forgepulse.sinks.files import replace_partitions
from forgepulse.sources.tables import read_table, read_output
from forgepulse.workspace import new_scratch_dir


def language_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of active repositories by hour, day and week."""
    return repositories.language_share_rollup(
        read_table(spark, data_dir, "observations")
    )


def language_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories whose language changed between their first and latest observation."""
    return repositories.language_migrations(read_table(spark, data_dir, "observations"))


def trending_repos(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` repositories by stars gained, per day and language."""
    return repositories.trending_repos(read_table(spark, data_dir, "observations"), k)


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute star percentiles and the top 1% of repositories' share of stars, per language."""
    return repositories.star_distribution(load_current_repos(spark, data_dir))


def owner_leaderboard(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` owners by number of observed pushes."""
    return repositories.owner_leaderboard(
        read_table(spark, data_dir, "observations"), k
    )


def repo_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for repository cohorts grouped by first observation date."""
    return repositories.repo_retention_cohorts(
        read_table(spark, data_dir, "observations")
    )


def push_frequency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the intervals between a repository's pushes, per language."""
    return repositories.push_frequency_distribution(
        read_table(spark, data_dir, "observations")
    )


def repo_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each repository's language and description."""
    return versions.repo_change_history(read_table(spark, data_dir, "observations"))


def approx_distinct_repos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per hour and language, then estimate distinct repository counts from them."""
    path = output_dir or new_scratch_dir(spark, "sketches")
    sketches_df = sketches.build_hourly_repo_sketches(
        read_table(spark, data_dir, "observations")
    )
    dated_df = sketches_df.withColumn("sketch_date", utc_date("hour_start"))
    replace_partitions(dated_df, path, "sketch_date")
    return sketches.estimate_distinct_repos(
        read_output(spark, path, sketches_df.schema)
    )


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of stars, more robust than the mean."""
    return sketches.approx_star_quantiles(load_received_records(spark, data_dir))
