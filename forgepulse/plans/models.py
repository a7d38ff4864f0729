"""Jobs that train a model on the stored data and apply it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.learning import forecasts, language_guess, returns, segments, topics
from forgepulse.operators.series import batch_counts
from forgepulse.plans.inputs import load_current_repos, load_received_records
from forgepulse.sources.tables import read_table


def repo_activity_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster repositories by popularity and activity."""
    return segments.repo_activity_clusters(
        read_table(spark, data_dir, "observations"), k
    )


def predict_missing_language(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Predict languages from descriptions to recover repositories dropped for a null language."""
    observations_df = read_table(spark, data_dir, "observations")
    return language_guess.predict_missing_language(observations_df, languages)


def forecast_batch_counts(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Forecast each language's line count one batch ahead for the most recent batches."""
    counts_df = batch_counts(load_received_records(spark, data_dir))
    return forecasts.forecast_batch_counts(counts_df, languages)


def predict_repo_return(
    spark: SparkSession, data_dir: str, training_days: int = 3
) -> DataFrame:
    """Predict the probability that each known repository is active again on the latest day.

    The classifier is trained on the outcomes of the preceding ``training_days`` days.
    """
    return returns.predict_repo_return(
        read_table(spark, data_dir, "observations"), training_days
    )


def description_topics(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Fit a topic model on descriptions and return each topic's top terms and share by language."""
    return topics.description_topics(load_current_repos(spark, data_dir), k)
