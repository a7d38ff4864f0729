"""Analyses of the words in repository descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.config import BATCH_SECONDS, DEFAULT_TOP_K, TRACKED_LANGUAGES
from forgepulse.operators import cooccurrence, keywords, word_history, words
from forgepulse.plans.inputs import (
    load_collected_records,
    load_current_repos,
    load_received_records,
)


def top_words(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most frequent description words per language from raw observations."""
    return words.top_words(
        words.count_words(load_collected_records(spark, data_dir), languages), k
    )


def order_words(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Rank each language's full vocabulary by frequency."""
    return words.rank_words(
        words.count_words(load_collected_records(spark, data_dir), languages)
    )


def batch_word_counts(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Count word occurrences per language and batch."""
    records = load_received_records(spark, data_dir, batch_seconds)
    return words.count_words(records, languages, ["batch_time"])


def running_word_counts(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Compute cumulative word counts per language over all received lines."""
    return words.count_words(load_received_records(spark, data_dir), languages)


def top_words_history(
    spark: SparkSession,
    data_dir: str,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` words as of each batch, with each word's rank in the previous batch."""
    return word_history.top_words_history(
        load_received_records(spark, data_dir), languages, k
    )


def top_phrases(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Return the most frequent bigrams and trigrams per language."""
    return words.top_phrases(load_received_records(spark, data_dir), languages)


def trending_words(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Return the words with the highest hour-over-hour growth."""
    return words.trending_words(load_received_records(spark, data_dir), languages)


def distinctive_words(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Return each language's top words by lift, since raw counts mostly surface stop words."""
    return words.distinctive_words(load_current_repos(spark, data_dir), languages)


def keyword_rank(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TRACKED_LANGUAGES
) -> DataFrame:
    """Score each language's words with TextRank over the word adjacency graph."""
    return keywords.compute_text_rank(load_current_repos(spark, data_dir), languages)


def word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently co-occurring words into connected components."""
    return cooccurrence.find_word_groups(load_current_repos(spark, data_dir))
