"""Word counts, top-k rankings, n-grams and trends from repository descriptions.

Counts are partially aggregated before the shuffle, so a frequent word like "the" costs no more
to shuffle than a rare one. Ties are always broken by code point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import DEFAULT_TOP_K, TRACKED_LANGUAGES
from forgepulse.functions.aggregates import exact_sum, safe_mean, collect_ordered_list
from forgepulse.functions.clock import HOUR, add_seconds, hour_start
from forgepulse.functions.text import (
    DESCRIPTION_PLACEHOLDER,
    tokenize_description,
    split_words,
)
from forgepulse.operators.ranking import add_row_numbers, top_k
from forgepulse.operators.records import filter_languages
from forgepulse.workspace import materialize


def drop_blank_descriptions(records: DataFrame) -> DataFrame:
    """Drop records whose description is null or the placeholder."""
    return records.where(F.col("description") != DESCRIPTION_PLACEHOLDER)


def tokenize(records: DataFrame) -> DataFrame:
    """Split ``description`` on single spaces into one row per ``word``, keeping empty tokens."""
    return records.withColumn("word", F.explode(F.split("description", " "))).drop(
        "description"
    )


def drop_empty_tokens(tokens: DataFrame) -> DataFrame:
    """Drop the empty tokens produced by leading, trailing and repeated spaces."""
    return tokens.where(F.col("word") != "")


def explode_words(
    records: DataFrame, languages: Sequence[str] | None = TRACKED_LANGUAGES
) -> DataFrame:
    """Return one row per word occurrence in ``languages``, or in all languages if ``None``.

    Words are case-sensitive and stop words are not removed.
    """
    if languages is not None:
        records = filter_languages(records, languages)
    return drop_empty_tokens(tokenize(drop_blank_descriptions(records)))


def count_words(
    records: DataFrame,
    languages: Sequence[str] | None = TRACKED_LANGUAGES,
    group_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute ``word_count`` per language, word and ``group_cols``. Supports streaming input."""
    occurrences = explode_words(records, languages)
    return occurrences.groupBy(*group_cols, "language", "word").agg(
        F.count("*").alias("word_count")
    )


def count_records_and_words(
    records: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    weight_col: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count records and words in one pass, as ``language, word, uses, star_sum`` and ``extra``.

    Rows with a null word hold the record counts. Words are counted only for ``languages``.
    A value of -1 in ``weight_col`` retracts a record.
    """
    words = F.when(F.col("language").isin(list(languages)), split_words("description"))
    word_or_null = F.explode(F.array_append(F.coalesce(words, F.array()), F.lit(None)))
    weight = F.col(weight_col) if weight_col else F.lit(1)
    weighted_stars = F.when(F.col("word").isNull(), weight * F.col("stars"))
    return (
        records.withColumn("word", word_or_null)
        .groupBy("language", "word")
        .agg(
            F.sum(weight).alias("uses"),
            exact_sum(weighted_stars).alias("star_sum"),
            *extra,
        )
    )


def select_record_counts(combined_counts: DataFrame) -> DataFrame:
    """Select the record totals from combined counts, with ``repo_count`` and ``star_average``."""
    totals = combined_counts.where(F.col("word").isNull()).withColumnRenamed(
        "uses", "repo_count"
    )
    return totals.withColumn("star_average", safe_mean("star_sum", "repo_count")).drop(
        "word"
    )


def select_word_counts(combined_counts: DataFrame) -> DataFrame:
    """Select the positive word counts from combined counts, as ``language, word, word_count``."""
    word_rows = combined_counts.where(F.col("word").isNotNull() & (F.col("uses") > 0))
    return word_rows.select("language", "word", F.col("uses").alias("word_count"))


def word_frequency_order() -> list[Column]:
    """Return the sort order for word rankings: count descending, then word ascending."""
    return [F.desc("word_count"), F.col("word")]


def rank_words(counts: DataFrame) -> DataFrame:
    """Add ``word_rank`` over each language's full vocabulary."""
    return add_row_numbers(counts, word_frequency_order(), "word_rank", ["language"])


def top_words(
    counts: DataFrame, k: int = DEFAULT_TOP_K, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent words per language and ``group_cols``, with ``word_rank``."""
    rankings = top_k(
        counts, [*group_cols, "language"], word_frequency_order(), k, "word_rank"
    )
    return rankings.select(*group_cols, "language", "word_rank", "word", "word_count")


def merge_top_words(
    counts: DataFrame, k: int = DEFAULT_TOP_K, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge cumulative word counts taken at different times into top-k rankings.

    Cumulative counts never decrease, so a word's maximum count is its latest. Merging a previous
    ranking with the words counted since then therefore gives the exact new ranking.
    """
    latest_counts = counts.groupBy(*group_cols, "language", "word").agg(
        F.max("word_count").alias("word_count")
    )
    return top_words(latest_counts, k, group_cols)


def word_count_map(rankings: DataFrame) -> DataFrame:
    """Collect each language's ranking into an ordered ``words`` array and a ``word_counts`` map."""
    entries = collect_ordered_list(F.struct("word", "word_count"), ["word_rank"])
    return rankings.groupBy("language").agg(
        entries.getField("word").alias("words"),
        F.map_from_entries(entries).alias("word_counts"),
    )


def format_top_words(rankings: DataFrame) -> DataFrame:
    """Format each language's ranking as a ``top_words`` string: ``(word,count),(word,count)``."""
    entries = collect_ordered_list(
        F.format_string("(%s,%d)", "word", "word_count"), ["word_rank"]
    )
    return rankings.groupBy("language").agg(
        F.array_join(entries, ",").alias("top_words")
    )


def top_phrases(
    records: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    lengths: Sequence[int] = (2, 3),
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` most frequent word n-grams per language and phrase length."""
    tokenized = filter_languages(records, languages).select(
        "language", split_words("description").alias("words")
    )
    word_cols = [f"word_{offset}" for offset in range(max(lengths))]
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(c)
        for i, c in enumerate(word_cols)
    ]
    word_windows = tokenized.select("language", F.inline(F.arrays_zip(*shifted)))

    def build_ngram(length: int) -> Column:
        text = F.when(
            F.col(word_cols[length - 1]).isNotNull(),
            F.concat_ws(" ", *word_cols[:length]),
        )
        return F.struct(
            F.lit(length).cast("bigint").alias("phrase_words"), text.alias("phrase")
        )

    phrases = word_windows.select(
        "language", F.inline(F.array(*map(build_ngram, lengths)))
    )
    group_cols = ["language", "phrase_words"]
    counts = (
        phrases.where(F.col("phrase").isNotNull())
        .groupBy(*group_cols, "phrase")
        .agg(F.count("*").alias("phrase_count"))
    )
    rankings = top_k(
        counts, group_cols, [F.desc("phrase_count"), "phrase"], k, "phrase_rank"
    )
    return rankings.select(*group_cols, "phrase_rank", "phrase", "phrase_count")


def trending_words(
    records: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    min_count: int = 5,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` words per hour and language with the highest hour-over-hour growth.

    An hour is excluded if the language had no words in the previous hour, since every word
    would appear to be new.
    """
    hourly = records.withColumn("hour_start", hour_start("received_at"))
    counts = materialize(count_words(hourly, languages, ["hour_start"]))
    group_cols = ["hour_start", "language"]
    previous = F.lag(F.struct("hour_start", "word_count")).over(
        Window.partitionBy("word", "language").orderBy("hour_start")
    )
    is_adjacent = previous["hour_start"] == add_seconds("hour_start", -HOUR)
    trending = (
        counts.withColumn(
            "previous_count", F.when(is_adjacent, previous["word_count"]).otherwise(0)
        )
        .withColumn("growth", (F.col("word_count") + 1) / (F.col("previous_count") + 1))
        .where((F.col("word_count") >= min_count) & (F.col("growth") > 1))
    )
    hours_with_baseline = counts.select(
        add_seconds("hour_start", HOUR).alias("hour_start"), "language"
    )
    rankings = top_k(trending, group_cols, [F.desc("growth"), "word"], k, "trend_rank")
    return rankings.join(hours_with_baseline.distinct(), group_cols).select(
        *group_cols, "trend_rank", "word", "word_count", "previous_count", "growth"
    )


def distinctive_words(
    repos: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    min_repos: int = 5,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` words per language with the highest lift over the other languages.

    ``repos`` has one row per repository. ``lift`` is the ratio of a word's smoothed document
    frequency in the language to that in the other languages.
    """
    # Append a null word per repository so the same pass also counts repositories per language.
    repo_words = F.array_append(
        F.array_distinct(tokenize_description("description")), F.lit(None)
    )
    counts = materialize(
        filter_languages(repos, languages)
        .select("language", F.explode(repo_words).alias("word"))
        .groupBy("language", "word")
        .agg(F.count("*").alias("repo_count"))
        .withColumn(
            "other_count",
            F.sum("repo_count").over(Window.partitionBy("word")) - F.col("repo_count"),
        )
    )
    size_ratio = (F.col("other_count") + 2) / (F.col("repo_count") + 2)
    size_ratios = counts.where(F.col("word").isNull()).select(
        "language", size_ratio.alias("size_ratio")
    )
    # Within a language, lift is proportional to this ratio. Ranking on a single division keeps
    # floating-point rounding from breaking exact ties.
    usage_ratio = (F.col("repo_count") + 1) / (F.col("other_count") + 1)
    frequent_words = counts.where(
        F.col("word").isNotNull() & (F.col("repo_count") >= min_repos)
    )
    rankings = top_k(
        frequent_words, ["language"], [usage_ratio.desc(), "word"], k, "word_rank"
    )
    lift = (usage_ratio * F.col("size_ratio")).alias("lift")
    return rankings.join(size_ratios, "language").select(
        "language", "word_rank", "word", "repo_count", "other_count", lift
    )
