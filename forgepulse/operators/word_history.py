"""Cumulative top-k word rankings as of each batch.

Ranking the full vocabulary for every batch would cost O(vocabulary * batches), and replaying
the batches in order cannot be parallelized. Two properties avoid both problems:

* Cumulative counts never decrease, so a word in the top k was already in it when it last
  occurred. Only the top ``k`` of the words that occur in each batch are needed as candidates.
* Top-k lists are mergeable. Batches 1 to n are covered by one span per set bit of n, as in a
  Fenwick tree, so every list is a merge of at most log n lists, all built in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.config import DEFAULT_TOP_K, TRACKED_LANGUAGES
from forgepulse.functions.text import split_words
from forgepulse.operators.series import batch_series_window, number_batches
from forgepulse.operators.words import merge_top_words, top_words
from forgepulse.workspace import materialize


def top_words_history(
    records: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` words per language by cumulative count, as of each non-empty batch.

    ``previous_rank`` is a word's rank in the previous batch, or null if it was not in the top k.
    """
    candidates = materialize(_get_top_word_candidates(records, languages, k))
    batches = number_batches(candidates)
    batch_count = batches.count()
    span_sizes = F.lit([1 << bit for bit in range(batch_count.bit_length() + 1)])
    batch_no = F.col("batch_no")
    span_size = F.col("span_size")

    span_candidates = (
        candidates.where(F.col("word").isNotNull())
        .join(batches, "batch_time")
        .withColumn("span_size", F.explode(span_sizes))
        .withColumn("span_end", batch_no + F.pmod(-batch_no, span_size))
        .where(
            _has_bit(F.col("span_end"), span_size) & (F.col("span_end") <= batch_count)
        )
    )
    prefix_spans = (
        batches.withColumn("span_size", F.explode(span_sizes))
        .where(_has_bit(batch_no, span_size))
        .withColumn("span_end", batch_no - batch_no % span_size)
    )
    span_rankings = merge_top_words(span_candidates, k, ["span_end"])
    rankings = merge_top_words(
        prefix_spans.join(span_rankings, "span_end"), k, ["batch_no", "batch_time"]
    )

    previous = F.lag(F.struct("batch_no", "word_rank")).over(
        batch_series_window("word", "language")
    )
    previous_rank = F.when(previous["batch_no"] == batch_no - 1, previous["word_rank"])
    return rankings.withColumn("previous_rank", previous_rank).drop("batch_no")


def _has_bit(number: Column, bit: Column) -> Column:
    return number.bitwiseAND(bit) != 0


def _get_top_word_candidates(
    records: DataFrame, languages: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` by cumulative count among each language's words in each batch.

    Records without words produce rows with a null language and word, so their batch is retained.
    """
    words = F.when(F.col("language").isin(list(languages)), split_words("description"))
    occurrences = records.select(
        "batch_time", "language", F.explode_outer(words).alias("word")
    )
    language = F.when(F.col("word").isNotNull(), F.col("language")).alias("language")
    counts = occurrences.groupBy("batch_time", language, "word").count()
    cumulative_count = F.sum("count").over(batch_series_window("word", "language"))
    return top_words(
        counts.withColumn("word_count", cumulative_count), k, ["batch_time"]
    )
