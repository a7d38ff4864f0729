"""Keyword extraction with TextRank, which scores words by centrality in a co-occurrence graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.config import TRACKED_LANGUAGES
from forgepulse.functions.text import tokenize_description
from forgepulse.operators.graphs import page_rank
from forgepulse.operators.records import filter_languages
from forgepulse.workspace import materialize


def count_adjacent_words(repos: DataFrame) -> DataFrame:
    """Count bigrams of distinct words in both directions as ``language, word, neighbour, weight``."""
    tokens_df = repos.select(
        "language", tokenize_description("description").alias("words")
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams_df = tokens_df.select(
        "language", F.inline(F.arrays_zip("words", next_words)).alias("a", "b")
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias("word", "neighbour")
    return (
        bigrams_df.where(F.col("a") != F.col("b"))
        .select("language", symmetric_pairs)
        .groupBy("language", "word", "neighbour")
        .agg(F.count("*").alias("weight"))
    )


def compute_text_rank(
    repos: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute the TextRank ``score`` of each word with a neighbour. Scores sum to 1 per language.

    ``repos`` must have one row per repository. Words are mapped to numeric node IDs for PageRank.
    """
    cooccurrences = materialize(
        count_adjacent_words(filter_languages(repos, languages))
    )
    nodes = materialize(
        cooccurrences.groupBy("language", "word")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("total_weight"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Small enough to broadcast: one row per requested language.
    priors = F.broadcast(
        nodes.groupBy("language").agg((1 / F.count("*")).alias("prior"))
    )
    target_nodes = nodes.select("language", "word", "node").toDF(
        "language", "neighbour", "target"
    )
    edges = (
        cooccurrences.join(nodes, ["language", "word"])
        .join(target_nodes, ["language", "neighbour"])
        .join(priors, "language")
        .withColumns(
            {"source": F.col("node"), "share": F.col("weight") / F.col("total_weight")}
        )
        .select("source", "target", "share", "degree", "prior")
    )
    return nodes.join(page_rank(edges, iterations, damping), "node").select(
        "language", "word", F.col("degree").alias("neighbour_count"), "score"
    )
