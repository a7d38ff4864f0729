"""Site-aware document quality classification using hierarchical empirical Bayes.

A logistic regression scores each text, and the scores are aggregated per site section, per host and
globally. Each level's rate of good documents has a beta prior centred on its parent level, with a
strength estimated from the between-group variance. Sites with few documents therefore shrink toward
the global rate, while a large site's rate dominates when the text itself is weak evidence.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import lists, apply_text_udf
from forgepulse.llm.surface import count_characters, share
from forgepulse.llm.training import sample_labelled_documents, minimise_bfgs, sigmoid
from forgepulse.llm.urls import extract_host, extract_section
from forgepulse.llm.words import split_words
from forgepulse.workspace import broadcast_if_small, materialize

SAMPLE_SIZE = 10_000
N_FEATURES = 13
L2_PENALTY = 0.05
MAX_LOG_ODDS = 15.0
# Bounds on the prior strength, as an equivalent number of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on surface features; ``base_log_odds`` is the training class prior."""

    weights: np.ndarray
    base_log_odds: float

    def log_odds(self, texts: pa.Array) -> pa.Array:
        """Return the log odds that each text is of good quality."""
        return pa.array(
            np.clip(
                _extract_features(texts) @ self.weights, -MAX_LOG_ODDS, MAX_LOG_ODDS
            )
        )


def fit_classifier(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> TextClassifier:
    """Fit ``quality`` on up to ``sample_size`` labelled documents; with none, predict even odds."""
    sample = sample_labelled_documents(documents, labels, sample_size)
    training_rows = sample.select(
        "doc_id",
        "label",
        apply_text_udf(_extract_feature_lists, "array<double>").alias("x"),
    )
    table = training_rows.toArrow().sort_by("doc_id")
    features = table["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    is_good = table["label"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        loss = (
            np.logaddexp(0, logits) - is_good * logits
        ).sum() + L2_PENALTY * weights @ weights / 2
        return loss, (sigmoid(logits) - is_good) @ features + L2_PENALTY * weights

    base_odds = (is_good.sum() + 1) / (len(is_good) - is_good.sum() + 1)
    return TextClassifier(
        minimise_bfgs(objective, np.zeros(N_FEATURES)), math.log(base_odds)
    )


def score_documents(
    documents: DataFrame,
    classifier: TextClassifier,
    url_col: Column | str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document is good from its ``text`` and its site.

    Returns ``doc_id, host, section``; ``text_score``, from the classifier alone; ``host_score`` and
    ``section_score``, the smoothed *leave-one-out* rates; ``score``, the section's odds updated with
    the text's likelihood ratio; and ``kept``, true when ``score >= threshold``.

    Null text is treated as empty. Documents without a URL share the empty host and section. Every
    row is counted and scored, including duplicates and rows with a null id. Empty input gives empty
    output, and other columns are ignored.
    """
    scored = documents.select(
        "doc_id",
        extract_host(url_col).alias("host"),
        extract_section(url_col).alias("section"),
        apply_text_udf(classifier.log_odds, "double").alias("log_odds"),
    )
    scored = materialize(scored.withColumn("text_score", _sigmoid(F.col("log_odds"))))
    sections = materialize(
        scored.groupBy("host", "section").agg(
            F.count("*").alias("n"), F.sum("text_score").alias("good")
        )
    )
    hosts = sections.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    hosts = materialize(hosts)
    total_docs, total_good = (
        value or 0 for value in hosts.select(F.sum("n"), F.sum("good")).first()
    )
    host_totals = hosts.toDF("host", "parent_n", "parent_good")
    site_stats = broadcast_if_small(sections.join(host_totals, "host"))
    global_totals = {"parent_n": F.lit(total_docs), "parent_good": F.lit(total_good)}
    host_strength = _estimate_prior_strength(hosts.withColumns(global_totals))
    section_strength = _estimate_prior_strength(site_stats)

    text_score = F.col("text_score")
    global_rate = (total_good - text_score + 1) / (total_docs + 1)

    def smooth_rate(
        n_good: Column, n: Column, strength: float, prior: Column
    ) -> Column:
        return (F.greatest(n_good, F.lit(0.0)) + strength * prior) / (n + strength)

    # Estimate a section's prior from the rest of its host to avoid double-counting documents.
    section_prior = smooth_rate(
        F.expr("parent_good - good"), F.expr("parent_n - n"), host_strength, global_rate
    )
    host_rate = smooth_rate(
        F.col("parent_good") - text_score,
        F.col("parent_n") - 1,
        host_strength,
        global_rate,
    )
    section_rate = smooth_rate(
        F.col("good") - text_score, F.col("n") - 1, section_strength, section_prior
    )
    likelihood_ratio = F.exp(F.col("log_odds") - classifier.base_log_odds)
    score = (
        section_rate
        * likelihood_ratio
        / (section_rate * likelihood_ratio + F.abs(1 - section_rate))
    )
    return scored.join(site_stats, ["host", "section"]).select(
        "doc_id",
        score.alias("score"),
        (score >= threshold).alias("kept"),
        "text_score",
        "host",
        host_rate.alias("host_score"),
        "section",
        section_rate.alias("section_score"),
    )


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength (equivalent sample size) by the method of moments.

    Under a beta-binomial model, the variance of groups around their parent's rate is sampling noise
    plus overdispersion proportional to ``1 / (strength + 1)``. Without overdispersion, the groups
    are pooled completely.
    """
    rate = F.try_divide("parent_good", "parent_n")
    weight = F.try_divide("n", "parent_n")
    variance = rate * (1 - rate)
    observed_sum_sq, expected_sum_sq, overdispersion_scale = groups.select(
        F.sum(F.col("n") * (F.expr("good / n") - rate) ** 2),
        F.sum(variance * (1 - weight)),
        F.sum(variance * (1 - weight) * (F.col("n") - 1)),
    ).first()
    if not overdispersion_scale or observed_sum_sq <= expected_sum_sq:
        return MAX_STRENGTH
    return min(
        max(
            overdispersion_scale / (observed_sum_sq - expected_sum_sq) - 1, MIN_STRENGTH
        ),
        MAX_STRENGTH,
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract largely language-independent features of each text, scaled to roughly [0, 1]."""
    char_counts = count_characters(texts)
    words = split_words(texts)
    n_words = words.count()
    n_visible = char_counts.visible
    doc_word_keys = np.sort(words.owners.astype(np.int64) << 32 | words.codes)
    n_distinct = words.count(np.diff(doc_word_keys, prepend=-1) != 0)
    per_word_features = [
        char_counts.symbols,
        char_counts.stops,
        char_counts.shouts,
        words.stutters(),
    ]
    per_word_features.append(pc.count_substring(texts, "\n").to_numpy())
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(n_words) / 10,
            np.minimum(share(n_visible, n_words) / 10, 2),
            np.log1p(n_distinct) / np.log(n_words + 2),
            n_words == 0,
            *(
                share(n, n_visible)
                for n in (char_counts.upper, char_counts.digits, char_counts.other)
            ),
            *(np.minimum(share(n, n_words), 1) for n in per_word_features),
        ]
    )


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return lists(_extract_features(texts).ravel(), np.full(len(texts), N_FEATURES))
