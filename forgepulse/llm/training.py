"""Size-limited sampling of labelled documents, and a BFGS optimiser for fitting small models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.ranking import first_per_key
from forgepulse.workspace import broadcast_if_small


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, ignoring nulls and resolving conflicts to 0."""
    valid = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))


def join_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join one ``text`` to each row of ``sample``, which must be small enough to broadcast."""
    joined = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return first_per_key(joined, sample.columns, [F.xxhash64("text")])


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Deterministically sample up to ``size`` labelled documents as ``doc_id, text, label``."""
    matched = resolve_quality_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    return join_texts(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size), documents
    )


def stratified_sample(
    df: DataFrame, group_col: str, key_col: str, per_group: int, size: int
) -> DataFrame:
    """Sample up to ``size`` rows evenly across groups, capping each at about ``per_group``.

    The ``turn`` column is a row's expected rank within its group by the hash of ``key_col``,
    which can be computed without sorting the group.
    """
    group_sizes = broadcast_if_small(
        df.groupBy(group_col).agg(F.count("*").alias("group_size"))
    )
    expected_rank = (
        F.shiftrightunsigned(F.xxhash64(key_col), 11) / 2.0**53 * F.col("group_size")
    )
    ranked = df.join(group_sizes, group_col).select(
        *df.columns, expected_rank.alias("turn")
    )
    return (
        ranked.where(F.col("turn") < per_group).orderBy("turn", group_col).limit(size)
    )


def minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with BFGS."""
    x, identity = x0.astype(float), np.eye(len(x0))
    value, gradient = objective(x)
    inverse_hessian = identity
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-8:
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if (curvature := gradient_delta @ step) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return x


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
