"""Column-oriented JSON payloads that the analysis job sends after every batch."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.config import (
    ACTIVITY,
    DEFAULT_TOP_K,
    STARS,
    TOTALS,
    TRACKED_LANGUAGES,
    ResultFormat,
    word_results,
)
from forgepulse.functions.aggregates import collect_ordered_list
from forgepulse.functions.clock import batch_time_label
from forgepulse.operators.ranking import Order
from forgepulse.operators.series import (
    BATCH_KEYS,
    build_count_history,
    headroom,
    aggregate_star_metrics,
)
from forgepulse.operators.word_history import top_words_history
from forgepulse.workspace import materialize


def to_column_json(
    df: DataFrame,
    columns: Mapping[str, Column],
    order: Order,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Serialize each group to a JSON ``payload`` of ``{key: [values]}``, in ascending ``order``.

    A payload contains its entire group, so limit large results to their top rows first.
    """
    row = F.struct(*(value.alias(key) for key, value in columns.items()))
    grouped_df = df.groupBy(*group_cols).agg(
        collect_ordered_list(row, order).alias("rows")
    )
    arrays = F.struct(*(F.col("rows").getField(key).alias(key) for key in columns))
    return grouped_df.select(*group_cols, F.to_json(arrays).alias("payload"))


def _build_payloads(
    df: DataFrame,
    result_format: ResultFormat,
    label_col: str,
    value: Column,
    order: Order,
) -> DataFrame:
    columns = {
        result_format.label_key: F.col(label_col),
        result_format.value_key: value,
    }
    if result_format.time_key:
        columns[result_format.time_key] = batch_time_label("batch_time")
    payloads_df = to_column_json(df, columns, order, ["batch_time"])
    return payloads_df.select(
        "batch_time", F.lit(result_format.name).alias("result_name"), "payload"
    )


def build_batch_payloads(
    records: DataFrame,
    languages: Sequence[str] = TRACKED_LANGUAGES,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``batch_time, result_name, payload`` for each non-empty result of each batch."""
    metrics_df = materialize(aggregate_star_metrics(records, *BATCH_KEYS))
    top_words_df = materialize(
        top_words_history(records, languages, k).drop("previous_rank")
    )
    return build_result_payloads(
        build_count_history(metrics_df), metrics_df, top_words_df, languages
    )


def build_result_payloads(
    totals_df: DataFrame,
    metrics_df: DataFrame,
    top_words_df: DataFrame,
    languages: Sequence[str],
) -> DataFrame:
    """Build the payloads for running totals, per-batch metrics and top words."""
    repo_count = F.col("repo_count")
    word_count = F.col("word_count")
    payload_dfs = [
        _build_payloads(
            totals_df, TOTALS, "language", repo_count, [repo_count, "language"]
        ),
        _build_payloads(
            metrics_df,
            ACTIVITY,
            "language",
            headroom(repo_count),
            [-repo_count, "language"],
        ),
        _build_payloads(
            metrics_df, STARS, "language", F.col("star_average"), ["language"]
        ),
    ]
    for language, result_format in word_results(languages).items():
        words_df = top_words_df.where(F.col("language") == language)
        payload_dfs.append(
            _build_payloads(words_df, result_format, "word", word_count, ["word_rank"])
        )
    return reduce(DataFrame.unionByName, payload_dfs)
