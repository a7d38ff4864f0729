"""SCD Type 2 history of each repository's language and description."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.records import deduplicate_observations, drop_null_language
from forgepulse.operators.scans import build_balanced_order
from forgepulse.workspace import materialize


def repo_change_history(observations: DataFrame) -> DataFrame:
    """Return one row per run of a repository's observations with equal language and description.

    To limit skew, hot repositories are split into time blocks. Runs are detected within each
    block, then per-block summaries are used to number them and merge those that cross a boundary.
    """
    runs = materialize(_find_runs_within_blocks(observations))
    return (
        runs.join(_compute_block_offsets(runs), ["full_name", "block"])
        .withColumn("version_no", F.col("version_offset") + F.col("piece_no"))
        .groupBy("full_name", "version_no", "content")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_block_from"), "block").alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
        .select(
            "full_name",
            "version_no",
            "content.*",
            "valid_from",
            "valid_to",
            "sightings",
        )
    )


def _find_runs_within_blocks(observations: DataFrame) -> DataFrame:
    """Find consecutive runs of equal ``content``, numbered by ``piece_no`` within each block."""
    order = build_balanced_order(observations, "observed_at", "seq", hot="full_name")
    columns = ("full_name", "observed_at", "language", "description")
    deduplicated = deduplicate_observations(
        drop_null_language(observations), *columns
    ).withColumns(
        {"block": order.block, "content": F.struct("language", "description")}
    )
    block_window = Window.partitionBy("full_name", "block")
    ordered_window = block_window.orderBy(*order.columns)
    is_change = ~F.col("content").eqNullSafe(F.lag("content").over(ordered_window))
    return (
        deduplicated.withColumn("is_change", is_change)
        .withColumn("piece_no", F.count_if("is_change").over(ordered_window))
        .groupBy("full_name", "block", "piece_no", "content")
        .agg(F.min("observed_at").alias("valid_from"), F.count("*").alias("sightings"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(block_window.orderBy("piece_no"))
        )
    )


def _compute_block_offsets(runs: DataFrame) -> DataFrame:
    """Compute each block's offset from ``piece_no`` to ``version_no`` and the next block's start."""
    blocks = runs.groupBy("full_name", "block").agg(
        F.count("*").alias("pieces"),
        F.min("valid_from").alias("block_from"),
        F.min_by("content", "piece_no").alias("opening"),
        F.max_by("content", "piece_no").alias("closing"),
    )
    repo_window = Window.partitionBy("full_name").orderBy("block")
    is_continuation = F.col("opening").eqNullSafe(F.lag("closing").over(repo_window))
    return blocks.withColumn(
        "new_versions", F.col("pieces") - is_continuation.cast("int")
    ).select(
        "full_name",
        "block",
        (F.sum("new_versions").over(repo_window) - F.col("pieces")).alias(
            "version_offset"
        ),
        F.lead("block_from").over(repo_window).alias("next_block_from"),
    )
