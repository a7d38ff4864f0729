"""A catalog of the current state of every repository, merged from incremental loads.

Each entry stores when its values were observed, so merges are order-independent and a
late-arriving row never overwrites a newer one.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.operators.repositories import observation_struct
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.workspace import task_count

ENTRY_SCHEMA = """
    full_name string, first_seen timestamp, sightings bigint, last_pushed_at timestamp,
    latest struct<observed_at timestamp, seq bigint, stars bigint, description string>,
    latest_language struct<observed_at timestamp, seq bigint, language string>
"""


class RepoCatalog:
    """The persisted catalog, versioned by the last ingested ``seq``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ENTRY_SCHEMA, ["full_name"])

    def apply_load(self, observations: DataFrame, last_seq: int) -> bool:
        """Merge the observations since the previous load, up to and including ``last_seq``.

        Earlier loads are not reprocessed, and reapplying a load is a no-op.
        """
        load = observations.where(F.col("seq") <= last_seq)
        if (watermark := self.table.newest_version()) is not None:
            load = load.where(F.col("seq") > watermark)
        return self.table.merge(
            _merge_entries(_build_partial_entries(load)), last_seq, _merge_entries
        )

    def read(self) -> DataFrame:
        """Return one row per repository, with its latest non-null language."""
        return self.table.read().select(
            "full_name",
            "first_seen",
            F.col("latest.observed_at").alias("last_seen"),
            "sightings",
            "latest_language.language",
            "latest.stars",
            "latest.description",
            "last_pushed_at",
        )


def compute_load_boundaries(observations: DataFrame, n_loads: int) -> list[int]:
    """Split the ``seq`` range into ``n_loads`` equal ranges and return their last values."""
    min_seq, max_seq = observations.select(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return []
    return [min_seq + (max_seq - min_seq) * i // n_loads for i in range(1, n_loads + 1)]


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per repository."""
    return entries.groupBy("full_name").agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("sightings").alias("sightings"),
        *(
            F.max(name).alias(name)
            for name in ("last_pushed_at", "latest", "latest_language")
        ),
    )


def _build_partial_entries(observations: DataFrame) -> DataFrame:
    """Build partial entries that aggregate to each repository's state within one load.

    The load is repartitioned by repository and ``seq`` bucket to bound task size. This mitigates
    skew from hot repositories and co-locates duplicate rows, so only the first is counted.
    """
    n_rows, min_seq, max_seq = observations.select(
        F.count("*"), F.min("seq"), F.max("seq")
    ).first()
    n_partitions = task_count(observations.sparkSession, n_rows)
    keys = ["full_name", "stretch"]
    seq_bucket = F.width_bucket("seq", F.lit(min_seq), F.lit(max_seq), n_partitions)
    partitioned = observations.withColumn("stretch", seq_bucket).repartition(
        n_partitions, *keys
    )
    is_duplicate = (
        F.lag("seq")
        .over(Window.partitionBy(*keys).orderBy("seq"))
        .eqNullSafe(F.col("seq"))
    )
    return partitioned.select(
        "full_name",
        F.col("observed_at").alias("first_seen"),
        (~is_duplicate).cast("bigint").alias("sightings"),
        F.col("pushed_at").alias("last_pushed_at"),
        observation_struct("stars", "description").alias("latest"),
        F.when(F.col("language").isNotNull(), observation_struct("language")).alias(
            "latest_language"
        ),
    )
