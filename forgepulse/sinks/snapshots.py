"""Storage for published result snapshots, keyed by name and batch time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.workspace import materialize


class SnapshotNotReadyError(LookupError):
    """Raised when no snapshot has been published under the requested name."""


class SnapshotStore:
    """Stores one snapshot, a row of ``fields``, per ``name`` and ``batch_time``.

    Names are stored as column values rather than directory names, so any string is a valid,
    distinct name and thousands of snapshots can be published in one atomic write.
    """

    def __init__(self, spark: SparkSession, path: str, fields: str) -> None:
        schema = f"name string, batch_time timestamp, {fields}"
        self.table = KeyedTable(spark, path, schema, keys=["name", "batch_time"])

    def publish(self, snapshots: DataFrame) -> bool:
        """Upsert snapshots by name and batch time. Empty input is a no-op."""
        snapshots = materialize(snapshots)
        if snapshots.isEmpty():
            return False
        return self.table.upsert(snapshots, self.table.next_version())

    def read_all(self) -> DataFrame:
        """Return all snapshots."""
        return self.table.read()

    def latest(self, name: str | None = None) -> DataFrame:
        """Return the latest snapshot and ``versions`` count per name, or for ``name`` only."""
        snapshots = self.table.read()
        if name is not None:
            snapshots = snapshots.where(F.col("name") == name)
            if snapshots.isEmpty():
                raise SnapshotNotReadyError(f"{name!r} is not ready")
        latest_row = F.max_by(F.struct(*self.table.columns[1:]), "batch_time").alias(
            "newest"
        )
        latest_by_name = snapshots.groupBy("name").agg(
            latest_row, F.count("*").alias("versions")
        )
        return latest_by_name.select("name", "newest.*", "versions")
