"""Maintenance jobs that update stored tables incrementally."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.maintenance.batch_figures import BatchMetricsTable
from forgepulse.maintenance.catalog import RepoCatalog, compute_load_boundaries
from forgepulse.maintenance.retention import LineStore
from forgepulse.plans.inputs import load_received_records
from forgepulse.sources.tables import read_table
from forgepulse.workspace import new_scratch_dir


def upsert_repo_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert observations into the repository catalog in incremental loads.

    A rerun with the same output directory processes only observations added since the last run.
    """
    catalog = RepoCatalog(spark, output_dir or new_scratch_dir(spark, "catalog"))
    observations = read_table(spark, data_dir, "observations")
    for last_seq in compute_load_boundaries(observations, loads):
        catalog.apply_load(observations, last_seq)
    return catalog.read()


def merge_late_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-batch metrics for on-time lines, then merge in late-arriving lines."""
    metrics_table = BatchMetricsTable(
        spark, output_dir or new_scratch_dir(spark, "figures")
    )
    metrics_table.update(load_received_records(spark, data_dir))
    return metrics_table.read()


def expire_old_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store new valid lines, roll up past days into summaries, and return metrics over both."""
    store = LineStore(spark, output_dir or new_scratch_dir(spark, "line-store"))
    store.add(load_received_records(spark, data_dir))
    store.expire()
    return store.figures()
