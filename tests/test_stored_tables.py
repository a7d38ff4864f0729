"""Tests for upserts, snapshots and incrementally maintained tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forgepulse.maintenance.catalog import RepoCatalog
from forgepulse.plans import upkeep, upkeep_sql
from forgepulse.sinks import keyed_table
from forgepulse.sinks.keyed_table import KeyedTable
from forgepulse.sinks.snapshots import SnapshotNotReadyError, SnapshotStore
from tests import awkward
from tests.building import at, make_df, make_observation, write_table
from tests.comparing import assert_matches_sql, assert_rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, SCHEMA, values.items())


def test_upsert_keeps_latest_row_per_key_and_supports_time_travel(table, rows):
    assert_rows(table.read(), [])
    table.upsert(rows(a=1, b=1), -5)
    table.upsert(rows(b=2, c=2), 10)
    assert_rows(table.read(), [("a", 1), ("b", 2), ("c", 2)])
    assert_rows(table.read(before=10), [("a", 1), ("b", 1)])


def test_add_is_idempotent_per_version(table, rows):
    assert [table.add(rows(a=3), version) for version in (0, 1, 1, 0)] == [
        True,
        True,
        False,
        False,
    ]
    assert_rows(table.read(), [("a", 6)])


def test_upsert_deletes_replaced_keys_unless_reinserted(table, rows):
    table.upsert(rows(a=1, b=1, c=1), 0)
    table.upsert(rows(b=2), 1, replacing=rows(a=1, b=1))
    assert_rows(table.read(), [("b", 2), ("c", 1)])


def test_uncommitted_write_is_ignored_and_can_be_retried(table, rows):
    table.upsert(rows(a=1), 0)
    table.upsert(rows(a=2, b=2), 1)
    [marker] = Path(table.path).glob("commit=1_*/_SUCCESS")
    marker.unlink()
    assert_rows(table.read(), [("a", 1)])
    assert table.upsert(rows(a=3), 1)
    assert_rows(table.read(), [("a", 3)])


def test_compaction_preserves_rows_and_limits_live_commits(table, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LIVE_COMMITS", 4)
    expected = {f"k{i}": 0 for i in range(20_000)}
    table.upsert(rows(**expected), 0)
    for version in range(1, 10):
        deleted_key = f"k{version - 1}"
        table.upsert(
            rows(**{f"k{version}": version}),
            version,
            replacing=rows(**{deleted_key: 0}),
        )
        expected[f"k{version}"] = version
        del expected[deleted_key]

    assert_rows(table.read(), expected.items())
    live_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(live_dirs) <= 4
    assert any(
        name.startswith("commit=0_0_") for name in live_dirs
    ), "the large one was rewritten"
    superseded = {Path(commit_dir).name for commit_dir in table.superseded_folders()}
    assert (
        superseded
        == {path.name for path in Path(table.path).glob("commit=*")} - live_dirs
    )


def test_snapshots_are_keyed_by_exact_name_and_batch_time(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), "n bigint")

    def publish(*snapshots):
        return store.publish(
            make_df(spark, "name string, batch_time timestamp, n bigint", snapshots)
        )

    with pytest.raises(SnapshotNotReadyError, match="not ready"):
        store.latest("Java")
    publish(
        ("Java", at(120), 1),
        ("java", at(60), 2),
        ("", at(60), 3),
        ("../C# ", at(60), 4),
    )
    publish(("Java", at(120), 5))
    publish(("Java", at(60), 6))
    assert not publish()

    assert_rows(store.latest("Java"), [("Java", at(120), 5, 2)])
    expected = [("Java", 5), ("java", 2), ("", 3), ("../C# ", 4)]
    assert_rows(store.latest().select("name", "n"), expected)
    with pytest.raises(SnapshotNotReadyError):
        store.latest("JAVA")


def test_late_row_does_not_overwrite_newer_catalog_values(spark, tmp_path):
    observations = [
        make_observation(1, 60, "a/one", None, stars=7),
        make_observation(2, 0, "a/one", "Go", stars=3, pushed=-5, description="old"),
    ]
    observations_df = make_df(spark, "observations", observations)
    catalog = RepoCatalog(spark, str(tmp_path))
    assert [catalog.apply_load(observations_df, seq) for seq in (1, 2, 2)] == [
        True,
        True,
        False,
    ]
    assert_rows(catalog.read(), [("a/one", at(0), at(60), 2, "Go", 7, None, at(-5))])


def test_incremental_catalog_run_needs_only_new_observations(
    spark, awkward_dir, tmp_path
):
    observations = awkward.generate_tables()["observations"]
    median_seq = sorted(row[0] for row in observations)[len(observations) // 2]
    for is_new in (False, True):
        batch = [row for row in observations if (row[0] > median_seq) == is_new]
        data_dir = write_table(tmp_path / str(is_new), "observations", batch)
        catalog_df = upkeep.upsert_repo_catalog(
            spark, data_dir, str(tmp_path / "catalog"), loads=2
        )
    assert_matches_sql(catalog_df, upkeep_sql.UPSERT_REPO_CATALOG, awkward_dir)


def test_merge_late_lines_is_idempotent(spark, awkward_dir, tmp_path):
    line_rows = sorted(awkward.generate_tables()["wire_lines"])
    for batch in (line_rows[:300], line_rows[300:], []):
        data_dir = write_table(tmp_path, "wire_lines", batch)
        metrics_df = upkeep.merge_late_lines(spark, data_dir, str(tmp_path / "figures"))
    assert_matches_sql(metrics_df, upkeep_sql.MERGE_LATE_LINES, awkward_dir)
    assert metrics_df.select(F.count_distinct("change")).first()[0] == 3
