"""Upserts into plain Parquet, for clusters that have no table format with ``MERGE``.

Tables are merge-on-read: an upsert writes only its own rows to a new commit directory, and
readers select the latest row per key. A commit becomes visible once Spark writes its ``_SUCCESS``
marker and is immutable afterwards, so readers never see a partial write and retries cannot corrupt
existing data. Commits are also recorded in a paginated ``_index``, so the few live commits can be
found without listing every directory.
"""

import math
import operator
import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse import filesystem
from forgepulse.operators.ranking import first_per_key
from forgepulse.sources.tables import create_empty_df
from forgepulse.workspace import BROADCAST_BYTES, cached, estimate_row_bytes

COMMIT_NAME = re.compile(r"commit=(-?\d+)_(-?\d+)_[0-9a-f]+")
MAX_LIVE_COMMITS = 16
VERSIONS_PER_PAGE = 256
MAX_STRETCHES = 64


class Commit(NamedTuple):
    """A directory containing the upserts for versions ``first`` through ``last``."""

    first: int
    last: int
    folder: str


class KeyedTable:
    """A single-writer table with one row per key and monotonically increasing versions.

    The first key column must never be null; the others are nullable.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version bigint, _removed boolean"
        )
        self.columns = self._stored_schema.fieldNames()[:-2]

    def newest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if the table has no commits."""
        commits = self._live_commits()
        return commits[0].last if commits else None

    def next_version(self) -> int:
        """Return the next version number, for writers that do not track their own."""
        return (self.newest_version() or 0) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        commits = self._live_commits(before)
        return self._visible(self._scan(commits), commits)

    def lookup(
        self,
        lookup_df: DataFrame,
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on the key columns it contains.

        Files are sorted by key, so predicate pushdown skips data that is outside the requested
        ranges of the leading key or fails ``where``, a predicate on key columns. If the lookup
        keys are small enough to broadcast, only matching stored rows are shuffled.
        """
        commits = self._live_commits(before)
        df = self._scan(commits) if where is None else self._scan(commits).where(where)
        if commits:
            keys = [key for key in self.keys if key in lookup_df.columns]
            key_filter, size_bytes = _get_key_filter_and_size(lookup_df.select(*keys))
            lookup_df = lookup_df.select(*keys).distinct().alias("wanted")
            lookup_df = (
                F.broadcast(lookup_df) if size_bytes <= BROADCAST_BYTES else lookup_df
            )
            join_cond = [
                F.col(f"stored.{key}").eqNullSafe(F.col(f"wanted.{key}"))
                for key in keys
            ]
            df = (
                df.where(key_filter)
                .alias("stored")
                .join(lookup_df, join_cond, "left_semi")
            )
        return self._visible(df, commits)

    def signed_changes(self, df: DataFrame, version: int) -> DataFrame:
        """Return ``df`` with ``sign`` 1 and the rows it replaces with -1, for incremental sums."""
        replaced_df = self.lookup(df, before=version).withColumn("sign", F.lit(-1))
        return replaced_df.unionByName(df.select(*self.columns, F.lit(1).alias("sign")))

    def newest_rows(self) -> DataFrame:
        """Return the rows written by the latest version."""
        latest_commits = self._live_commits()[:1]
        return self._visible(self._scan(latest_commits), latest_commits)

    def newest_changes(self) -> DataFrame:
        """Return the latest upsert's rows with ``sign`` 1, and replaced or deleted rows with -1."""
        changes_df = self._scan(self._live_commits()[:1])
        old_df = self.lookup(changes_df, before=self.newest_version()).withColumn(
            "sign", F.lit(-1)
        )
        return self.newest_rows().withColumn("sign", F.lit(1)).unionByName(old_df)

    def upsert(
        self, df: DataFrame, version: int, replacing: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` and delete any keys in ``replacing`` that are absent from it.

        Idempotent: returns ``False`` without writing if the version was already applied.
        """
        commits = self._live_commits()
        if commits and version <= commits[0].last:
            return False
        if len(commits) >= MAX_LIVE_COMMITS:
            self._compact(commits)
        changes_df = df.select(*self.columns, F.lit(False).alias("_removed"))
        if replacing is not None:
            tombstones_df = replacing.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df.withColumn("_version", F.lit(version)), version, version)
        return True

    def rewrite(self, df: DataFrame, version: int) -> bool:
        """Overwrite the table with ``df``, superseding all earlier commits; see ``upsert``."""
        commits = self._live_commits()
        if commits and version <= commits[0].last:
            return False
        snapshot_df = df.withColumns(
            {"_version": F.lit(version), "_removed": F.lit(False)}
        )
        self._write(snapshot_df, commits[-1].first if commits else version, version)
        return True

    def merge(
        self, df: DataFrame, version: int, combine_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Union ``df`` with the stored rows for its keys, apply ``combine_fn`` and upsert."""
        latest_version = self.newest_version()
        if latest_version is not None and version <= latest_version:
            return False
        with cached(df.select(*self.columns)) as incoming_df:
            existing_df = self.lookup(incoming_df, before=version)
            return self.upsert(
                combine_fn(existing_df.unionByName(incoming_df)), version
            )

    def add(self, df: DataFrame, version: int) -> bool:
        """Add the values in ``df`` to those stored under the same keys."""
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]
        return self.merge(
            df, version, lambda union_df: union_df.groupBy(*self.keys).agg(*sums)
        )

    def superseded_folders(self) -> list[str]:
        """List commit directories that new readers no longer use, for a retention job to delete."""
        live = self._live_commits()
        older_commits = [
            commit
            for commit in self._commits(self.path)
            if live and commit.last < live[0].last
        ]
        return [commit.folder for commit in older_commits if commit not in live]

    def _commits(self, directory: str) -> list[Commit]:
        """List the commits in ``directory``, ordered by latest version, then by widest range."""
        matches = map(
            COMMIT_NAME.fullmatch, filesystem.child_names(self.spark, directory)
        )
        commits = (
            Commit(int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        )
        return sorted(
            commits, key=lambda commit: (-commit.last, commit.first, commit.folder)
        )

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the completed commits that cover each version exactly once, latest first."""
        index_path, live = f"{self.path}/_index", []
        pages = sorted(
            map(int, filesystem.child_names(self.spark, index_path)), reverse=True
        )
        # Fall back to listing the table directory if there is no index yet.
        page_paths = {
            page * VERSIONS_PER_PAGE: f"{index_path}/{page}" for page in pages
        }
        before = math.inf if before is None else before
        for min_version, page_path in (page_paths or {-math.inf: self.path}).items():
            for commit in self._commits(page_path) if min_version < before else ():
                if commit.last < before and filesystem.exists(
                    self.spark, f"{commit.folder}/_SUCCESS"
                ):
                    live.append(commit)
                    before = commit.first
        return live

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(commit.folder for commit in commits))

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [F.desc("_version"), "_removed"])

    def _visible(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row per key, excluding tombstones.

        A single commit has no duplicate keys, so it is read without a shuffle.
        """
        latest_df = self._newest(df) if len(commits) > 1 else df
        return latest_df.where(~F.col("_removed")).select(*self.columns)

    def _compact(self, commits: Sequence[Commit]) -> None:
        """Compact the latest commits into one.

        A large older commit is skipped until the newer commits' combined size reaches its own.
        """
        sizes = [
            filesystem.size_in_bytes(self.spark, commit.folder) for commit in commits
        ]
        count = len(commits) // 2
        while count < len(commits) and sizes[count] <= sum(sizes[:count]):
            count += 1
        to_compact = commits[:count]
        self._write(
            self._newest(self._scan(to_compact)),
            to_compact[-1].first,
            to_compact[0].last,
        )

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        typed_df = df.select(
            *(F.col(f.name).cast(f.dataType) for f in self._stored_schema)
        )
        writer = typed_df.sortWithinPartitions(*self.keys).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        folder = f"{self.path}/commit={first}_{last}_{uuid.uuid4().hex[:12]}"
        is_indexed = filesystem.exists(self.spark, f"{self.path}/_index")
        for commit in [
            *([] if is_indexed else self._live_commits()),
            Commit(first, last, folder),
        ]:
            page = commit.last // VERSIONS_PER_PAGE
            name = commit.folder.rpartition("/")[2]
            filesystem.create_empty_file(
                self.spark, f"{self.path}/_index/{page}/{name}"
            )
        writer.partitionBy(*self.partition_by).parquet(folder)


def _get_key_filter_and_size(keys: DataFrame) -> tuple[Column, int]:
    """Return a literal range filter on the first column and the estimated byte size of ``keys``.

    Widely separated values are bucketed into separate ranges, so that one late-arriving row does
    not force a scan of all the data after it.
    """
    name, dtype = keys.dtypes[0]
    # Python's local datetimes cannot represent every instant, so collect epoch microseconds.
    value = F.unix_micros(name) if dtype == "timestamp" else F.col(name)
    bucket_bits = {"timestamp": 30, "bigint": 16}
    bucket = F.shiftright(value, bucket_bits[dtype]) if dtype in bucket_bits else value
    bucketed_df = keys.select(
        bucket.alias("stretch"),
        value.alias("value"),
        estimate_row_bytes(keys).alias("size"),
    )
    aggs = F.min("value"), F.max("value"), F.sum("size")
    stats = (
        bucketed_df.groupBy("stretch")
        .agg(*aggs)
        .drop("stretch")
        .take(MAX_STRETCHES + 1)
    )
    if len(stats) > MAX_STRETCHES:
        stats = bucketed_df.select(*aggs).collect()

    def to_literal(x: object) -> Column:
        return (
            F.timestamp_micros(F.lit(x).cast("bigint"))
            if dtype == "timestamp"
            else F.lit(x)
        )

    ranges = (
        F.col(name).between(to_literal(low), to_literal(high)) for low, high, _ in stats
    )
    return reduce(operator.or_, ranges, F.lit(False)), sum(size for *_, size in stats)
