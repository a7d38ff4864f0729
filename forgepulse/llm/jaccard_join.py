"""Exact Jaccard self-join of word shingle sets by grouped prefix filtering (Bouros et al., 2012).

Identical sets are deduplicated, and sets with the same size and prefix form a group. Groups that
share a prefix shingle are assigned to the same cell, where group pairs are filtered, expanded to
their members and verified. All shingles with the same minimum group share a cell, so each set is
shuffled a few times rather than once per shingle. Candidate pairs are never materialised as rows,
and a skewed cell that is too large for one task is split into tiles.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forgepulse.llm import set_tiles
from forgepulse.llm.shingle_sets import build_shingle_sets
from forgepulse.operators.graphs import connected_components
from forgepulse.operators.ranking import first_per_key
from forgepulse.workspace import broadcast_if_small, materialize, store

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Approximate number of shingles on each side of a tile. Each set also adds a fixed overhead,
# which bounds the number of pairs in a tile of short texts.
MAX_TILE_WEIGHT = 500_000
SET_OVERHEAD_WEIGHT = 2000
# The first pass over a skewed cell need not find every edge, so its partitions are smaller by
# this factor.
INITIAL_SEARCH_SPLITS = 4
MAX_RANK = 2**63 - 1


class JaccardJoin:
    """Match all ``documents`` whose shingle sets have a Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and A-Z are lower-cased. A text's set contains its distinct
    runs of ``shingle_words`` words, or one shingle of all its words if it has fewer. Shingles are
    compared by 64-bit hash. The threshold is inclusive.

    A null, empty or blank text has an empty set and never matches; the same applies to a row with
    a null ``doc_id``. Rows with the same id are treated as one document with the matches of all
    their texts. Empty input returns no rows, and other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        tile_weight: int = MAX_TILE_WEIGHT,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must lie above 0 and at most at 1, not at {threshold}"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_weight = tile_weight
        self._rows = build_shingle_sets(documents, shingle_words, self._threshold)
        self._open_rows = self._rows.dropna(subset=["doc_id", "set_key"])
        self._sets = store(
            first_per_key(self._open_rows, ["set_key"], ["doc_id"]), "distinct-sets"
        )
        self._seats = store(self._seat_sets(), "cells")

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component.

        Edges that cannot change a component are skipped. Small partitions of a skewed cell are
        first searched independently. Only the sets left outside the cell's largest component are
        then compared with all others, so the cost of a huge near-duplicate cluster is roughly
        linear in its size.
        """
        partition_ids = F.array_distinct(
            F.array(_hash_partition_id("n_parts", 0), _hash_partition_id("n_parts", 1))
        )
        is_skewed = F.col("n_parts") > 1
        n_initial_parts = F.when(
            is_skewed, F.col("n_parts") * INITIAL_SEARCH_SPLITS
        ).otherwise(1)
        partitioned = self._seats.withColumn("n_parts", n_initial_parts).withColumn(
            "part", F.explode(partition_ids)
        )
        partitioned = partitioned.withColumns(
            dict.fromkeys(["node", "rank"], F.col("doc_id"))
        )
        edges = self._spanning_links(
            _assign_tiles(partitioned, F.col("part"), F.col("part"), True, True)
        )
        roots = connected_components(edges.union(materialize(self.copies())))

        skewed = self._seats.where(is_skewed)
        if not skewed.isEmpty():
            roots = materialize(roots)
            merged = connected_components(
                self._spanning_links(self._outsider_tiles(skewed, roots))
            )
            remapped = roots.join(
                materialize(merged).toDF("root", "new_root"), "root", "left"
            )
            remapped = remapped.select(
                "node", F.coalesce("new_root", "root").alias("root")
            )
            roots = remapped.union(merged).distinct()
        labelled = self._rows.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        return labelled.select(
            "doc_id", F.col("size").alias("n_shingles"), component_id
        )

    def copies(self) -> DataFrame:
        """Return ``doc_id, representative`` for each document with the same set as a lower id."""
        representatives = self._sets.select(
            "set_key", F.col("doc_id").alias("representative")
        )
        members = self._open_rows.join(representatives, "set_key").select(
            "doc_id", "representative"
        )
        return members.where(F.col("doc_id") != F.col("representative"))

    def pairs(self) -> DataFrame:
        """Return ``left_id, right_id, similarity`` for each matching pair of distinct sets.

        The lower id comes first. Each set is identified by its minimum ``doc_id``; ``copies``
        lists its other documents.
        """
        assignments = self._seats.withColumns(
            dict.fromkeys(["node", "rank"], F.col("doc_id"))
        )
        assignments = assignments.withColumn("n_left_parts", F.col("n_parts"))
        threshold = self._threshold

        def verify_pairs(tile: pa.Table) -> pa.Table:
            left, right, overlap = set_tiles.find_similar_pairs(tile, threshold)
            ids = tile["node"].to_numpy()
            sizes = tile["size"].to_numpy()
            similarity = overlap / (sizes[left] + sizes[right] - overlap)
            return pa.table(
                {"left_id": ids[left], "right_id": ids[right], "similarity": similarity}
            )

        schema = "left_id bigint, right_id bigint, similarity double"
        return (
            self._tiles(_build_tile_grid(assignments, assignments))
            .applyInArrow(verify_pairs, schema)
            .distinct()
        )

    def _seat_sets(self) -> DataFrame:
        """Assign each set to every cell in which it may have a match.

        Returns ``cell, set_key, doc_id, weight, n_parts``.
        """
        prefix = F.slice("shared", 1, F.col("n_prefix")).alias("prefix")
        groups = self._sets.select("group_key", prefix).groupBy("group_key")
        groups = materialize(
            groups.agg(F.count("*").alias("n_sets"), F.first("prefix").alias("prefix"))
        )
        # A hash collision is harmless: the two groups would just share their cells.
        group_hash = F.xxhash64("group_key").alias("group")
        postings = groups.select(
            group_hash, "n_sets", F.explode("prefix").alias("shingle")
        )
        cells = postings.groupBy("shingle").agg(
            F.min("group").alias("cell"), F.sum("n_sets").alias("n")
        )
        cells = materialize(cells.where(F.col("n") > 1).drop("n"))
        cell_groups = materialize(
            postings.join(cells, "shingle").select("cell", "group").distinct()
        )

        weight = (F.col("size") + SET_OVERHEAD_WEIGHT).alias("weight")
        members = self._sets.select(group_hash, "set_key", "doc_id", weight)
        assignments = materialize(cell_groups.join(members, "group").drop("group"))
        partition_counts = assignments.groupBy("cell").agg(
            self._n_parts().alias("n_parts")
        )
        return assignments.join(materialize(partition_counts), "cell")

    def _n_parts(self) -> Column:
        """Return the number of partitions for a cell, which is 1 if it fits in a single tile.

        Skewed cells get half-full partitions, because a set may be assigned to two of them.
        """
        load = F.sum("weight") / self._tile_weight
        return F.when(load <= 1, 1).otherwise(F.ceil(2 * load))

    def _outsider_tiles(self, skewed: DataFrame, roots: DataFrame) -> DataFrame:
        """Build tiles that compare sets outside a cell's largest component with all its sets."""
        labelled = skewed.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        labelled = materialize(
            labelled.withColumn("node", F.coalesce("root", "doc_id"))
        )
        component_weights = labelled.groupBy("cell", "node").agg(
            F.sum("weight").alias("weight")
        )
        remaining_weight = F.sum("weight") - F.max("weight")
        largest_components = component_weights.groupBy("cell").agg(
            F.max(F.struct("weight", "node"))["node"].alias("main"),
            F.ceil(2 * remaining_weight / self._tile_weight).alias("n_left_parts"),
        )
        assignments = labelled.join(
            materialize(largest_components.where(F.col("n_left_parts") > 0)), "cell"
        )
        is_outside_largest = F.col("node") != F.col("main")
        assignments = assignments.withColumn(
            "rank", F.when(is_outside_largest, F.col("node")).otherwise(MAX_RANK)
        )
        return _build_tile_grid(assignments.where(is_outside_largest), assignments)

    def _tiles(self, tile_assignments: DataFrame) -> GroupedData:
        """Join the tile assignments to their shingle sets and group by tile."""
        return (
            tile_assignments.join(self._sets, "set_key")
            .drop("set_key")
            .groupBy("cell", "row", "column")
        )

    def _spanning_links(self, tile_assignments: DataFrame) -> DataFrame:
        """Return a spanning forest per tile, preserving connectivity with fewer edges than sets."""
        threshold = self._threshold

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            left, right, _ = set_tiles.find_similar_pairs(tile, threshold)
            ids = tile["node"].to_numpy()
            return pa.table(
                list(set_tiles.build_spanning_forest(ids[left], ids[right])),
                ["node", "root"],
            )

        return self._tiles(tile_assignments).applyInArrow(
            find_spanning_edges, "node bigint, root bigint"
        )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``JaccardJoin`` component, unchanged.

    If several rows share that id, the first in ``text`` order is kept. Rows with a null id or no
    words match nothing and are kept.
    """
    doc_roots = (
        JaccardJoin(documents, threshold).components().dropna().groupBy("doc_id")
    )
    doc_roots = doc_roots.agg(
        F.count("*").alias("n_rows"), F.min("component_id").alias("root")
    )
    is_root = F.col("doc_id") == F.col("root")
    duplicate_ids = broadcast_if_small(
        doc_roots.where(~is_root | (F.col("n_rows") > 1))
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti")
    repeated_roots = duplicate_ids.where(is_root)
    if not repeated_roots.isEmpty():
        repeated_rows = rows.join(repeated_roots, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            first_per_key(
                repeated_rows, ["doc_id"], [F.col("row.text").asc_nulls_last()]
            )
        )
    return deduplicated.select("row.*")


def _hash_partition_id(n_parts_col: str, salt: int = 0) -> Column:
    return F.pmod(F.xxhash64("cell", "set_key", F.lit(salt)), F.col(n_parts_col))


def _assign_tiles(
    assignments: DataFrame, row: Column, column: Column, is_left: bool, is_right: bool
) -> DataFrame:
    """Assign sets to tiles. A set's matches are reported under its ``node`` id."""
    side_flags = F.lit(is_left).alias("is_left"), F.lit(is_right).alias("is_right")
    tile_keys = "cell", row.alias("row"), column.alias("column")
    return assignments.select(*tile_keys, *side_flags, "set_key", "node", "rank")


def _build_tile_grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """Build a tile grid that pairs each left set in a cell with each right set exactly once."""
    all_rows, all_columns = (
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
        for count_col in ("n_left_parts", "n_parts")
    )
    left_tiles = _assign_tiles(
        left, _hash_partition_id("n_left_parts"), all_columns, True, False
    )
    return left_tiles.union(
        _assign_tiles(right, all_rows, _hash_partition_id("n_parts"), False, True)
    )
