"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its prefix. Its id is a 1 bit followed by that
prefix, so bucket 1 is the whole table and bucket ``b`` splits into ``2b`` and ``2b + 1``. When rows
are added, only the buckets that overflow get new ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.workspace import broadcast_if_small, materialize

MAX_SHARD_BYTES = 32 * 2**20
ID_BYTES = 8
HASH_BITS = 60
BITS_PER_PASS = 12


def document_size_bytes() -> Column:
    """Return the bytes a document adds to its shard: its id plus its UTF-8 text."""
    return ID_BYTES + F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def build_shard_directory(
    documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Split buckets, starting from the whole table, until each holds at most ``max_bytes``.

    Returns ``shard_id, prefix, depth, n_docs, n_bytes, oversized``. The buckets, including empty
    ones, cover the whole hash space so that new documents can also be looked up. Each pass
    aggregates sizes for the next ``BITS_PER_PASS`` bits, only within buckets still over the limit.

    Rows are hashed by ``doc_id``, or by text if the id is null. Rows with the same hash cannot be
    split: a text over the limit, or duplicates of an id that together exceed it, get their own
    shard flagged ``oversized``. A bucket exactly at the limit is not split, null text is treated as
    empty, an empty table yields one empty shard, and other columns are ignored.
    """
    pending = materialize(
        documents.select(
            _leaf_bucket_key().alias("key"), document_size_bytes().alias("n_bytes")
        )
    )
    should_split = (F.col("n_bytes") > max_bytes) & (
        F.col("least") != F.col("greatest")
    )
    buckets = None
    for start_depth in range(0, HASH_BITS, BITS_PER_PASS):
        end_depth = start_depth + BITS_PER_PASS
        pass_buckets = materialize(
            _compute_bucket_sizes(
                pending, start_depth + 1 if start_depth else 0, end_depth
            )
        )
        buckets = pass_buckets if buckets is None else buckets.unionByName(pass_buckets)
        overflowing = pass_buckets.where(
            should_split & (_bucket_depth("shard_id") == end_depth)
        ).select("shard_id")
        if overflowing.isEmpty():
            break
        join_condition = _bucket_at_depth(F.col("key"), end_depth) == F.col("shard_id")
        pending = materialize(
            pending.join(broadcast_if_small(overflowing), join_condition, "left_semi")
        )

    child_ids = F.explode(F.expr("array(2 * shard_id, 2 * shard_id + 1)")).alias(
        "shard_id"
    )
    tree_nodes = (
        buckets.where(should_split)
        .select(child_ids)
        .union(documents.sparkSession.range(1, 2, 1, 1))
    )
    leaves = tree_nodes.join(buckets, "shard_id", "left").fillna(0).where(~should_split)
    return materialize(
        leaves.select(
            "shard_id",
            F.substr(F.bin("shard_id"), F.lit(2)).alias("prefix"),
            _bucket_depth("shard_id").alias("depth"),
            "n_docs",
            "n_bytes",
            (F.col("n_bytes") > max_bytes).alias("oversized"),
        )
    )


def assign_shards(documents: DataFrame, directory: DataFrame) -> DataFrame:
    """Return ``documents`` with a ``shard_id`` column, replacing any existing one.

    The directory is indexed by hash prefix, with each bucket filling all slots that start with its
    prefix. A separate index is built for every ``BITS_PER_PASS`` bits of depth, so that a few deep
    buckets do not multiply the slot count of all the others.
    """
    tier = F.ceil(F.greatest("depth", F.lit(1)) / BITS_PER_PASS)
    tier_depths = sorted(directory.groupBy(tier).agg(F.max("depth")).collect())
    rows = documents.drop("shard_id").select(
        F.struct("*").alias("row"), _leaf_bucket_key().alias("key")
    )
    for tier_id, depth in tier_depths:
        n_slots = F.expr(f"shiftleft(1L, {depth} - depth)")
        slots = F.sequence(
            F.col("shard_id") * n_slots, (F.col("shard_id") + 1) * n_slots - 1
        )
        index = directory.where(tier == tier_id).select(
            F.explode(slots).alias("slot"), F.col("shard_id").alias(f"shard_{tier_id}")
        )
        join_condition = _bucket_at_depth(F.col("key"), depth) == F.col("slot")
        rows = rows.join(broadcast_if_small(index), join_condition, "left").drop("slot")
    shard_id = F.coalesce(*(f"shard_{tier_id}" for tier_id, _ in tier_depths))
    return rows.select("row.*", shard_id.alias("shard_id"))


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under a new path and return the shard directory.

    Shards are written to ``documents/shard_id=N``. The shard directory is written last, to
    ``directory``, so its presence marks the output as complete.
    """
    directory = build_shard_directory(documents, max_bytes)
    sharded = assign_shards(documents, directory).repartition("shard_id")
    writer = sharded.sortWithinPartitions("shard_id", _leaf_bucket_key()).write
    writer.partitionBy("shard_id").parquet(f"{path}/documents")
    directory.hint("rebalance").write.parquet(f"{path}/directory")
    return directory


def _leaf_bucket_key() -> Column:
    """Return a row's bucket id at maximum depth: a 1 bit followed by ``HASH_BITS`` hash bits."""
    row_hash = F.xxhash64(
        F.col("doc_id").cast("bigint"), F.when(F.isnull("doc_id"), F.col("text"))
    )
    return F.shiftrightunsigned(row_hash, 64 - HASH_BITS).bitwiseOR(
        F.lit(1 << HASH_BITS)
    )


def _bucket_at_depth(key: Column, depth: int) -> Column:
    return F.shiftright(key, HASH_BITS - depth)


def _bucket_depth(bucket_col: str) -> Column:
    return F.length(F.bin(bucket_col)) - 1


def _compute_bucket_sizes(rows: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute the size and key range of every non-empty bucket in the inclusive depth range."""
    deepest_buckets = rows.groupBy(
        _bucket_at_depth(F.col("key"), max_depth).alias("shard_id")
    ).agg(
        F.count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
    )
    ancestor_ids = F.array(
        *(F.shiftright("shard_id", shift) for shift in range(max_depth - min_depth + 1))
    )
    return (
        deepest_buckets.withColumn("shard_id", F.explode(ancestor_ids))
        .groupBy("shard_id")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
