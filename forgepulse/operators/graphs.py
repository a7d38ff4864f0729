"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.workspace import cached, materialize

ITERATIONS_PER_CHECKPOINT = 5
# With two 8-byte columns per node, a broadcast of this many nodes stays below 100 MB.
MAX_BROADCAST_NODES = 1_000_000
EDGES_PER_SHARD = 500_000


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph and return ``node, score``.

    ``edges`` lists each edge in both directions as ``source, target``, with its ``share`` of the
    source's total weight, the source's ``degree``, and the ``prior``, which is the initial score
    of every node in its subgraph.

    The edges are partitioned once and cached. Scores are broadcast for graphs of up to
    ``broadcast_nodes`` nodes and shuffled otherwise. In that case, the edges of high-degree nodes
    are salted into shards and the node's score is replicated to each shard to avoid skew.
    """
    edges = materialize(edges)
    scores = materialize(
        edges.select("source", "degree", F.col("prior").alias("score")).distinct()
    )
    use_broadcast = scores.count() <= broadcast_nodes
    num_shards = F.ceil(F.col("degree") / edges_per_shard)
    if use_broadcast:
        edges = edges.repartition("target")
    else:
        sharded_edges = edges.withColumn(
            "shard", F.pmod(F.xxhash64("target"), num_shards)
        )
        edges = sharded_edges.repartition("source", "shard")

    updated_score = (1 - damping) * F.max("prior") + damping * F.sum(
        F.col("score") * F.col("share")
    )
    with cached(edges.drop("degree")) as cached_edges:
        for iteration in range(1, iterations + 1):
            if use_broadcast:
                contributions = cached_edges.join(F.broadcast(scores), "source")
            else:
                replicated_scores = scores.withColumn(
                    "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
                )
                contributions = cached_edges.join(
                    replicated_scores, ["source", "shard"]
                )
            scores = contributions.groupBy(F.col("target").alias("source")).agg(
                F.count("*").alias("degree"), updated_score.alias("score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.select(F.col("source").alias("node"), "score")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's minimum node as ``root``.

    Alternating large-star and small-star steps (Kiveris et al., 2014) reduce every component to a
    star. Long chains converge in a polylogarithmic number of steps, and the edge count never grows.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.where(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return members.union(members.select("root", "root").distinct())


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return each node with a smaller neighbour as ``node_col``, and the smallest as ``least``.

    The result is materialized so that adaptive query execution can split the skewed partitions of
    high-degree nodes when it is joined back.
    """
    return materialize(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    joined_df = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
        "node", "is_high"
    )
    is_inner = (F.bool_or("is_high") & (F.count("*") > 1)).alias("is_inner")
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(is_inner)
        .where("is_inner")
        .isEmpty()
    )
