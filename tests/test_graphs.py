"""Tests for graph algorithms and word grouping against brute-force implementations."""

from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.operators import cooccurrence
from forgepulse.operators.cooccurrence import find_word_groups
from forgepulse.operators.graphs import connected_components, page_rank
from tests.building import make_df
from tests.comparing import assert_rows


def _find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_edges = list(pairwise(Random(0).sample(range(400), 400)))
    star_edges = [(999, leaf) for leaf in range(500, 560)]
    edges = [*path_edges, *star_edges, *star_edges, (-1, -2), (-2, -3), (-3, -1)]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert_rows(
        result_df,
        [
            (node, min(component))
            for node, component in _find_connected_components(edges).items()
        ],
    )


@pytest.mark.parametrize("limits", [{}, {"broadcast_nodes": 0, "edges_per_shard": 4}])
def test_page_rank_matches_reference_when_broadcast_or_sharded(spark, limits):
    size, rng = 30, np.random.default_rng(0)
    weights = np.triu(
        rng.integers(1, 5, (size, size)) * (rng.random((size, size)) < 0.1), 1
    )
    weights[0, 1:] = 1
    weights = weights + weights.T
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(size, 1 / size)
    for _ in range(7):
        scores = 0.15 / size + 0.85 * scores @ transition_matrix

    degrees = np.count_nonzero(weights, axis=1)
    edges = [
        (a, b, transition_matrix[a, b], degrees[a], 1 / size)
        for a, b in np.argwhere(weights)
    ]
    schema = "source bigint, target bigint, share double, degree bigint, prior double"
    assert_rows(
        page_rank(make_df(spark, schema, edges), 7, 0.85, **limits), enumerate(scores)
    )


@pytest.mark.parametrize(("min_repos", "min_share"), [(3, 0.25), (2, 0.5), (4, 0.125)])
def test_pruning_preserves_word_groups(spark, min_repos, min_share):
    rng = Random(min_repos)
    vocabulary = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    texts = []
    for _ in range(500):
        text = set()
        for start in rng.sample(
            range(0, len(vocabulary), 4), rng.choice([1, 1, 1, 2, 3, 8])
        ):
            text |= {
                vocabulary[start + i] for i in range(4) if rng.random() < 1 / (i + 1)
            }
        texts += [text] * rng.choice([1] * 30 + [3])

    word_counts = Counter(word for text in texts for word in text)
    pair_counts = Counter(
        pair for text in texts for pair in combinations(sorted(text), 2)
    )
    groups = _find_connected_components(
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= min_repos and n >= min_share * (word_counts[a] + word_counts[b] - n)
    )
    assert len({min(group) for group in groups.values()}) > 10
    repos_df = make_df(
        spark, "description string", [(" ".join(text).title(),) for text in texts]
    )
    expected = [
        (word, min(group), len(group), word_counts[word])
        for word, group in groups.items()
    ]
    assert_rows(find_word_groups(repos_df, min_repos, min_share), expected)


def test_large_template_variants_form_one_group_without_pair_explosion(spark):
    template = ["".join(letters) for letters in product("abcdefgh", repeat=5)]
    texts = [
        (" ".join([*template, extra_word]),) for extra_word in ("x", "y", "z", "z")
    ]
    result_df = find_word_groups(make_df(spark, "description string", texts))
    assert_rows(result_df, [(word, "aaaaa", len(template), 4) for word in template])


def test_pairs_from_long_texts_are_pruned_and_spread_across_partitions(
    spark, monkeypatch
):
    """Words linked purely by chance account for about a fifth of all pairs in this data."""
    rng = Random(0)
    original_pair_rows = cooccurrence._pair_rows
    captured_dfs = []
    vocabulary = ["".join(letters) for letters in product("abcdefgh", repeat=4)]
    texts = [(" ".join(rng.sample(vocabulary, 800)),) for _ in range(30)]

    def capture_pair_rows(*args):
        captured_dfs.append(original_pair_rows(*args))
        return captured_dfs[0]

    monkeypatch.setattr(cooccurrence, "_pair_rows", capture_pair_rows)
    find_word_groups(make_df(spark, "description string", texts))
    partition_counts = (
        captured_dfs[0].groupBy("text_id", F.spark_partition_id()).count().collect()
    )
    pairs_per_text = 800 * 799 // 2
    assert sum(row["count"] for row in partition_counts) < 30 * pairs_per_text / 5
    largest = max(partition_counts, key=lambda row: row["count"])
    text_pair_count = sum(
        row["count"] for row in partition_counts if row.text_id == largest.text_id
    )
    assert largest["count"] < text_pair_count / 2
