"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from forgepulse.llm.jaccard_join import (
    SET_OVERHEAD_WEIGHT,
    MAX_TILE_WEIGHT,
    JaccardJoin,
    drop_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def get_shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 4, 1)) if words else ()
    return frozenset(b" ".join(words[start : start + 5]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], percent: int = 75
) -> list[tuple]:
    pairs = []
    for (i, left), (j, right) in combinations(sorted(shingle_sets.items()), 2):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (
                union_size := len(left) + len(right) - overlap
            ):
                pairs.append((i, j, overlap / union_size))
    return pairs


def brute_force_components(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {i: get_shingles(text) for i, text in texts.items()}
    components = {i: {i} for i in shingle_sets}
    for i, j, _ in brute_force_similar_pairs(shingle_sets):
        if components[i] is not components[j]:
            components[i] |= components[j]
            components.update(dict.fromkeys(components[j], components[i]))
    return [(i, len(shingle_sets[i]), min(components[i])) for i in shingle_sets]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate exact and near duplicates by applying up to two word edits to earlier texts."""
    rng = random.Random(seed)
    texts = [generate_text(n, n).split() for n in (6, 30, 60, 60, 90)]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = rng.choice(
                [[], ["x"], [str(rng.random())]]
            )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "seed, tile_weight", [(1, MAX_TILE_WEIGHT), (2, 6 * SET_OVERHEAD_WEIGHT)]
)
def test_components_match_brute_force_with_and_without_tiling(spark, seed, tile_weight):
    texts = generate_near_duplicates(seed)
    jaccard_join = JaccardJoin(documents(spark, texts), tile_weight=tile_weight)
    assert_rows(
        jaccard_join.components(), brute_force_components(dict(enumerate(texts)))
    )


def test_finds_pairs_and_exact_duplicates_with_custom_threshold(spark):
    texts = generate_near_duplicates(3)
    shingle_sets = [get_shingles(text) for text in texts]
    jaccard_join = JaccardJoin(
        documents(spark, texts), threshold=0.6, tile_weight=15 * SET_OVERHEAD_WEIGHT
    )
    assert_rows(
        jaccard_join.pairs(),
        brute_force_similar_pairs(
            {shingle_sets.index(s): s for s in shingle_sets}, percent=60
        ),
    )
    expected_duplicates = [
        (i, shingle_sets.index(s))
        for i, s in enumerate(shingle_sets)
        if s and shingle_sets.index(s) < i
    ]
    assert_rows(jaccard_join.copies(), expected_duplicates)


def test_threshold_boundary_case_folding_and_short_texts(spark):
    words = [f"w{n}" for n in range(105)]
    boundary_texts = [" ".join(words[:n]) for n in (104, 79)] + [
        " ".join(words[::-1][:n]) for n in (105, 79)
    ]
    texts = [
        *boundary_texts,
        "A b",
        "a\tB ",
        "a b c",
        "É b",
        "é b",
        "a a a a a",
        "a a a a a a a",
    ]
    rows = JaccardJoin(documents(spark, texts)).components().orderBy("doc_id").collect()
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 9]
    assert [row.n_shingles for row in rows] == [100, 75, 101, 75, *[1] * 7]


def test_handles_edge_case_documents(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} and more"]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert_rows(
        JaccardJoin(docs_df).components(),
        brute_force_components(dict(enumerate(texts))),
    )
    assert_rows(JaccardJoin(documents(spark, [])).components(), [])


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (-5, "a"),
        (-5, "a"),
        (7, "a"),
        (7, "a"),
        (None, "a"),
        (8, None),
        (9, None),
        (2**63 - 1, "b"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [i for i, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[4:]])
