"""Per-task logic of the Jaccard join: filter group pairs, expand them and verify the candidates.

A tile is a size-bounded table of distinct sets (see ``shingle_sets``) with a ``rank`` column and
``is_left`` and ``is_right`` flags. Each left set is compared with the right sets of higher rank.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forgepulse.llm.batches import lengths_to_offsets, lengths_to_segment_ids

BITS_PER_CHUNK = 2**14
WORDS_PER_STEP = 2**18


def find_similar_pairs(tile: pa.Table, threshold: Fraction) -> tuple[np.ndarray, ...]:
    """Return left rows, right rows and intersection sizes of pairs with Jaccard >= ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes, ranks, is_left, is_right, n_prefix = (
        tile[name].to_numpy()
        for name in ("size", "rank", "is_left", "is_right", "n_prefix")
    )
    n_shared = pc.list_value_length(tile["shared"]).to_numpy()
    shingles = pc.list_flatten(tile["shared"]).to_numpy()
    set_ids = lengths_to_segment_ids(n_shared)
    group_ids = (
        tile["group_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, representatives = np.unique(group_ids, return_index=True)

    in_prefix = (
        np.arange(len(set_ids)) - lengths_to_offsets(n_shared)[set_ids]
        < n_prefix[set_ids]
    )
    in_prefix &= representatives[group_ids[set_ids]] == set_ids
    group_mask = np.outer(
        np.bincount(group_ids, is_left) > 0, np.bincount(group_ids, is_right) > 0
    )
    group_mask = _filter_candidate_groups(
        group_mask,
        sizes[representatives],
        shingles[in_prefix],
        group_ids[set_ids[in_prefix]],
        threshold,
    )

    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    pair_mask = group_mask[np.ix_(group_ids[left_rows], group_ids[right_rows])] & (
        ranks[left_rows, None] < ranks[right_rows]
    )
    left, right = (
        rows[indices]
        for rows, indices in zip((left_rows, right_rows), np.nonzero(pair_mask))
    )
    overlap = _compute_intersection_sizes(shingles, set_ids, left, right)
    is_match = overlap * denominator >= numerator * (
        sizes[left] + sizes[right] - overlap
    )
    return left[is_match], right[is_match], overlap[is_match]


def _filter_candidate_groups(
    group_mask: np.ndarray,
    sizes: np.ndarray,
    prefixes: np.ndarray,
    group_ids: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the group pairs that pass the length, prefix and positional filters.

    The overlap of two sets is at most their prefix overlap plus the length of the longer suffix.
    """
    numerator, denominator = threshold.as_integer_ratio()
    is_long_enough = (sizes * denominator)[:, None] >= sizes * numerator
    left, right = np.nonzero(
        np.triu((group_mask | group_mask.T) & is_long_enough & is_long_enough.T)
    )
    prefix_overlap = _compute_intersection_sizes(prefixes, group_ids, left, right)
    suffix_length = (
        -(-np.maximum(sizes[left], sizes[right]) * numerator // denominator) - 1
    )
    is_candidate = (prefix_overlap > 0) & (
        (prefix_overlap + suffix_length) * (numerator + denominator)
        >= numerator * (sizes[left] + sizes[right])
    )
    candidate_mask = np.zeros_like(group_mask)
    candidate_mask[left[is_candidate], right[is_candidate]] = True
    return candidate_mask | candidate_mask.T


def _compute_intersection_sizes(
    elements: np.ndarray, set_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the common elements of each pair of sets, building bitmaps one chunk at a time."""
    overlap = np.zeros(len(left), np.int64)
    if not len(left):
        return overlap
    _, element_ids = np.unique(elements, return_inverse=True)
    for chunk_start in range(0, element_ids.max() + 1, BITS_PER_CHUNK):
        in_chunk = (element_ids >= chunk_start) & (
            element_ids < chunk_start + BITS_PER_CHUNK
        )
        bits = element_ids[in_chunk] - chunk_start
        bitmaps = np.zeros((set_ids.max() + 1, bits.max() // 64 + 1), np.uint64)
        masks = np.uint64(1) << (bits % 64).astype(np.uint64)
        np.add.at(
            bitmaps.reshape(-1),
            set_ids[in_chunk] * bitmaps.shape[1] + bits // 64,
            masks,
        )
        batch_size = WORDS_PER_STEP // bitmaps.shape[1]
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection = bitmaps[left[batch]] & bitmaps[right[batch]]
            overlap[batch] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    return overlap


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes = np.union1d(left, right)
    left = nodes.searchsorted(left)
    right = nodes.searchsorted(right)
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
