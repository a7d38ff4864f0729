"""Bin packing over a size histogram: dominance reduction followed by best-fit decreasing.

Items of the same size are interchangeable, so a plan only records how many bins hold each
combination of sizes. Plan length and running time depend only on the capacity, not on the number
of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding the ``(size, copies)`` runs in order."""

    bins: int
    runs: tuple[tuple[int, int], ...]
    is_dominant: bool = False


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``histogram[size]`` items of every size from 1 to ``capacity``."""
    fixed_patterns, remaining = reduce_instance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items from some optimal packing, and the remaining items.

    Implements the reduction of Martello and Toth (1990). Removing items only removes
    alternatives, so a dominant set stays dominant and is repeated until its items run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns, prev_n_patterns = [], None
    while prev_n_patterns != len(patterns):
        prev_n_patterns = len(patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (partners := _find_dominant_partners(size, counts)) is not None
            ):
                runs = tuple(sorted(Counter([size, *partners]).items(), reverse=True))
                n_bins = min(
                    int(counts[item_size]) // copies for item_size, copies in runs
                )
                for item_size, copies in runs:
                    counts[item_size] -= n_bins * copies
                patterns.append(BinPattern(n_bins, runs, is_dominant=True))
    return patterns, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def _find_dominant_partners(size: int, counts: np.ndarray) -> list[int] | None:
    """Return the dominant set of sizes to pack with an item, or ``None`` if none can be proven.

    Set A dominates set B if B can be partitioned into subsets that each fit in one item of A.
    """
    residual = len(counts) - 1 - size
    available = counts[: residual + 1] - (np.arange(residual + 1) == size)
    candidates = np.repeat(np.arange(residual + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == residual:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None

    fits_with_largest = candidates[:-1][candidates[:-1] <= residual - largest]
    second = int(fits_with_largest.max(initial=0))
    # For each candidate, find the largest feasible pair in which it is the smaller item.
    pair_idx = np.searchsorted(candidates, residual - candidates, side="right") - 1
    is_pair = pair_idx > np.arange(len(candidates))
    if (
        is_pair & (candidates > second) & (candidates + candidates[pair_idx] > largest)
    ).any():
        return None
    return [largest, second] if second else [largest]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin that can hold it.

    That bin remains the best fit for items of the same size until no more fit, so groups of
    identical bins are filled in one step and each size adds at most two patterns.
    """
    empty_bins = BinPattern(sum(histogram.values()), ())
    by_residual = [(capacity, empty_bins)]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            residual, pattern = by_residual.pop(bisect_left(by_residual, (size,)))
            copies = min(residual // size, remaining)
            n_bins = min(pattern.bins, remaining // copies)
            insort(
                by_residual,
                (
                    residual - size * copies,
                    BinPattern(n_bins, (*pattern.runs, (size, copies))),
                ),
            )
            if n_bins < pattern.bins:
                insort(
                    by_residual,
                    (residual, pattern._replace(bins=pattern.bins - n_bins)),
                )
            remaining -= n_bins * copies
    return [pattern for _, pattern in by_residual if pattern.runs]
