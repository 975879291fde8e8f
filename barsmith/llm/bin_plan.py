"""Bin packing on a histogram of sizes: dominance reduction, then best fit decreasing.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990.
Bin A dominates bin B if B's items can be partitioned into subsets that are each no larger than a distinct item of A.
A bin that dominates all others with the same largest item is part of some optimal packing, so it is fixed permanently.

Items of equal size are interchangeable and are processed in bulk, so the running time depends on the capacity rather
than the number of items.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of `count` identical bins, with item `sizes` in descending order."""

    sizes: tuple[int, ...]
    count: int
    fixed: bool


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns that pack exactly the items in `histogram`, a map of size (1 to `capacity`) to count."""
    size_counts = np.zeros(capacity + 1, np.int64)
    size_counts[list(histogram)] = list(histogram.values())
    return extract_dominant_bins(size_counts) + best_fit_decreasing(size_counts)


def extract_dominant_bins(size_counts: np.ndarray) -> list[BinPattern]:
    """Extract dominant bins of up to three items until none remain, decrementing `size_counts` in place.

    Removing items only removes competing bins, so a bin stays dominant for as many copies as the counts allow.
    """
    patterns, prev_length = [], -1
    while prev_length < len(patterns):
        prev_length = len(patterns)
        for size in np.flatnonzero(size_counts)[::-1].tolist():
            while (
                size_counts[size]
                and (completion := _find_dominant_completion(size, size_counts))
                is not None
            ):
                sizes, multiplicities = np.unique(
                    [size, *completion], return_counts=True
                )
                count = int((size_counts[sizes] // multiplicities).min())
                size_counts[sizes] -= count * multiplicities
                patterns.append(
                    BinPattern(
                        tuple(sorted([size, *completion], reverse=True)), count, True
                    )
                )
    return patterns


def _find_dominant_completion(size: int, size_counts: np.ndarray) -> list[int] | None:
    """Return the sizes that complete a dominant bin for an item of `size`, or None if dominance cannot be proven."""
    residual = len(size_counts) - 1 - size
    available = size_counts[: residual + 1] - (np.arange(residual + 1) == size)
    candidates = np.repeat(np.arange(residual + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == residual:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that still fits.
    pair_indices = (
        np.minimum(
            candidates.searchsorted(residual - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if (larger + smaller <= largest).all():
        return [largest]
    if larger[-1] == largest and smaller[-1] == smaller.max():
        return [largest, int(smaller[-1])]
    return None


def best_fit_decreasing(size_counts: np.ndarray) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in. Identical bins are filled in bulk."""
    capacity = len(size_counts) - 1
    bins_by_residual = defaultdict(list)
    residuals = []

    def add_bins(sizes: tuple[int, ...], count: int, residual: int) -> None:
        if count:
            if not bins_by_residual[residual]:
                insort(residuals, residual)
            bins_by_residual[residual].append(BinPattern(sizes, count, False))

    for size in np.flatnonzero(size_counts)[::-1].tolist():
        remaining = int(size_counts[size])
        while remaining:
            if (index := bisect_left(residuals, size)) < len(residuals):
                residual = residuals[index]
                sizes, count, _ = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    del residuals[index]
            else:
                residual, sizes, count = capacity, (), remaining
            # A bin remains the best fit after an item is added, so pack as many items of this size as it can hold.
            items_per_bin = min(residual // size, remaining)
            filled_bins = min(count, remaining // items_per_bin)
            add_bins(
                sizes + (size,) * items_per_bin,
                filled_bins,
                residual - items_per_bin * size,
            )
            add_bins(sizes, count - filled_bins if sizes else 0, residual)
            remaining -= filled_bins * items_per_bin
    return [pattern for residual in residuals for pattern in bins_by_residual[residual]]
