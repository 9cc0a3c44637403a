"""Bin packing on a histogram of item lengths: Martello-Toth reduction, then best fit decreasing.

Items of equal length are interchangeable, as are bins with the same content. Time and memory therefore
depend only on the bin capacity, not on the number of items in the histogram.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins. `content` holds (item length, items per bin) pairs."""

    content: tuple[tuple[int, int], ...]
    count: int


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], list[BinGroup]]:
    """Return the bins fixed by the reduction and the best-fit bins for the remaining items."""
    fixed_bins, remainder = reduce_instance(histogram, capacity)
    return fixed_bins, best_fit(remainder, capacity)


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that provably belong to an optimal packing, and the remaining histogram.

    Removing items only removes alternatives, so a dominant set stays dominant while its items are available, and
    all its copies are fixed in one step. Each step exhausts a length or leaves at most two items of that length.
    """
    item_counts = np.zeros(capacity + 1, np.int64)
    item_counts[list(histogram)] = list(histogram.values())
    fixed_bins, prev_count = [], -1
    while len(fixed_bins) > prev_count:
        prev_count = len(fixed_bins)
        for length in np.flatnonzero(item_counts)[::-1].tolist():
            while (
                item_counts[length]
                and (
                    completion := _find_dominant_completion(
                        item_counts, length, capacity - length
                    )
                )
                is not None
            ):
                content = Counter([length, *completion])
                num_bins = min(
                    int(item_counts[item]) // copies for item, copies in content.items()
                )
                for item, copies in content.items():
                    item_counts[item] -= num_bins * copies
                fixed_bins.append(BinGroup(tuple(content.items()), num_bins))
    return fixed_bins, {
        length: int(item_counts[length])
        for length in np.flatnonzero(item_counts).tolist()
    }


def _find_dominant_completion(
    item_counts: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Return the item lengths that complete a bin and dominate every other completion, or None if unproven."""
    available = item_counts[: free_space + 1].copy()
    if length <= free_space:
        available[length] -= 1
    # The dominance checks use at most three items, so three copies of each length are enough.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # Two more items fit, but never three. Pair each candidate with the largest smaller one that still fits.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    if largest >= (larger + smaller).max():
        return [largest]
    if larger[-1] == largest and smaller[-1] == smaller.max():
        return [largest, int(smaller[-1])]
    return None


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack each item, longest first, into the fullest bin it fits in, opening a new bin if needed."""
    bins_by_space: list[tuple[int, BinGroup]] = [
        (capacity, BinGroup((), sum(histogram.values())))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, group = bins_by_space.pop(bisect_left(bins_by_space, (length,)))
            # A bin remains the best fit for items of this length until no more fit.
            copies = min(free_space // length, remaining)
            num_bins = min(group.count, remaining // copies)
            insort(
                bins_by_space,
                (
                    free_space - copies * length,
                    BinGroup((*group.content, (length, copies)), num_bins),
                ),
            )
            if num_bins < group.count:
                insort(
                    bins_by_space,
                    (free_space, BinGroup(group.content, group.count - num_bins)),
                )
            remaining -= num_bins * copies
    return [group for _, group in bins_by_space if group.content]
