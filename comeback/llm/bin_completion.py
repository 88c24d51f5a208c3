"""Bin packing by bin completion (Korf, 2003), for the items within a single task.

The search fills one bin at a time, starting with the largest remaining item. It tries only
undominated completions, fullest first, and prunes a branch once it has wasted too much capacity to
improve on the incumbent, which is initialized by best-fit decreasing. Items are identified only by
length, so equal-length items cause no redundant work.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]


class Packing(NamedTuple):
    """The packed ``bins``, a lower ``bound`` on the bin count, and whether optimality is proven."""

    bins: list[Bin]
    bound: int
    is_optimal: bool


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos < len(open_bins):
            free_space, bin_index = open_bins.pop(pos)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound that accounts for unfillable space next to items over half a bin."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    )
    return -(-(sum(lengths) + int(waste.max())) // capacity)


def solve_bin_packing(
    lengths: Sequence[int], capacity: int, max_steps: float
) -> Packing:
    """Return the best packing found within ``max_steps``, which may be infinite."""
    return (
        _BinCompletionSearch(lengths, capacity, max_steps).run()
        if lengths
        else Packing([], 0, True)
    )


class _BinCompletionSearch:
    """Depth-first search over bins. Yielded items stay reserved until their generator resumes."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: float) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._steps_left = max_steps
        self._stock = Counter(lengths)
        self._sizes = sorted(self._stock)
        self._total = sum(lengths)
        self._incumbent = best_fit_decreasing(lengths, capacity)

    def run(self) -> Packing:
        lower_bound = bin_count_lower_bound(self._lengths, self._capacity)
        bins: list[Bin] = []
        deepest: list[Bin] = []
        branches = [self._completions(0)]
        while branches and len(self._incumbent) > lower_bound:
            candidate = next(branches[-1], None)
            del bins[len(branches) - 1 :]
            if candidate is None:
                branches.pop()
                if len(bins) > len(deepest):
                    deepest = bins.copy()
                continue
            completion, total_waste = candidate
            bins.append(completion)
            if self._sizes:
                branches.append(self._completions(total_waste))
            else:
                self._incumbent = bins.copy()
        if self._steps_left > 0:
            return Packing(self._incumbent, lower_bound, True)
        remaining = Counter(self._lengths) - Counter(
            length for items in deepest for length in items
        )
        best = min(
            self._incumbent,
            deepest + best_fit_decreasing(remaining.elements(), self._capacity),
            key=len,
        )
        return Packing(best, lower_bound, len(best) == lower_bound)

    def _can_improve(self, total_waste: int) -> bool:
        max_waste = (len(self._incumbent) - 1) * self._capacity - self._total
        return total_waste <= max_waste and self._steps_left > 0

    def _completions(self, prior_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield undominated bins containing the largest item, each with the cumulative waste."""
        largest = self._sizes[-1]
        free_space = self._capacity - largest
        self._take(largest, 1)
        # A completion smaller than the largest single item that fits is dominated by that item.
        num_fitting = bisect_right(self._sizes, free_space)
        best_single = self._sizes[num_fitting - 1] if num_fitting else 0
        for total in range(free_space if num_fitting else 0, best_single - 1, -1):
            waste = free_space - total
            if not self._can_improve(prior_waste + waste):
                break
            for completion in self._fillings(total, largest):
                if self._can_improve(prior_waste + waste) and not self._is_dominated(
                    completion, waste
                ):
                    yield (largest, *completion), prior_waste + waste
        self._take(largest, -1)

    def _fillings(self, total: int, max_length: int) -> Iterator[Bin]:
        """Yield multisets that sum to ``total``, fewest items first to conserve small items."""
        max_count = total // self._sizes[0] if total else 0
        for count in range(-(-total // max_length), max_count + 1):
            yield from self._sets(total, count, max_length)

    def _sets(self, total: int, count: int, max_length: int) -> Iterator[Bin]:
        """Yield multisets of ``count`` items, each at most ``max_length``, summing to ``total``."""
        self._steps_left -= 1
        if count == total == 0:
            yield ()
        if count == 0 or not self._sizes:
            return
        max_length = min(max_length, total - (count - 1) * self._sizes[0])
        start = bisect_left(self._sizes, -(-total // count))
        for pos in reversed(range(start, bisect_right(self._sizes, max_length))):
            size = self._sizes[pos]
            for copies in range(min(count, self._stock[size], total // size), 0, -1):
                if self._steps_left <= 0:
                    return
                self._take(size, copies)
                for rest in self._sets(total - copies * size, count - copies, size - 1):
                    yield (size,) * copies + rest
                self._take(size, -copies)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unpacked item fits as is, or by replacing a shorter item or several items.

        When it replaces several, their combined length must not exceed its own.
        """
        subset_sums: set[int] = set()
        multi_item_sums: set[int] = set()
        for length in completion:
            multi_item_sums |= {total + length for total in subset_sums}
            subset_sums |= multi_item_sums | {length}
        self._steps_left -= len(subset_sums)
        ranges = [(length + 1, length + waste) for length in {0, *completion}]
        ranges += [(total, total + waste) for total in multi_item_sums]
        return any(
            bisect_left(self._sizes, a) < bisect_right(self._sizes, b)
            for a, b in ranges
        )

    def _take(self, size: int, copies: int) -> None:
        """Reserve ``copies`` items of the given size; a negative count releases them."""
        if not self._stock[size]:
            insort(self._sizes, size)
        self._stock[size] -= copies
        if not self._stock[size]:
            del self._sizes[bisect_left(self._sizes, size)]
