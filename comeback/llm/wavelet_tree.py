"""Vectorised range successor and predecessor queries over a sequence of integers."""

from __future__ import annotations

import numpy as np

# Sentinel returned when a range has no matching value.
NONE = -1


class _Level:
    """A packed bit vector with one bit per value and a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._zeros = len(bits) - np.count_nonzero(bits)

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions into the 0-bit and 1-bit partitions of the next level."""
        word = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        ones = self._before.take(word) + np.bitwise_count(self._words.take(word) & mask)
        return positions - ones, self._zeros + ones


class WaveletTree:
    """A wavelet tree of non-negative integers, stored level by level (Claude and Navarro, 2012).

    Uses two bits per value per level. Queries traverse the levels from the most significant bit.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels: list[tuple[int, _Level]] = []
        for bit in reversed(range(int(values.max(initial=0) + 1).bit_length())):
            is_one = values & (1 << bit) != 0
            self._levels.append((1 << bit, _Level(is_one)))
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])
        self._limit = (1 << len(self._levels)) - 1

    def successor(
        self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """For each query, return the smallest element in ``start:end`` greater than the value."""
        ranges = np.array([starts, ends], np.int64)
        return self._nth(ranges, self._count_below(ranges, values + 1))

    def predecessor(
        self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """For each query, return the largest element in ``start:end`` less than the value."""
        ranges = np.array([starts, ends], np.int64)
        return self._nth(ranges, self._count_below(ranges, values) - 1)

    def _count_below(self, ranges: np.ndarray, values: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(values), np.int64)
        values = values.clip(0, self._limit)
        for bit, level in self._levels:
            zeros, ones = level.children(ranges)
            is_one = values & bit != 0
            counts += (zeros[1] - zeros[0]) * is_one
            ranges = np.where(is_one, ones, zeros)
        return counts

    def _nth(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the element with the given zero-based rank in each range, or ``NONE``."""
        exists = (ranks >= 0) & (ranks < ranges[1] - ranges[0])
        result = np.zeros(len(ranks), np.int64)
        for bit, level in self._levels:
            zeros, ones = level.children(ranges)
            n_zeros = zeros[1] - zeros[0]
            is_one = ranks >= n_zeros
            result += bit * is_one
            ranks = ranks - n_zeros * is_one
            ranges = np.where(is_one, ones, zeros)
        return np.where(exists, result, NONE)
