"""Suffix array construction for numeric sequences by prefix doubling (Manber and Myers, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class RepeatedBlocks(NamedTuple):
    """Repeated substrings of a sequence. Each occurs at the positions ``suffixes[low:high]``."""

    starts: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, RepeatedBlocks]:
    """Return the suffix array and the dyadic blocks that occur more than once.

    A dyadic block is 2, 4, 8, ... symbols long and starts at a multiple of its length. Each round
    doubles the sorted prefix length, so the suffixes that remain tied are the occurrences of
    repeated blocks of that length. Only tied suffixes are sorted again.
    """
    n = len(symbols)
    suffixes = np.arange(n)
    tied = np.arange(n)
    keys = symbols
    prefix_length = 1
    # A suffix's rank is the start index of its tie group plus one. The empty suffix has rank 0.
    ranks = np.zeros(n + 1, np.int64)
    blocks = [np.zeros((4, 0), np.int64)]
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = starts = suffixes[tied[order]]
        keys = keys[order]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(group_starts, append=len(keys))
        lows = np.repeat(tied[group_starts], sizes)
        sizes = np.repeat(sizes, sizes)
        ranks[starts] = lows + 1
        still_tied = np.flatnonzero(sizes > 1)
        tied = tied[still_tied]
        starts = starts[still_tied]
        lows = lows[still_tied]
        sizes = sizes[still_tied]
        if prefix_length > 1:
            aligned = np.flatnonzero(starts & (prefix_length - 1) == 0)
            lengths = np.full(len(aligned), prefix_length)
            blocks.append(
                np.array(
                    [
                        starts[aligned],
                        lengths,
                        lows[aligned],
                        lows[aligned] + sizes[aligned],
                    ]
                )
            )
        keys = lows * (n + 1) + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes, RepeatedBlocks(*np.hstack(blocks))
