"""Detect and collapse periodic repetition in text, as found in spam and degenerate model output.

A *run* is a maximal span in which words ``period`` positions apart are equal, where ``period`` is
the smallest such distance. Runs of every period are found by internal pattern matching
(Kociumaka, Radoszewski, Rytter and Waleń, 2015), in O(n log n) steps for n words:

1. For each dyadic block of words, find occurrences within one block length to the left and right.
   They form a range of the suffix array, so these are range queries on a wavelet tree.
2. Such nearby occurrences form an arithmetic progression, whose difference is a candidate period.
3. Merge adjacent candidates with the same period, then extend both ends word by word.

No run is missed: if ``b/2 < period <= b``, four periods contain a dyadic block of ``b`` words plus
a full period on one side.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from comeback.llm.suffix_array import build_suffix_array
from comeback.llm.text import as_binaries, sizes_to_bounds, byte_mask, utf8_bytes
from comeback.llm.wavelet_tree import NONE, WaveletTree
from comeback.llm.workers import with_text_columns

MIN_REPEATS = 4
MIN_WORDS = 6

_WORD_BYTES = ~byte_mask(" \t\n\v\f\r")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def find_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add ``runs``, the periodic runs in ``text``, and ``collapsed``, the text without repeats.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run spans at least
    ``min_repeats`` periods and ``min_words`` words. Runs may overlap or nest, and are sorted by
    ``start``, then ``period``. ``collapsed`` drops each run's words after its first period and
    joins the remaining words with single spaces.

    There is no shuffle: each row is processed independently, so duplicates and skewed keys add no
    extra cost. A null or empty text has no runs and collapses to an empty string. Long texts are
    searched without chunking, using about 200 bytes of memory per word. Other columns, including
    nulls, are preserved unless they share a name with an output column. Empty input gives empty
    output.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"runs of fewer than {MIN_REPEATS} periods cannot all be found"
        )
    return with_text_columns(
        docs, partial(measure_runs, min_repeats, min_words), _RESULT_SCHEMA
    )


def measure_runs(min_repeats: int, min_words: int, block: pa.Array) -> list[pa.Array]:
    """Return the runs and the collapsed text for each text in ``block``."""
    words, bounds = _split_words(block)
    text_indices = np.repeat(np.arange(len(block)), np.diff(bounds))
    # Give each text a disjoint symbol range to search all at once without matching across texts.
    symbols = text_indices * len(words) + words.dictionary_encode().indices.to_numpy()
    starts, lengths, periods = find_sequence_runs(symbols, min_repeats, min_words)
    runs = pa.StructArray.from_arrays(
        [starts - bounds[text_indices[starts]], lengths, periods],
        ["start", "length", "period"],
    )

    start_counts = np.bincount(starts + periods, minlength=len(words) + 1)
    end_counts = np.bincount(starts + lengths, minlength=len(words) + 1)
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = pa.LargeListArray.from_arrays(
        sizes_to_bounds(keep_mask)[bounds], words.filter(keep_mask)
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(b" ", pa.large_binary())).view(
        pa.large_string()
    )
    return [pa.ListArray.from_arrays(np.searchsorted(starts, bounds), runs), collapsed]


def find_sequence_runs(
    symbols: np.ndarray, min_repeats: int, min_length: int
) -> np.ndarray:
    """Return a ``(3, n)`` array of run starts, lengths and periods, sorted by start and period."""
    matches, sizes, periods = _find_candidates(symbols)
    runs_per_size = [np.zeros((3, 0), np.int64)]
    for size in np.unique(sizes):
        runs_per_size.append(
            _extend_matches(
                symbols, matches[sizes == size], periods[sizes == size], size
            )
        )
    runs = np.hstack(runs_per_size)
    runs = runs[:, runs[1] >= np.maximum(min_repeats * runs[2], min_length)]
    return runs[:, np.lexsort(runs[[2, 0]])]


def _find_candidates(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions, sizes and periods of blocks that recur one period later.

    Each period is assigned to the smallest block size that can detect it, so no run is found twice.
    """
    suffixes, blocks = build_suffix_array(symbols)
    occurrences = WaveletTree(suffixes.astype(np.int32))
    successors = occurrences.successor(blocks.lows, blocks.highs, blocks.starts)
    predecessors = occurrences.predecessor(blocks.lows, blocks.highs, blocks.starts)
    matches = np.append(blocks.starts, predecessors)
    sizes = np.tile(blocks.lengths, 2)
    periods = np.append(successors, blocks.starts) - matches
    min_periods = np.where(sizes == 2, 1, sizes // 2 + 1)
    in_window = (matches != NONE) & (min_periods <= periods) & (periods <= sizes)
    return matches[in_window], sizes[in_window], periods[in_window]


def _extend_matches(
    symbols: np.ndarray, matches: np.ndarray, periods: np.ndarray, size: int
) -> np.ndarray:
    """Merge matches of one block size and extend them into maximal runs.

    A run's matches are contiguous, and each end needs extending by less than one block.
    """
    order = np.lexsort([matches, periods])
    matches, periods = matches[order], periods[order]
    is_boundary = (np.diff(periods) > 0) | (np.diff(matches) > size)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    starts, ends, periods = (
        matches[is_first],
        matches[is_last] + size,
        periods[is_first],
    )

    def count_leading_matches(positions: np.ndarray) -> np.ndarray:
        shifted = positions + periods[:, None]
        is_equal = symbols.take(positions, mode="clip") == symbols.take(
            shifted, mode="clip"
        )
        return np.argmin(is_equal & (positions >= 0) & (shifted < len(symbols)), axis=1)

    starts -= count_leading_matches(starts[:, None] - 1 - np.arange(size))
    ends += count_leading_matches(ends[:, None] + np.arange(size))
    return np.array([starts, ends + periods - starts, periods])


def _split_words(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with per-text bounds."""
    data, bounds = utf8_bytes(block)
    in_word = _WORD_BYTES.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = as_binaries(data[in_word], sizes_to_bounds(inclusive_ends + 1 - starts))
    return words, np.searchsorted(starts, bounds)
