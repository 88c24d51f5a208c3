"""Word shingle sets and their exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from comeback.llm.text import Ragged, sizes_to_bounds, ngrams, runs, words

_COLUMN_BATCH_SIZE = 4096


def shingle_sets(block: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text without words produces none.
    """
    word_hashes = words(block)
    shingles = ngrams(word_hashes, shingle_size)
    rows = [
        (
            runs(word_hashes.row(i), n_words)
            if 0 < n_words < shingle_size
            else np.sort(shingles.row(i))
        )
        for i, n_words in enumerate(word_hashes.sizes.tolist())
    ]
    values = np.concatenate(rows)
    bounds = sizes_to_bounds([len(row) for row in rows])
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return Ragged(
        values[is_first[:-1]], sizes_to_bounds(Ragged(is_first[:-1], bounds).sums())
    )


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and ``right``.

    Multiplies binary incidence matrices restricted to the values present on both sides. For
    near-duplicates there are few such values, regardless of the number of sets.
    """
    common = np.intersect1d(
        _distinct(left.values), _distinct(right.values), assume_unique=True
    )
    coordinates = [_incidence(sets, common) for sets in (left, right)]
    counts = np.zeros((len(left.sizes), len(right.sizes)))
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        n_columns = min(_COLUMN_BATCH_SIZE, len(common) - start)
        matrices = [
            np.zeros((n_rows, n_columns), np.float32) for n_rows in counts.shape
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates, strict=True):
            batch = slice(*np.searchsorted(columns, [start, start + n_columns]))
            matrix[rows[batch], columns[batch] - start] = 1
        counts += matrices[0] @ matrices[1].T
    return counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _incidence(sets: Ragged, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return incidence matrix coordinates (set index, index in ``common``), sorted by column."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    columns = np.searchsorted(common, values)
    is_common = columns < np.searchsorted(common, values, "right")
    return sets.owners[order[is_common]], columns[is_common]
