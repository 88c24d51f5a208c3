"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

See Broder et al. (2003) and Ding and Suel (2011). Each entry's scores are normalized by its score
when queried with itself. Scores therefore lie between 0 and 1, and a single threshold works for
both short and long entries.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from comeback.llm.text import sizes_to_bounds, ragged_arange

# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

BLOCK_POSTINGS = 16

# Allows for floating-point error when the same weights are summed in a different order.
ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """Postings in flat arrays, sorted by term and then entry. Entries are arrays of term hashes."""

    def __init__(self, entries: Sequence[np.ndarray]) -> None:
        lengths = np.array([len(entry) for entry in entries])
        self.size = len(entries)
        self._hashes, terms = np.unique(np.concatenate(entries), return_inverse=True)
        entry_ids = np.repeat(np.arange(self.size), lengths)
        postings, term_freqs = np.unique(
            terms * self.size + entry_ids, return_counts=True
        )
        terms, self._entries = np.divmod(postings, self.size)
        doc_freqs = np.bincount(terms)
        idf = np.log1p((self.size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[self._entries])
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        self._starts = sizes_to_bounds(doc_freqs)
        self.term_maxima = np.maximum.reduceat(self._weights, self._starts[:-1])
        block_counts = -(-doc_freqs // BLOCK_POSTINGS)
        self._first_blocks = sizes_to_bounds(block_counts)
        offsets = ragged_arange(block_counts) * BLOCK_POSTINGS
        block_starts = np.repeat(self._starts[:-1], block_counts) + offsets
        self._block_maxima = np.maximum.reduceat(self._weights, block_starts)

        self._shift = 64 - (16 * len(self._hashes)).bit_length()
        self._may_be_term = np.zeros(1 << (64 - self._shift), bool)
        self._may_be_term[self._hashes >> self._shift] = True

    def find_terms(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``hashes`` that match indexed terms, and their term IDs."""
        positions = np.flatnonzero(
            self._may_be_term.take((hashes >> self._shift).view(np.int64))
        )
        terms = np.searchsorted(self._hashes, hashes[positions]) % len(self._hashes)
        is_match = self._hashes[terms] == hashes[positions]
        return positions[is_match], terms[is_match]

    def search(
        self, terms: Sequence[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` for scores of at least ``threshold``. Terms must be distinct."""
        threshold -= ROUNDING_TOLERANCE
        # Each cursor is a tuple of (current entry, posting position, term).
        cursors = [self._seek(self._starts[term], term, 0) for term in terms]
        while True:
            cursors = sorted(cursor for cursor in cursors if cursor[0] < self.size)
            pivot = self._pivot(cursors, threshold)
            if pivot is None:
                return
            leading = bisect_left(cursors, (pivot + 1,))
            # Before this entry, no other cursor contributes and no leading cursor changes block.
            skip_to = cursors[leading][0] if leading < len(cursors) else self.size
            upper_bound = 0.0
            for _, _, term in cursors[:leading]:
                block_max, next_block = self._block_of(term, pivot)
                upper_bound, skip_to = upper_bound + block_max, min(skip_to, next_block)
            if upper_bound >= threshold:
                advanced = [
                    self._seek(pos, term, pivot) for _, pos, term in cursors[:leading]
                ]
                score = sum(
                    self._weights[pos] for entry, pos, _ in advanced if entry == pivot
                )
                if score >= threshold:
                    yield pivot, float(score)
                skip_to = pivot + 1
            cursors[:leading] = [
                self._seek(*cursor[1:], skip_to) for cursor in cursors[:leading]
            ]

    def _pivot(
        self, cursors: list[tuple[int, int, int]], threshold: float
    ) -> int | None:
        """Return the first entry that could reach the threshold, given each term's max weight."""
        upper_bound = 0.0
        for entry, _, term in cursors:
            upper_bound += self.term_maxima[term]
            if upper_bound >= threshold:
                return entry
        return None

    def _block_of(self, term: int, entry: int) -> tuple[float, int]:
        """Return the max weight of the block covering ``entry`` and the next block's first entry."""
        first_entries = self._entries[
            self._starts[term] : self._starts[term + 1] : BLOCK_POSTINGS
        ]
        next_block = bisect_left(first_entries, entry + 1)
        block_max = self._block_maxima[self._first_blocks[term] + next_block - 1]
        return block_max, (
            int(first_entries[next_block])
            if next_block < len(first_entries)
            else self.size
        )

    def _seek(self, pos: int, term: int, entry: int) -> tuple[int, int, int]:
        end = self._starts[term + 1]
        pos = bisect_left(self._entries, entry, pos, end)
        return int(self._entries[pos]) if pos < end else self.size, pos, term
