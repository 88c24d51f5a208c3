"""Vectorised extraction of bytes, words and n-grams from blocks of texts.

A block is an Arrow array of large strings without nulls. Results are *ragged* arrays: one flat
array for all texts, plus ``bounds`` offsets such that text ``i`` spans ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes per byte of text, so this limits worker memory usage.
BLOCK_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"

# Scripts written without spaces between words. Their characters take 3 or 4 bytes each in UTF-8.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MIN_THREE_BYTE_LEAD = 0xE0


class Ragged(NamedTuple):
    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row (text) index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros(len(self.bounds) - 1, dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def byte_mask(characters: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte, that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    table[128:] = beyond_ascii
    return table


_WORD_BYTES = byte_mask(string.ascii_lowercase + string.digits, beyond_ascii=True)


def as_block(texts: Iterable[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive blocks of about ``BLOCK_BYTES``. A longer text gets its own block."""
    texts = texts.cast(pa.large_string())
    bounds = utf8_bytes(texts).bounds
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(bounds, bounds[start] + BLOCK_BYTES, "right") - 1
        )
        yield texts[start:end]
        start = end


def utf8_bytes(block: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of a large string or large binary array."""
    _, offsets, data = block.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(block) + 1, 8 * block.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def as_binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array, the inverse of ``utf8_bytes``. ``bounds`` count elements, not bytes."""
    offsets = bounds if data.itemsize == 1 else bounds * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def normalise_text_bytes(block: pa.Array) -> Ragged:
    """Return lower-cased UTF-8 bytes with non-ASCII separators replaced by spaces.

    A separator is any character other than a letter, mark or digit.
    """
    return utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(block), _NON_ASCII_SEPARATORS, " ")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def words(block: pa.Array) -> Ragged:
    """Return a case-insensitive 64-bit hash of each word (a run of letters, marks and digits).

    In scripts written without spaces, each character is treated as a word.
    """
    if utf8_bytes(block).values.max(initial=0) >= _MIN_THREE_BYTE_LEAD:
        block = pc.replace_substring_regex(block, _UNSPACED_SCRIPTS, r" \0 ")
    data, bounds = normalise_text_bytes(block)
    in_word = _WORD_BYTES.take(data)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[bounds] = False
    starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    return Ragged(hash_spans(data * in_word, starts), np.searchsorted(starts, bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start offset to the next, ignoring trailing zeros."""
    # Polynomial hash: weight bytes by block offset, then rescale each span's sum to offset 0.
    weights = np.full(len(data), _HASH_BASE, np.uint64)
    np.cumprod(weights, out=weights)
    scales = weights[len(data) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(data), 2**64)
    )
    weights *= data
    return mix64(np.add.reduceat(weights, starts) * scales)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` consecutive words."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count]
    for shift in range(1, length):
        combined = combined * np.uint64(_HASH_BASE) + hashes[shift : shift + count]
    return mix64(combined)


def ngrams(word_hashes: Ragged, length: int) -> Ragged:
    """Return the hashed n-grams of ``length`` words in order, without crossing text boundaries."""
    counts = np.maximum(word_hashes.sizes - length + 1, 0)
    starts = np.repeat(word_hashes.bounds[:-1], counts) + ragged_arange(counts)
    return Ragged(runs(word_hashes.values, length)[starts], sizes_to_bounds(counts))
