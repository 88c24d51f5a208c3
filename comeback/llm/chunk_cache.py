"""Memoize an expensive function over text chunks to avoid recomputing repeated chunks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comeback.llm.text import Ragged, as_binaries, hash_spans, utf8_bytes

# The cache is cleared once it exceeds this size, which is enough for over a million words.
MAX_BYTES = 50_000_000

_SLOT_BITS = 22


class ChunkCache:
    """Caches results per chunk, splitting between bytes ``a`` and ``b`` if ``split_table[a, b]``.

    ``compute`` takes a list of chunks and returns any number of 32-bit values for each. The hash
    only selects a slot; the bytes are then compared, so a collision causes a cache miss and never
    an incorrect result.
    """

    def __init__(
        self, split_table: np.ndarray, compute: Callable[[list[str]], Ragged]
    ) -> None:
        self._cuts = split_table.ravel()
        self._compute = compute
        self._forget()

    def apply(self, texts: pa.Array) -> Ragged:
        """Return the values of each text's chunks, concatenated in order."""
        data, bounds = utf8_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = as_binaries(data, chunk_bounds).dictionary_encode()
        values, offsets = utf8_bytes(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        if self._chunks.nbytes + self._values.nbytes > MAX_BYTES:
            self._forget()
        return Ragged(
            values.view(np.uint32), offsets[np.searchsorted(chunk_bounds, bounds)] // 4
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        data, bounds = utf8_bytes(chunks)
        slots = (hash_spans(data, bounds[:-1]) >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._chunks.take(entries), chunks).to_numpy(
            zero_copy_only=False
        )
        if len(misses := chunks.filter(is_miss)):
            values, bounds = self._compute(
                misses.view(pa.large_string()).to_numpy(False).tolist()
            )
            self._values.extend(as_binaries(values.astype(np.uint32), bounds))
            self._entries[slots[is_miss]] = entries[is_miss] = self._chunks.extend(
                misses
            )
        return self._values.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._chunks, self._values = _BinaryBuffer(), _BinaryBuffer()


class _BinaryBuffer:
    """An append-only list of byte strings backed by two flat arrays. Index 0 is an empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = bytearray(np.zeros(2, np.int64))

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds)

    def extend(self, binaries: pa.Array) -> np.ndarray:
        """Append the byte strings and return their indices."""
        start_index = len(self._bounds) // 8 - 1
        data, bounds = utf8_bytes(binaries)
        self._bounds += (len(self._data) + bounds[1:]).tobytes()
        self._data += data.tobytes()
        return start_index + np.arange(len(binaries))

    def take(self, indices: np.ndarray) -> pa.Array:
        data = np.frombuffer(self._data, np.uint8)
        bounds = np.frombuffer(self._bounds, np.int64)
        return as_binaries(data, bounds).take(indices)
