"""A binary file format for token ids that supports random-access range reads.

Each document is split into blocks of ``BLOCK_IDS`` ids; the last block may be shorter. All numbers
are little-endian, and sizes in parentheses are in bytes.

==========  ==========================================================================
words       8 bytes each: the ``simple8b``-encoded blocks, in order
blocks      per block, its end offset in words (8) and the CRC-32 of its words (4)
documents   per document, its ``doc_id`` (8), a null flag (1) and its token count (8)
footer      the word, block and document counts (8 each), the CRC-32 of the two
            preceding index tables (4), and ``MAGIC``
==========  ==========================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from comeback.llm import simple8b
from comeback.llm.text import (
    Ragged,
    as_binaries,
    sizes_to_bounds,
    ragged_arange,
    utf8_bytes,
)

MAGIC = b"S8B1"
BLOCK_IDS = 1024

# Target number of ids per decoded batch. Longer documents are decoded whole, one at a time.
BATCH_IDS = 1 << 19

_FOOTER = struct.Struct("<qqqI4s")
_BLOCK_DTYPE = np.dtype([("end", "<i8"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])


def encode_documents(doc_ids: pa.Array, token_ids: Ragged) -> pa.RecordBatch:
    """Encode token ids into one row per document, in the format ``TokenFileWriter`` expects."""
    block_sizes, block_bounds = _block_sizes(token_ids.sizes)
    words = simple8b.encode(Ragged(token_ids.values, sizes_to_bounds(block_sizes)))
    columns = {
        "doc_id": doc_ids,
        "n_tokens": token_ids.sizes,
        "words": as_binaries(words.values, words.bounds[block_bounds]),
        "block_words": pa.ListArray.from_arrays(block_bounds, words.sizes),
    }
    return pa.record_batch(columns)


class TokenFileWriter:
    """Streams encoded documents to a file, buffering only the two index tables until ``finish``."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self._sink = sink
        self._blocks = bytearray()
        self._documents = bytearray()
        self._words = 0

    def append(self, batch: pa.RecordBatch) -> None:
        data = utf8_bytes(batch["words"]).values
        words = Ragged(
            data.view("<u8"), sizes_to_bounds(batch["block_words"].flatten().to_numpy())
        )
        blocks = (self._words + words.bounds[1:], _checksums(words))
        doc_ids = batch["doc_id"]
        documents = (doc_ids.fill_null(0), doc_ids.is_null(), batch["n_tokens"])
        self._blocks += np.rec.fromarrays(blocks, _BLOCK_DTYPE).tobytes()
        self._documents += np.rec.fromarrays(documents, _DOCUMENT_DTYPE).tobytes()
        self._words += len(words.values)
        self._sink.write(data)

    def finish(self) -> None:
        tables = self._blocks + self._documents
        counts = (
            len(self._blocks) // _BLOCK_DTYPE.itemsize,
            len(self._documents) // _DOCUMENT_DTYPE.itemsize,
        )
        self._sink.write(
            tables + _FOOTER.pack(self._words, *counts, zlib.crc32(tables), MAGIC)
        )


class TokenFile:
    """A token file reader. Every read is validated, and corrupt data raises ``ValueError``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        end = source.size() - _FOOTER.size
        if end < 0 or not (footer := source.read_at(_FOOTER.size, end)).endswith(MAGIC):
            raise ValueError("not a whole file of token ids")
        n_words, n_blocks, n_docs, crc, _ = _FOOTER.unpack(footer)
        size = n_blocks * _BLOCK_DTYPE.itemsize + n_docs * _DOCUMENT_DTYPE.itemsize
        if (
            8 * n_words + size != end
            or zlib.crc32(tables := source.read_at(size, 8 * n_words)) != crc
        ):
            raise ValueError("the tables of a file of token ids are damaged")
        self._blocks = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks)
        self._documents = np.frombuffer(
            tables, _DOCUMENT_DTYPE, n_docs, self._blocks.nbytes
        )
        self._word_bounds = np.append(0, self._blocks["end"])
        self._id_bounds = sizes_to_bounds(
            _block_sizes(self._documents["n_tokens"]).values
        )

    def __len__(self) -> int:
        return int(self._id_bounds[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``start:stop``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"the file has no ids {start}:{stop}")
        start_block = np.searchsorted(self._id_bounds, start, "right") - 1
        end_block = np.searchsorted(self._id_bounds, stop)
        offsets = self._word_bounds[start_block : end_block + 1]
        data = self._source.read_at(8 * (offsets[-1] - offsets[0]), 8 * offsets[0])
        words = Ragged(np.frombuffer(data, "<u8"), offsets - offsets[0])
        if _checksums(words) != self._blocks["crc"][start_block:end_block].tolist():
            raise ValueError("a block of a file of token ids is damaged")
        token_ids = simple8b.decode(
            words, np.diff(self._id_bounds[start_block : end_block + 1])
        )
        return token_ids[
            start - self._id_bounds[start_block] : stop - self._id_bounds[start_block]
        ]

    def documents(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
        bounds = sizes_to_bounds(self._documents["n_tokens"])
        batch_starts = np.unique(bounds[:-1] // BATCH_IDS, return_index=True)[1]
        for start, end in pairwise([*batch_starts, len(self._documents)]):
            docs = self._documents[start:end]
            offsets = bounds[start : end + 1]
            columns = {
                "doc_id": pa.array(docs["doc_id"].copy(), mask=docs["is_null"].copy()),
                "start": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": as_binaries(
                    self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)


def _block_sizes(n_tokens: np.ndarray) -> Ragged:
    """Return the number of ids in each block, grouped by document."""
    block_counts = -(-n_tokens // BLOCK_IDS)
    remaining = np.repeat(n_tokens, block_counts) - BLOCK_IDS * ragged_arange(
        block_counts
    )
    return Ragged(np.minimum(remaining, BLOCK_IDS), sizes_to_bounds(block_counts))


def _checksums(words: Ragged) -> list[int]:
    return [
        zlib.crc32(words.values[start:end])
        for start, end in pairwise(words.bounds.tolist())
    ]
