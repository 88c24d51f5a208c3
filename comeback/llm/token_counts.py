"""Count BPE tokens using a heap and a linked list, without materialising token ids."""

from __future__ import annotations

from functools import cached_property, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from comeback.llm.chunk_cache import ChunkCache
from comeback.llm.text import Ragged, as_block
from comeback.llm.workers import read_tokenizer, with_text_columns

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece encodes spaces as this marker, and treats a literal marker in the input as a space.
_SPACE_MARKER = "▁"

# A model that normalises, trims or is not BPE gives a different count for at least one of these.
_PROBE_TEXTS = ["  Two  spaces\t\n", "ﬁ Ａ é \U0002a6a5", "untokenizably 1234"]


def count_tokens(docs: DataFrame, model_path: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``n_tokens``, the number of SentencePiece tokens in the full ``text``.

    BOS and EOS tokens are not counted, and strings like ``<s>`` are treated as plain text. Null and
    empty texts have 0 tokens. Rows are processed independently, so there is no shuffle and
    duplicates get the same count. A text of n characters takes O(n log n), even without spaces.

    The model must be BPE with byte fallback and no text normalisation; other models are rejected.
    """
    return with_text_columns(docs, TokenCounter.load(model_path), "n_tokens long")


def count_chunk_tokens(text: str, ranks: dict[str, int]) -> int:
    """Count initial symbols minus merges. Out-of-vocabulary characters are one symbol per byte."""
    oov_chars = "".join([character for character in text if character not in ranks])
    return (
        len(text) - len(oov_chars) + len(oov_chars.encode()) - count_merges(text, ranks)
    )


def count_merges(text: str, ranks: dict[str, int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair (the leftmost on ties)."""
    size = len(text)
    # Symbols are identified by start offset. A symbol removed by a merge has a next offset of -1.
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := ranks.get(text[left : left + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        n_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        before, after = prev_start[left], next_start[end]
        if before >= 0 and (rank := ranks.get(text[before:end])) is not None:
            heappush(heap, (rank, before, left, end))
        if end < size and (rank := ranks.get(text[left:after])) is not None:
            heappush(heap, (rank, left, end, after))
    return n_merges


class TokenCounter:
    """Counts tokens in blocks of texts, given the merge rank of each vocabulary piece."""

    def __init__(self, ranks: dict[str, int]) -> None:
        self._ranks = ranks

    @classmethod
    def load(cls, model_path: str) -> TokenCounter:
        model = SentencePieceProcessor(model_proto=read_tokenizer(model_path))
        scores = {
            model.id_to_piece(piece).replace(_SPACE_MARKER, " "): model.get_score(piece)
            for piece in range(model.get_piece_size())
            if not (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_byte(piece)
            )
        }
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        (counts,) = cls(ranks)(as_block(_PROBE_TEXTS))
        if counts.tolist() != [len(model.encode(probe)) for probe in _PROBE_TEXTS]:
            raise ValueError(
                f"{model_path} is no plain byte-pair model with byte fallback"
            )
        return cls(ranks)

    def __call__(self, block: pa.Array) -> list[np.ndarray]:
        prefixed = [
            text and " " + text.replace(_SPACE_MARKER, " ")
            for text in block.to_pylist()
        ]
        return [self._chunks.apply(as_block(prefixed)).sums()]

    @cached_property
    def _chunks(self) -> ChunkCache:
        """A chunk cache that splits texts between characters that are not adjacent in any piece.

        No merge can cross such a boundary.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        # 0xFF is a safe delimiter between pieces because it never occurs in UTF-8.
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self._ranks)), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        return ChunkCache(can_split, partial(_count_chunks, self._ranks))


def _count_chunks(ranks: dict[str, int], chunks: list[str]) -> Ragged:
    counts = [count_chunk_tokens(chunk, ranks) for chunk in chunks]
    return Ragged(np.array(counts), np.arange(len(chunks) + 1))
