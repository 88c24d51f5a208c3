"""Byte-level encoding that produces the same token IDs as ``tokenizers``, several times faster.

Texts are split at the tokenizer's own boundaries, and each distinct chunk is encoded once.
"""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from comeback.llm.chunk_cache import ChunkCache
from comeback.llm.text import Ragged, as_binaries, byte_mask, utf8_bytes

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

# A plain word is a run of letters, with an optional leading space or newline and optional trailing
# punctuation. This pattern splits such words as the byte-level pattern does; tabs delimit them.
_PUNCTUATION = ".,;:!?"
_WORD_PARTS = rf"[^{_PUNCTUATION}\n\t]+|[{_PUNCTUATION}]+|\n|\t"


class ByteLevelEncoder:
    """Encodes batches of text from a tokenizer's JSON definition, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._cuts = _build_split_table(json.loads(tokenizer_json))
        self._ranks = _build_merge_ranks(tokenizer_json)

    @cached_property
    def _chunks(self) -> ChunkCache:
        return ChunkCache(self._cuts, _ChunkEncoder(self._definition, self._ranks))

    def encode(self, texts: pa.Array) -> Ragged:
        return self._chunks.apply(texts)


class _ChunkEncoder:
    """Encodes chunks as token IDs. Plain words need only BPE merges, so use a faster rank table."""

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = ranks and tiktoken.Encoding(
            "words", pat_str=_WORD_PARTS, mergeable_ranks=ranks, special_tokens={}
        )

    def __call__(self, chunks: list[str]) -> Ragged:
        is_word = np.array(
            [
                chunk[chunk[0] in " \n" :].rstrip(_PUNCTUATION).isalpha()
                for chunk in chunks
            ]
        )
        is_word &= bool(self._words)
        fallback_ids = [
            np.array(
                self._tokenizer.encode(chunk, add_special_tokens=False).ids, "u4"
            ).tobytes()
            for chunk in compress(chunks, (~is_word).tolist())
        ]
        parts = [pa.array(fallback_ids, pa.large_binary())]
        if is_word.any():
            parts.append(self._merge(list(compress(chunks, is_word.tolist()))))
        order = (
            np.where(is_word, len(fallback_ids) + is_word.cumsum(), (~is_word).cumsum())
            - 1
        )
        ids, offsets = utf8_bytes(pa.concat_arrays(parts).take(order))
        return Ragged(ids.view(np.uint32), offsets // 4)

    def _merge(self, words: list[str]) -> pa.Array:
        ids = self._words.encode_to_numpy(
            "\t".join(["", *words, ""]), disallowed_special=()
        )
        separators = np.flatnonzero(ids == self._words.encode_single_token("\t"))
        return as_binaries(
            np.delete(ids, separators), separators - np.arange(len(separators))
        )


def _build_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None if merging by lowest ID may not match the merge list.

    The two match if IDs increase in merge order and each token's bytes merge back into that token.
    """
    model = json.loads(tokenizer_json)["model"]
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    merged = ["".join(pair).replace(" ", "") for pair in model.get("merges", ())]
    tokens = [*_BYTE_TO_UNICODE, *merged]
    if not merged or model.get("dropout") or model.get("ignore_merges"):
        return None
    if any([part.value for part in tokenize(token)] != [token] for token in tokens):
        return None
    if any(model["vocab"][a] >= model["vocab"][b] for a, b in pairwise(merged)):
        return None
    to_bytes = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    return {
        token.translate(to_bytes).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _build_split_table(tokenizer_config: dict) -> np.ndarray:
    """Build a lookup table of byte pairs between which the tokenizer always splits.

    The byte-level pattern ends a token where whitespace follows a visible character, and where
    punctuation or a digit follows a letter. Added tokens are never split.
    """
    visible = byte_mask(string.ascii_letters + string.digits + string.punctuation, True)
    visible[
        [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()]
    ] = False
    split_table = np.outer(visible, byte_mask(" \n"))
    split_table |= np.outer(
        byte_mask(string.ascii_letters), byte_mask(string.punctuation + string.digits)
    )
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    is_supported = (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    for token in tokenizer_config["added_tokens"]:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_supported &= not (token["lstrip"] or token["rstrip"] or token["single_word"])
        is_supported &= any(bracket in token["content"] for bracket in "<[")
        split_table[content[:-1], content[1:]] = False
    if not is_supported:
        raise ValueError(
            "packing needs a byte-level tokenizer without normalising or added words"
        )
    return split_table
