"""Language identification by cross-parsing entropy.

Each language is modelled by a reference text. A document is parsed into the longest phrases found
in a reference, and each phrase costs the bits needed to encode an offset into that reference. The
language with the lowest bit cost is predicted, so short references are not penalised.
"""

from __future__ import annotations

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.cross_parsing import CrossParser, build_window_matrix
from comeback.llm.frames import bounded_sample
from comeback.llm.text import (
    Ragged,
    sizes_to_bounds,
    byte_mask,
    normalise_text_bytes,
    runs,
)
from comeback.llm.workers import with_text_columns

UNDETERMINED = "und"
REFERENCE_BYTES = 32_768
TEXTS_PER_LANGUAGE = 128
MODEL_BYTES = 1 << 20
MIN_SCORE = 0.5

# Content-defined chunking: a passage ends where the last few bytes hash to 0, so repeated content
# is split the same way regardless of its offset.
_MEAN_PASSAGE_BYTES = 256
_MAX_PASSAGE_BYTES = 1024
_HASHED_BYTES = 8

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTER_TRANSLATION_TABLE = np.where(
    byte_mask(string.ascii_lowercase, beyond_ascii=True), np.arange(256), _SPACE
).astype(np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """The reference text of each language. The automata are built lazily on the workers."""

    references: dict[str, bytes]

    @cached_property
    def _parsers(self) -> list[CrossParser]:
        return [CrossParser(reference) for reference in self.references.values()]

    def __call__(self, block: pa.Array) -> list:
        if not self.references:
            return [[UNDETERMINED] * len(block), np.zeros(len(block))]
        texts = _normalise_letters(block)
        windows, bounds = build_window_matrix(texts)
        phrase_counts = np.array(
            [parser.phrases(windows, bounds) for parser in self._parsers]
        )
        # A phrase is encoded as an offset into the reference or as one of 256 literal bytes.
        bit_costs = phrase_counts * np.log2(
            [[len(text) + 256] for text in self.references.values()]
        )
        costs_with_baseline = np.vstack([bit_costs, 8 * texts.sizes])
        scores = np.exp2(
            -np.logaddexp2.reduce(bit_costs.min(axis=0) - costs_with_baseline, axis=0)
        )
        has_letter = pc.match_substring_regex(block, _LETTER)
        predictions = pa.array(list(self.references)).take(bit_costs.argmin(axis=0))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]


def train_language_model(
    labelled: DataFrame,
    reference_bytes: int = REFERENCE_BYTES,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    model_bytes: int = MODEL_BYTES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The training sample is bounded. Each language's reference holds at most ``reference_bytes`` of
    passages, sampled by hash from the full length of up to ``texts_per_language`` texts, which are
    also sampled by hash. Any number of languages is supported: if the combined references would
    exceed ``model_bytes``, that budget is split equally. The automata use about 250 times that much
    memory per worker.
    """
    n_languages = labelled.agg(F.count_distinct("lang")).first()[0]
    size = max(1, min(reference_bytes, model_bytes // max(n_languages, 1)))
    text = F.make_valid_utf8("text")
    valid_docs = labelled.filter(F.col("lang").isNotNull() & text.rlike(_LETTER))
    valid_docs = valid_docs.select(F.col("lang").cast("string"), text.alias("text"))
    sample = bounded_sample(
        valid_docs, F.xxhash64("text"), texts_per_language, per=["lang"]
    )
    passages = with_text_columns(
        sample, partial(_sample_passages, size), "passages array<binary>"
    )
    by_language = (
        passages.groupBy("lang").agg(F.collect_list("passages")).toLocalIterator()
    )
    references = {lang: _build_reference(texts, size) for lang, texts in by_language}
    return LanguageModel(dict(sorted(references.items())))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based only on the full ``text``, without a shuffle.

    Case, digits and punctuation are ignored. ``score`` is the predicted language's probability
    relative to the other languages and an "unknown" baseline of 8 bits per byte, so a text in an
    unknown script scores about 0. Ties are broken by language name. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the model is empty.
    """
    return with_text_columns(docs, model, "lang_pred string, score double")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``.

    An empty model cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.references:
        return docs.filter(F.col("text").rlike(_LETTER))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_identified).select("row.*")


def _normalise_letters(block: pa.Array) -> Ragged:
    """Lower-case each text and collapse the non-letters after each word into a single space."""
    data, bounds = normalise_text_bytes(block)
    data = _LETTER_TRANSLATION_TABLE.take(data)
    is_letter = data != _SPACE
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[bounds] = False
    keep_mask = is_letter | follows_letter[:-1]
    return Ragged(data[keep_mask], sizes_to_bounds(Ragged(keep_mask, bounds).sums()))


def _sample_passages(size: int, block: pa.Array) -> list[pa.Array]:
    """Sample each text's distinct passages in ascending hash order until they reach ``size`` bytes."""
    normalised = _normalise_letters(block)
    samples = []
    for text in map(normalised.row, range(len(block))):
        is_boundary = (
            runs(text.astype(np.uint64), _HASHED_BYTES) % _MEAN_PASSAGE_BYTES == 0
        )
        passages = {
            text[offset : min(offset + _MAX_PASSAGE_BYTES, end)].tobytes()
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + _HASHED_BYTES), len(text)]
            )
            for offset in range(start, end, _MAX_PASSAGE_BYTES)
        }
        sorted_passages = sorted(
            passages, key=lambda passage: (zlib.crc32(passage), passage)
        )
        offsets = accumulate(map(len, sorted_passages), initial=0)
        samples.append(
            [
                passage
                for passage, offset in zip(sorted_passages, offsets)
                if offset < size
            ]
        )
    return [pa.array(samples, pa.list_(pa.binary()))]


def _build_reference(texts: list[list[bytes]], size: int) -> bytes:
    """Concatenate the deduplicated shared passages, then each text's unique passages round-robin.

    A header common to all languages thus appears in every reference and biases none of them. Half
    the budget is reserved for unique passages, and a long text cannot dominate the reference.
    """
    texts = sorted(list(map(bytes, passages)) for passages in texts)
    doc_freq = Counter(chain.from_iterable(texts))
    shared = b" ".join(
        passage for passage, count in doc_freq.most_common() if count > 1
    )
    unique = (
        [passage for passage in passages if doc_freq[passage] == 1]
        for passages in texts
    )
    interleaved = filter(None, chain.from_iterable(zip_longest(*unique)))
    return b" ".join([shared[: size // 2], *interleaved, shared[size // 2 :]])[:size]
