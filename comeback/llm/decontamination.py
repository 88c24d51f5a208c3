"""Detect benchmark test items in training documents.

Items are indexed with BM25, using short word n-grams as terms. Each document passage is a query,
block-max WAND retrieves all items above a score threshold, and each candidate is verified by its
question and answer overlap. The index is shipped to the executors, so the corpus is not shuffled
and passages shared by many documents do not become hot keys.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from comeback.llm.bm25 import ROUNDING_TOLERANCE, Bm25Index
from comeback.llm.frames import scratch, stored, with_bloom_filter_flag
from comeback.llm.text import Ragged, blocks, ngrams, runs, words
from comeback.llm.workers import unused_column_name, text_or_empty, with_text_columns
from comeback.operators.skew import skew_aware_left_join

logger = logging.getLogger(__name__)

# Approximate bytes of items per index shard. An index needs about 10x that in worker memory.
INDEX_BYTES = 8_000_000

_LEAKS_TYPE = (
    "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double,"
    " first_word: long, end_word: long>>"
)


@dataclass(frozen=True)
class LeakSettings:
    """Retrieval parameters and match thresholds for leak detection. Lengths are in words.

    Attributes:
        stride: Passages start every ``stride`` words and span two strides. Items are indexed in
            chunks of at most ``stride``, so each chunk fits entirely within some passage.
        term_words: Length of the n-grams used as index terms.
        min_score: Minimum BM25 score to retrieve a chunk, as a fraction of its self-match score.
        run_words: Length of the n-grams used to measure overlap. A shorter answer is one n-gram.
        min_question_overlap: Fraction of the question's words that must overlap.
        min_answer_overlap: The same for the answer, if any. Use 0 to match on the question alone.
        min_overlap_words: For longer questions, a smaller overlap is treated as coincidental,
            regardless of the fraction.
        long_overlap_words: A question overlap this long is sufficient, regardless of the fraction.
        min_question_words: Shorter questions also occur in clean text, so their answer is appended.
            Like any question of up to ``min_overlap_words``, they must match in full.
    """

    stride: int = 64
    term_words: int = 3
    min_score: float = 0.25
    run_words: int = 4
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    min_overlap_words: int = 10
    long_overlap_words: int = 50
    min_question_words: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.term_words <= self.min_question_words
            or self.min_score <= ROUNDING_TOLERANCE
        ):
            raise ValueError(
                "a question must hold a term, and min_score must be positive"
            )

    def words_needed(self, question_words: int) -> float:
        """Return the minimum number of overlapping words for a question of this length."""
        threshold = min(
            self.min_question_overlap * question_words, self.long_overlap_words
        )
        return max(threshold, min(question_words, self.min_overlap_words))


DEFAULT_LEAK_SETTINGS = LeakSettings()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = DEFAULT_LEAK_SETTINGS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the items found in ``text``, sorted by ``item_id``.

    ``items`` has ``item_id``, ``question`` and optionally ``answer``. Each leak has the item's id,
    its best retrieval ``score``, ``question_overlap``, ``answer_overlap`` (null without an answer),
    and the question's word span in the document. Case, punctuation and whitespace are ignored.
    The list is empty if the text is null or empty, or if there are no items. Duplicate items
    count once; items that tie, or differ only in their id, are all reported.

    The total item size is computed first. Above ``index_bytes``, the items are hash-partitioned
    into shards of that size. Texts are then scanned once per shard, and only hits are materialised.
    """
    answer = text_or_empty("answer") if "answer" in items.columns else F.lit("")
    items = items.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text_or_empty("question")).alias("question"),
        F.make_valid_utf8(answer).alias("answer"),
    ).distinct()
    total_bytes = items.selectExpr(
        "sum(octet_length(question) + octet_length(answer) + 16)"
    ).first()[0]
    num_shards = max(1, -(-(total_bytes or 0) // index_bytes))
    if num_shards == 1:
        return _search_single_index(docs, items, settings)
    shard_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
    return _search_sharded_index(
        docs, [items.where(shard_id == i) for i in range(num_shards)], settings
    )


def find_unsearchable_items(
    items: DataFrame, settings: LeakSettings = DEFAULT_LEAK_SETTINGS
) -> DataFrame:
    """Return the items shorter than one index term, which ``find_leaks`` skips with a warning.

    By default these have at most two words, including the answer, and would match clean text.
    """
    fields = [
        text_or_empty(name) for name in ("question", "answer") if name in items.columns
    ]
    df = items.select(
        F.struct("*").alias("item"), F.concat_ws(" ", *fields).alias("text")
    )
    df = with_text_columns(df, _word_counts, "n_words long")
    return df.where(F.col("n_words") < settings.term_words).select("item.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = DEFAULT_LEAK_SETTINGS
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    df = find_leaks(docs.select(F.struct("*").alias("row"), "text"), items, settings)
    return df.where(F.size("leaks") == 0).select("row.*")


def _search_single_index(
    docs: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Add the ``leaks`` column for items that fit in a single index."""
    finder = _LeakFinder(
        items.toArrow(), settings, to_arrow_type(DataType.fromDDL(_LEAKS_TYPE))
    )
    df = with_text_columns(docs, finder, f"leaks {_LEAKS_TYPE}")
    return df.withColumn("leaks", F.sort_array(F.array_distinct("leaks")))


def _search_sharded_index(
    docs: DataFrame, shards: list[DataFrame], settings: LeakSettings
) -> DataFrame:
    """Add ``leaks`` across all item shards, without materialising or shuffling clean rows."""
    join_key = unused_column_name(docs, "digest")
    flag_col = unused_column_name(docs, "is_suspect")
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    with scratch(docs.sparkSession) as store:
        results = (
            _search_single_index(docs.select("text"), shard, settings)
            for shard in shards
        )
        hits = [
            store(df.select(digest.alias(join_key), F.explode("leaks")))
            for df in results
        ]
        # After deduplication, each text has at most one row per item.
        by_digest = (
            reduce(DataFrame.union, hits)
            .toDF(join_key, "leak")
            .distinct()
            .groupBy(join_key)
        )
        leaks = stored(
            by_digest.agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
        )
    df = with_bloom_filter_flag(
        docs.drop("leaks"), flag_col, digest, leaks.select(join_key)
    )
    candidates = stored(df.where(F.col(flag_col)).withColumn(join_key, digest))
    # Leak arrays are unbounded in size, so row count is not a safe broadcast threshold.
    candidates = skew_aware_left_join(
        candidates, leaks, [join_key], max_broadcast_rows=0
    ).drop(join_key)
    df = df.where(~F.col(flag_col)).unionByName(candidates, allowMissingColumns=True)
    return df.withColumn(
        "leaks", F.coalesce("leaks", F.array().cast(_LEAKS_TYPE))
    ).drop(flag_col)


class _LeakFinder:
    def __init__(
        self, items: pa.Table, settings: LeakSettings, leaks_type: pa.DataType
    ) -> None:
        self._settings = settings
        self._leaks_type = leaks_type
        texts = _word_arrays(items["question"]), _word_arrays(items["answer"])
        self._items = []
        for item_id, question, answer in zip(
            items["item_id"].to_pylist(), *texts, strict=True
        ):
            if len(question) < settings.min_question_words:
                question = np.concatenate([question, answer])
            if len(question) >= settings.term_words:
                self._items.append((item_id, question, answer))
        if num_skipped := len(items) - len(self._items):
            logger.warning(
                "%d items are too short to search for; see unsearchable_items",
                num_skipped,
            )
        chunks, self._item_of_part = [], []
        for item_idx, (_, *fields) in enumerate(self._items):
            for terms in filter(
                len, (runs(field, settings.term_words) for field in fields)
            ):
                num_chunks = -(-len(terms) // settings.stride)
                chunks += np.array_split(terms, num_chunks)
                self._item_of_part += [item_idx] * num_chunks
        self._index = Bm25Index(chunks) if chunks else None

    def __call__(self, block: pa.Array) -> list[pa.Array]:
        leaks: list[list[tuple]] = [[] for _ in range(len(block))]
        if self._index:
            text_words = words(block)
            for (row, item_idx), hits in self._retrieve(text_words).items():
                leaks[row] += self._verify(text_words.row(row), item_idx, hits)
        return [pa.array(leaks, self._leaks_type)]

    def _retrieve(
        self, text_words: Ragged
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each (row, item index) to the start offsets and scores of its matching passages."""
        index, settings = self._index, self._settings
        grams = ngrams(text_words, settings.term_words)
        positions, terms = index.find_terms(grams.values)
        # A passage is identified by its first term's offset. Each term is in at most two passages.
        text_starts = grams.bounds[
            np.searchsorted(grams.bounds, positions, "right") - 1
        ]
        stride_starts = positions - (positions - text_starts) % settings.stride
        starts = np.concatenate(
            [stride_starts, np.maximum(stride_starts - settings.stride, text_starts)]
        )
        vocab_size = len(index.term_maxima)
        starts, terms = np.divmod(
            np.unique(starts * vocab_size + np.tile(terms, 2)), vocab_size
        )
        passage_starts, query_offsets = np.unique(starts, return_index=True)
        queries = Ragged(terms, np.append(query_offsets, len(terms)))

        # Vectorised first step of WAND: most passages have no pivot and are pruned here.
        upper_bounds = Ragged(index.term_maxima[terms], queries.bounds).sums(np.float64)
        hits = defaultdict(list)
        for query in np.flatnonzero(
            upper_bounds >= settings.min_score - ROUNDING_TOLERANCE
        ):
            row = int(np.searchsorted(grams.bounds, passage_starts[query], "right") - 1)
            for chunk_idx, score in index.search(
                queries.row(query).tolist(), settings.min_score
            ):
                start = passage_starts[query] - grams.bounds[row]
                hits[row, self._item_of_part[chunk_idx]].append((start, score))
        return hits

    def _verify(
        self, text: np.ndarray, item_idx: int, hits: list[tuple[int, float]]
    ) -> list[tuple]:
        """Return a leak if the retrieved passages, padded by a stride, overlap the item enough."""
        settings = self._settings
        item_id, question, answer = self._items[item_idx]
        starts, scores = zip(*hits, strict=True)
        positions = np.unique(
            np.add.outer(starts, np.arange(-settings.stride, 3 * settings.stride))
        )
        positions = positions[(positions >= 0) & (positions < len(text))]
        question_mask, text_mask = _overlap_masks(
            question, text[positions], settings.run_words
        )
        answer_mask = (
            _overlap_masks(answer, text[positions], settings.run_words)[0]
            if len(answer)
            else None
        )
        if (
            question_mask.sum()
            < settings.words_needed(len(question)) - ROUNDING_TOLERANCE
        ):
            return []
        if answer_mask is not None and answer_mask.mean() < settings.min_answer_overlap:
            return []
        overlaps = question_mask.mean(), (
            None if answer_mask is None else answer_mask.mean()
        )
        span = positions[text_mask][0], positions[text_mask][-1] + 1
        return [(item_id, min(max(scores), 1.0), *overlaps, *span)]


def _word_counts(block: pa.Array) -> list[np.ndarray]:
    return [words(block).sizes]


def _word_arrays(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for block in blocks(texts.combine_chunks()):
        yield from map(words(block).row, range(len(block)))


def _overlap_masks(
    item: np.ndarray, text: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of the item's words and the text's words covered by shared n-grams."""
    length = min(ngram_size, len(item))

    def build_mask(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(
            np.isin(runs(tokens, length), runs(other_tokens, length))
        )
        is_covered = np.zeros(len(tokens), bool)
        is_covered[np.add.outer(starts, np.arange(length))] = True
        return is_covered

    return build_mask(item, text), build_mask(text, item)
