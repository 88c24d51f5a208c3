"""Document quality scoring with a text classifier and a site-level prior.

A logistic regression scores each document from full-text statistics and from unigram and bigram
weights. The scores are aggregated into a posterior rate of good documents for each host and each
path within it, with shrinkage towards the parent level. That rate then replaces the global rate as
the document's prior, which can change the outcome for borderline documents but has little effect on
confident predictions.
"""

from __future__ import annotations

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import bounded_sample, stored
from comeback.llm.shrinkage import fit_hierarchy
from comeback.llm.text import Ragged, byte_mask, ngrams, utf8_bytes, words
from comeback.llm.workers import text_or_empty, with_text_columns
from comeback.operators.skew import skew_aware_left_join

MAX_EXAMPLES = 50_000
MAX_NGRAM_EXAMPLES = 10_000
MIN_SCORE = 0.5

# Unigrams and bigrams are hashed into a single 4 MB weight table.
_BUCKET_BITS = 20

_SENTENCE_MARKS = ".,;:?'\"()-"

# Uppercase letters, digits, whitespace, newlines, sentence punctuation and other symbols.
_BYTE_CLASSES = [
    byte_mask(string.ascii_uppercase),
    byte_mask(string.digits),
    byte_mask(string.whitespace),
    byte_mask("\n"),
    byte_mask(_SENTENCE_MARKS),
    byte_mask(string.punctuation) & ~byte_mask(_SENTENCE_MARKS),
]


class QualityClassifier(NamedTuple):
    """Linear model that maps text statistics to the log odds that the text is good."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0


def train_ngram_weights(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_NGRAM_EXAMPLES
) -> np.ndarray:
    """Return the log frequency ratio (good vs. bad texts) of each hashed unigram and bigram.

    Trains on the full ``text`` of a hash-based sample of at most ``max_examples`` rows of
    ``labels`` (``doc_id`` and ``good``), skipping labels with nulls. Unseen n-grams get weight 0.
    Train the classifier on separate labels, or target leakage will make it overrate these weights.
    """
    labels = labels.select("doc_id", F.col("good").cast("int")).dropna()
    sampled_labels = F.broadcast(
        bounded_sample(labels, F.xxhash64("doc_id"), max_examples)
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    ngram_df = with_text_columns(
        examples, _bucket_lists, "words array<int>, pairs array<int>"
    )
    ngram_df = ngram_df.select(
        "good", F.explode(F.concat("words", "pairs")).alias("bucket")
    )
    counts = ngram_df.groupBy("bucket").agg(F.sum("good"), F.count("*")).toArrow()
    buckets, good, total = (column.to_numpy() for column in counts.columns)
    base_rate = (good.sum() + 1) / (total.sum() + 2)
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    weights[buckets] = np.log1p(good / base_rate) - np.log1p(
        (total - good) / (1 - base_rate)
    )
    return weights


def compute_text_statistics(
    docs: DataFrame, ngram_weights: np.ndarray | None = None
) -> DataFrame:
    """Add a ``statistics`` feature vector computed from the full ``text``.

    The vector is null for texts without words, including null and empty texts. Given weights from
    ``train_ngram_weights``, it also includes the mean unigram and bigram weights. Downstream steps
    need only these features, so the text is never shuffled.
    """
    return with_text_columns(
        docs,
        partial(_compute_block_statistics, ngram_weights),
        "statistics array<float>",
    )


def train_classifier(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Train on ``statistics`` and ``good``, sampling at most ``max_examples`` rows by hash.

    Rows with nulls are skipped and duplicates count once. With no examples, the classifier predicts
    0.5 for every text. With only one class, it favours that class.
    """
    examples = labelled.select("statistics", F.col("good").cast("double")).dropna()
    examples = examples.withColumn("draw", F.xxhash64("statistics", "good"))
    sample = (
        bounded_sample(examples, F.col("draw"), max_examples).toArrow().sort_by("draw")
    )
    if not len(sample):
        return QualityClassifier()
    features = sample["statistics"].combine_chunks().flatten().to_numpy().astype(float)
    features = features.reshape(len(sample), -1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(sample))])
    coefficients = _fit_logistic_regression(design_matrix, sample["good"].to_numpy())
    weights = coefficients[:-1] / scale
    return QualityClassifier(
        tuple(weights.tolist()), float(coefficients[-1] - weights @ mean)
    )


def classify_texts(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Replace ``statistics`` with ``text_score``: P(good), or 0 for texts without words."""
    features = F.col("statistics")
    terms = (features[i] * weight for i, weight in enumerate(classifier.weights))
    log_odds = sum(terms, F.lit(classifier.intercept))
    score = F.when(features.isNull(), 0.0).otherwise(1 / (1 + F.exp(-log_odds)))
    return docs.withColumn("text_score", score).drop("statistics")


def apply_site_prior(scored_docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``site_score``, ``score`` and ``keep`` based on ``text_score``, ``host`` and ``path``.

    ``site_score`` is the leave-one-out posterior rate of good documents for the row's host and
    path. A host's only row gets the global rate, so its score equals its ``text_score``. ``score``
    combines the two using Bayes' rule, and ``keep`` is true when ``score >= min_score``. A null
    host or path is treated as an empty string and a null ``text_score`` as 0. Duplicate rows count
    as separate observations.
    """
    scored_docs = stored(scored_docs.drop("site_score", "score", "keep"))
    df = scored_docs.select(
        F.struct("*").alias("row"),
        F.coalesce("text_score", F.lit(0.0)).alias("hit"),
        F.xxhash64(text_or_empty("host")).alias("host"),
        F.xxhash64(text_or_empty("host"), text_or_empty("path")).alias("path"),
    )
    hierarchy = fit_hierarchy(df, ["host", "path"])
    alpha, beta = hierarchy.posterior(own_hit=F.col("hit"))
    df = skew_aware_left_join(df, hierarchy.leaves, ["path"])
    df = df.withColumn("site_score", alpha / (alpha + beta))
    good_mass = df.hit * df.site_score / hierarchy.overall_rate
    bad_mass = (1 - df.hit) * (1 - df.site_score) / (1 - hierarchy.overall_rate)
    df = df.withColumn(
        "score", F.coalesce(F.try_divide(good_mass, good_mass + bad_mass), "hit")
    )
    return df.select(
        "row.*", "site_score", "score", (df.score >= min_score).alias("keep")
    )


def _ngram_buckets(word_hashes: Ragged) -> list[Ragged]:
    ngram_hashes = word_hashes, ngrams(word_hashes, 2)
    return [
        Ragged((h.values >> (64 - _BUCKET_BITS)).astype(int), h.bounds)
        for h in ngram_hashes
    ]


def _bucket_lists(block: pa.Array) -> list[pa.Array]:
    return [
        pa.ListArray.from_arrays(bounds, values)
        for values, bounds in _ngram_buckets(words(block))
    ]


def _compute_block_statistics(
    ngram_weights: np.ndarray | None, block: pa.Array
) -> list[pa.Array]:
    """Compute length, word diversity, repetition and character class features for each text."""
    data, bounds = utf8_bytes(block)
    word_hashes = words(block)
    n_words = word_hashes.sizes
    n_bytes = np.diff(bounds)
    # Put the text index in the high bits so that a single sort orders the words within each text.
    sort_keys = word_hashes.owners.astype(np.uint64) << 40 | word_hashes.values >> 24

    def repeat_ratio(values: np.ndarray) -> np.ndarray:
        is_repeat = np.diff(values, prepend=~values[:1]) == 0
        return Ragged(is_repeat, word_hashes.bounds).sums() / np.maximum(n_words, 1)

    counts = [Ragged(mask.take(data), bounds).sums(np.int32) for mask in _BYTE_CLASSES]
    ratios = [
        repeat_ratio(sort_keys),
        repeat_ratio(np.sort(sort_keys)),
        *(counts / np.maximum(n_bytes, 1)),
    ]
    lengths = [
        np.log1p(n_words),
        np.log1p(n_bytes / (n_words + 1)),
        (n_words + 1) ** -0.5,
    ]
    mean_weights = [
        Ragged(ngram_weights[buckets.values], buckets.bounds).sums(float)
        / np.maximum(buckets.sizes, 1)
        for buckets in (() if ngram_weights is None else _ngram_buckets(word_hashes))
    ]
    features = np.column_stack(
        [*lengths, *ratios, *np.sqrt(ratios), *mean_weights]
    ).astype(np.float32)
    offsets = np.arange(len(features) + 1) * features.shape[1]
    return [
        pa.ListArray.from_arrays(offsets, features.ravel(), mask=pa.array(n_words == 0))
    ]


def _fit_logistic_regression(
    design_matrix: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method. A unit Gaussian prior keeps weights finite on separable data."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design_matrix.T @ (labels - probs) - weights)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights
