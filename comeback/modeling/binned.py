"""Cached blocks of binned features, shared by all trees and training runs on the same rows.

Training never rereads the wide feature vectors. Tasks derive bagging samples from the row keys and
update margins on the executors that hold the blocks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.modeling.blocks import Block, FlatTree, cut_points, to_bins, with_trees
from comeback.modeling.splits import uniform_draw
from comeback.sources import files

# Batches are appended to a block until it holds at least this many feature values.
VALUES_PER_BLOCK = 4_000_000

# Approximate number of training rows sampled to compute candidate split quantiles, or ``max_bins``
# squared if that is larger. Choosing among the candidates is not limited to this sample.
QUANTILE_ROWS = 10_000

# Every task carries its block's update lineage, so save the blocks after this many updates.
UPDATES_PER_SAVE = 8


class BinnedRows(AbstractContextManager):
    """Staged rows split by the ``is_training`` column, with each split binned lazily.

    ``prepare`` sets ``train_rows``, ``other_rows``, ``thresholds`` and ``intercept``, the initial
    margin. Instances are thread-safe.
    """

    def __init__(self, df: DataFrame, seed: int, max_bins: int) -> None:
        self.rows = df
        self._seed = seed
        self._max_bins = max_bins
        self.thresholds: list[np.ndarray] = []
        self._parts: dict[bool, RDD[Block]] = {}
        self._lock, self._cache = Lock(), ExitStack()

    def __exit__(self, *exc_info: object) -> None:
        self._cache.close()

    def is_like(self, other: BinnedRows) -> bool:
        same_bins = (self._seed, self._max_bins) == (other._seed, other._max_bins)
        return same_bins and self.rows.sameSemantics(other.rows)

    def prepare(self) -> BinnedRows:
        with self._lock:
            if not self.thresholds:
                conditions = (
                    "is_training",
                    "NOT is_training",
                    "is_training AND label = 1",
                )
                counts_df = self.rows.selectExpr(
                    *(f"count_if({cond})" for cond in conditions)
                )
                self.train_rows, self.other_rows, positives = counts_df.first()
                if not self.train_rows:
                    raise ValueError("no labelled rows to train on")
                self.intercept = math.log(
                    (positives + 0.5) / (self.train_rows - positives + 0.5)
                )
                self.thresholds = self._find_thresholds()
        return self

    def blocks(self, is_training: bool) -> RDD[Block]:
        with self._lock:
            if is_training not in self._parts:
                df = self.rows.withColumn("margin", F.lit(self.intercept))
                blocks = cached_blocks(df, is_training, self.thresholds)
                self._parts[is_training] = self._cache.enter_context(blocks)
            return self._parts[is_training]

    def _find_thresholds(self) -> list[np.ndarray]:
        """Compute thresholds from rows sampled by key, so file layout cannot affect the model."""
        train_df = self.rows.filter("is_training")
        size = max(QUANTILE_ROWS, self._max_bins**2)
        sample = train_df.filter(
            uniform_draw(self._seed, "_key") < size / self.train_rows
        )
        # The sample can be empty when many rows share only a few distinct keys.
        fallback = train_df.orderBy(F.xxhash64("features")).limit(size)
        return find_thresholds(sample, self._max_bins) or find_thresholds(
            fallback, self._max_bins
        )


def find_thresholds(sample: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature in the ``features`` column."""
    values_df = (
        sample.selectExpr("posexplode(features)")
        .groupBy("pos")
        .agg(F.collect_list("col"))
    )
    thresholds = values_df.rdd.mapValues(
        partial(cut_points, max_bins=max_bins)
    ).collectAsMap()
    return [thresholds[feature] for feature in sorted(thresholds)]


def cached_blocks(
    df: DataFrame, is_training: bool, thresholds: Sequence[np.ndarray]
) -> AbstractContextManager[RDD[Block]]:
    """Return a context manager that bins and caches one split of staged rows with a ``margin``."""

    def serialize_block(chunks: list[Block]) -> pa.RecordBatch:
        block = tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*chunks))
        return pa.record_batch({"block": [pickle.dumps(block)]})

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in filter(len, batches):
            values = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
            chunks.append(
                (to_bins(values, thresholds), *map(np.array, batch.columns[1:]))
            )
            if sum(chunk[0].size for chunk in chunks) >= VALUES_PER_BLOCK:
                yield serialize_block(chunks)
                chunks = []
        if chunks:
            yield serialize_block(chunks)

    split = df.filter(F.col("is_training") == is_training)
    split = split.selectExpr("features", "tinyint(label)", "margin", "_key")
    rdd = split.mapInArrow(build_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )
    # Truncate the lineage so the upstream plan is not sent with every task at every tree level.
    files.ensure_checkpoint_dir(df.sparkSession)
    rdd.checkpoint()
    return _cached(rdd)


@contextmanager
def _cached(blocks: RDD[Block]) -> Iterator[RDD[Block]]:
    try:
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        yield blocks
    finally:
        blocks.unpersist()


class IncrementalMargins(AbstractContextManager):
    """The ``blocks`` of one training run, with margins that include its first ``rounds`` trees.

    The input blocks are not modified. Lost blocks are recomputed from the most recent save.
    """

    def __init__(self, spark: SparkSession, blocks: RDD[Block]) -> None:
        self.blocks, self.rounds = blocks, 0
        self._spark, self._updates = spark, 0
        self._cache = ExitStack()
        self._saved = ExitStack()

    def __exit__(self, *exc_info: object) -> None:
        with self._saved:
            self._cache.close()

    def catch_up(self, routes: Sequence[FlatTree]) -> None:
        """Update the margins with the trees in ``routes`` that have not been applied yet."""
        updated_blocks = self.blocks.map(
            partial(with_trees, routes=routes[self.rounds :])
        )
        self._updates += 1
        if self._updates % UPDATES_PER_SAVE == 0:
            with self._saved.pop_all():
                path = self._saved.enter_context(files.scratch_folder(self._spark))
                updated_blocks.saveAsPickleFile(path, batchSize=1)
            updated_blocks = self._spark.sparkContext.pickleFile(path, minPartitions=1)
        with self._cache.pop_all():
            self.blocks, self.rounds = self._cache.enter_context(
                _cached(updated_blocks)
            ), len(routes)
