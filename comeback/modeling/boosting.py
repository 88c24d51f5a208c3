"""Gradient boosting with log loss, using one Newton step per tree.

This module implements its own boosting loop because Spark's ``GBTClassifier`` cannot resume
training, which early stopping and successive halving require, or reuse a row sample across rounds.

The wide feature vectors are staged once for all folds and settings, and each fold is binned once.
Trees are trained and validated on those bins. Per-row margins are written on request to a narrow
table that is partitioned and sorted like the vectors, so the two can be joined without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.modeling.binned import BinnedRows, IncrementalMargins, cached_blocks
from comeback.modeling.blocks import BagSpec, Block, FlatTree, scores_by_round
from comeback.modeling.booster import Booster
from comeback.modeling.examples import feature_values
from comeback.modeling.forecast import SpeculativeHistograms
from comeback.modeling.metrics import exact_auc_from_counts
from comeback.modeling.splits import SEED
from comeback.modeling.trees import Tree, TreeLearner, TreeEnsemble
from comeback.sources import files
from comeback.timeline import SNAPSHOT_USER

# Maximum feature values per training partition, and the minimum that justifies an extra partition
# for an idle core. Each tree level scans all partitions, so task startup overhead would dominate
# with very small ones.
VALUES_PER_PARTITION = 16_000_000
VALUES_PER_CORE = 4_000_000

# Number of trees between cached margin updates. Newer trees are reapplied on every pass.
TREES_PER_STRETCH = 25

_BAG_SEED_BATCH_SIZE = 200


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for tree growth and early stopping.

    Each tree corrects the preceding trees and updates the model by ``learning_rate`` times its
    Newton step. It trains on a bagging sample that includes each row with probability
    ``row_fraction``. A sample is reused for ``bagging_freq`` rounds; 0 disables bagging. Features
    are resampled at each node using ``feature_fraction``, and each feature has at most ``max_bins``
    quantiles as split candidates.

    Training stops after ``patience`` rounds without an improvement in validation AUC, or at
    ``max_rounds``. The model is truncated to the best round.
    """

    learning_rate: float = 0.02
    max_depth: int = 5
    min_leaf_rows: int = 20
    feature_fraction: float = 1.0
    row_fraction: float = 0.8
    bagging_freq: int = 5
    min_split_gain: float = 0.0
    max_bins: int = 32
    max_rounds: int = 10_000
    patience: int = 20
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.patience, self.learning_rate) <= 0:
            raise ValueError("max_rounds, patience and learning_rate must be positive")
        if not (0 < self.row_fraction <= 1 and 0 < self.feature_fraction <= 1):
            raise ValueError(
                "row_fraction and feature_fraction must be above 0 and at most 1"
            )
        if self.bagging_freq < 0:
            raise ValueError(f"bagging_freq must not be negative: {self.bagging_freq}")
        if self.min_leaf_rows < 1 or self.max_bins < 2 or self.min_split_gain < 0:
            raise ValueError(
                "min_leaf_rows, max_bins and min_split_gain start from 1, 2 and 0"
            )
        if not 0 <= self.max_depth <= 30:
            raise ValueError(f"max_depth must be from 0 to 30: {self.max_depth}")

    def bag_no(self, round_no: int | str) -> str:
        """Return a SQL expression that maps a 1-based round number to its 0-based bag index."""
        return (
            f"int(({round_no} - 1) DIV {self.bagging_freq})"
            if self.bagging_freq
            else "0"
        )

    @property
    def bag_limit(self) -> int:
        """The sampling threshold. A row is in the bag if its 53-bit hash is below this value."""
        return round((self.row_fraction if self.bagging_freq else 1) * 2**53)

    def in_bag(self, round_no: int | str) -> str:
        """Return a SQL predicate for the round's in-bag rows, based only on seed, bag and key."""
        # A numeric literal would be inlined in the generated code, forcing a recompile per bag.
        hash_expr = f"xxhash64({self.seed}, string({self.bag_no(round_no)}), _key)"
        return f"shiftrightunsigned({hash_expr}, 11) < {self.bag_limit}"


DEFAULT_BOOSTING = BoostingSettings()


class StagedRows(AbstractContextManager):
    """Reusable training data with ``_key``, ``_row``, ``label`` and ``features`` columns.

    ``_key`` is a hash of the example's IDs, used for partitioning and bagging. ``_row``
    distinguishes examples with the same key.
    """

    def __init__(
        self, vectors_df: DataFrame, features: tuple[str, ...], partitions: int
    ) -> None:
        self.vectors = vectors_df
        self.features = features
        self.partitions = partitions
        self._binned: list[BinnedRows] = []
        self._lock, self._cache = Lock(), ExitStack()

    def __exit__(self, *exc_info: object) -> None:
        self._cache.close()

    def binned(self, is_training: Column, settings: BoostingSettings) -> BinnedRows:
        """Return binned rows, shared by runs with the same training rows, seed and ``max_bins``."""
        df = self.vectors.withColumn("is_training", is_training)
        candidate = BinnedRows(df, settings.seed, settings.max_bins)
        with self._lock:
            binned_rows = next(filter(candidate.is_like, self._binned), candidate)
            if binned_rows is candidate:
                self._binned.append(self._cache.enter_context(candidate))
        return binned_rows.prepare()


@contextmanager
def staged(
    labelled: DataFrame,
    features: Sequence[str],
    keep: Sequence[str | Column] = (),
    keys: Sequence[str] = SNAPSHOT_USER,
    label: str = "label",
) -> Iterator[StagedRows]:
    """Checkpoint the feature vectors and ``keep`` columns, caching them until the context exits."""
    if not features:
        raise ValueError("no features to train on")
    df = files.checkpoint_to_shared_storage(
        labelled.select(
            F.xxhash64(*keys).alias("_key"),
            F.monotonically_increasing_id().alias("_row"),
            F.col(label).alias("label"),
            *keep,
            feature_values(features).alias("features"),
        )
    )
    num_values = df.count() * len(features)
    num_cores = min(
        df.sparkSession.sparkContext.defaultParallelism, num_values / VALUES_PER_CORE
    )
    partitions = math.ceil(max(1, num_cores, num_values / VALUES_PER_PARTITION))
    with _cached_by_key(df, partitions) as vectors_df:
        with StagedRows(vectors_df, tuple(features), partitions) as data:
            yield data


@contextmanager
def _cached_by_key(stored: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Cache rows partitioned and sorted by ``_key``. Lost partitions are rebuilt from storage."""
    cached_df = (
        stored.repartition(partitions, "_key").sortWithinPartitions("_key").cache()
    )
    try:
        # Spark only uses a cache's partitioning and sort order once it is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


class BoostingRun(AbstractContextManager):
    """An incremental training run on the staged rows where ``is_training`` is true.

    Each tree depends only on the preceding trees and its round's bagging sample, so a shorter run
    is a prefix of a longer one. Training can therefore resume from ``start``, a model trained with
    the same rows and settings.
    """

    def __init__(
        self,
        data: StagedRows,
        is_training: Column,
        settings: BoostingSettings,
        start: Booster | None = None,
    ) -> None:
        self._data, self._settings = data, settings
        self._binned = data.binned(is_training, settings)
        self._vectors, self._intercept = self._binned.rows, self._binned.intercept
        self._learner = TreeLearner(
            self._binned.thresholds,
            settings.max_depth,
            settings.min_leaf_rows,
            settings.feature_fraction,
            settings.min_split_gain,
        )
        self._forecast = SpeculativeHistograms(settings.learning_rate)
        self._trees: list[Tree] = []
        self._routes: list[FlatTree] = []
        self._bag_seeds: dict[int, int] = {}
        self._parts: dict[bool, IncrementalMargins] = {}
        self._storage = ExitStack()
        self._cache = ExitStack()
        self._started_rows: DataFrame | None = None
        self.rows = self._vectors.withColumn("margin", F.lit(self._intercept))
        if start is not None:
            self._resume(start)
        self._stored_rounds = self.rounds

    def __exit__(self, *exc_info: object) -> None:
        with self._storage:
            self._cache.close()

    @property
    def rounds(self) -> int:
        return len(self._trees)

    def booster(self, rounds: int) -> Booster:
        """Return a model containing the first ``rounds`` trees."""
        rate = self._settings.learning_rate
        trees = self._trees[:rounds]
        return Booster(
            TreeEnsemble(trees, rate), rate, self._intercept, self._data.features
        )

    def grow_to(self, rounds: int) -> None:
        for round_no in range(self.rounds + 1, rounds + 1):
            blocks, pending = self._blocks(is_training=True)
            seed = self._settings.seed + (round_no << 32)
            tree = self._learner.fit(
                blocks, pending, self._bag(round_no), seed, self._forecast
            )
            self._trees.append(tree)
            self._routes.append(
                self._learner.route_by_bins(tree, self._settings.learning_rate)
            )

    def validation_aucs(self, after: int) -> list[float | None]:
        """Return the exact validation AUC for each round this run trained past round ``after``."""
        rounds = self.rounds - after
        blocks, trees = self._blocks(is_training=False, leave_out=rounds)
        score_counts = blocks.flatMap(
            partial(scores_by_round, routes=trees, rounds=rounds)
        )
        return exact_auc_from_counts(score_counts, rounds, self._binned.other_rows)

    def store_margins(self) -> DataFrame:
        """Apply the trees trained since the last call to all rows and persist the margins.

        Returns one record per row and new ``round_no``, with ``_key``, ``label``, ``is_training``,
        the tree's ``step`` and the resulting ``margin``. The result is valid until the next call.
        """
        spark = self.rows.sparkSession
        prev_rounds = self._stored_rounds
        new_trees = TreeEnsemble(
            self._trees[prev_rounds:], self._settings.learning_rate
        )
        margins = new_trees.margins(F.col("margin"), F.col("features")).alias("margins")
        margins_df = self.rows.select("_key", "_row", "label", "is_training", margins)

        with self._storage.pop_all():
            path = self._storage.enter_context(files.scratch_folder(spark))
            margins_df.write.parquet(path)
            stored_df = spark.read.schema(margins_df.schema).parquet(path)
            latest_df = stored_df.selectExpr(
                "_key", "_row", "element_at(margins, -1) AS margin"
            )
            latest_df = self._storage.enter_context(
                _cached_by_key(latest_df, self._data.partitions)
            )
        # Spark would treat "_row = _of_row" as a second join key and shuffle both sides.
        join_condition = F.expr("_key = _of_key AND _row BETWEEN _of_row AND _of_row")
        latest_df = latest_df.toDF("_of_key", "_of_row", "margin").hint("merge")
        self.rows = self._vectors.join(latest_df, join_condition).drop(
            "_of_key", "_of_row"
        )

        self._stored_rounds = self.rounds
        return (
            stored_df.selectExpr("*", "posexplode(margins) AS (place, margin)")
            .filter("place > 0")
            .selectExpr(
                *("_key", "label", "is_training", "margin"),
                f"{prev_rounds} + place AS round_no",
                "margin - get(margins, place - 1) AS step",
            )
        )

    def _resume(self, start: Booster) -> None:
        """Resume from a model, using the raw vectors if the bins cannot reproduce its margins."""
        self._trees, self.rows = list(start.ensemble.trees), start.with_margin(
            self._vectors
        )
        learner = self._learner
        weight = start.ensemble.weight
        if start.intercept == self._intercept and all(
            map(learner.can_bin, self._trees)
        ):
            self._routes = [learner.route_by_bins(tree, weight) for tree in self._trees]
        else:
            self._started_rows = self.rows

    def _blocks(
        self, is_training: bool, leave_out: int = 0
    ) -> tuple[RDD[Block], list[FlatTree]]:
        """Return a split's blocks and unapplied trees, including the last ``leave_out`` trees."""
        if is_training not in self._parts:
            margins = IncrementalMargins(
                self.rows.sparkSession, self._first_blocks(is_training)
            )
            self._parts[is_training] = self._cache.enter_context(margins)
        margins = self._parts[is_training]
        target_rounds = len(self._routes) - leave_out
        if target_rounds - margins.rounds >= TREES_PER_STRETCH:
            margins.catch_up(self._routes[:target_rounds])
        return margins.blocks, self._routes[margins.rounds :]

    def _first_blocks(self, is_training: bool) -> RDD[Block]:
        if self._started_rows is None:
            return self._binned.blocks(is_training)
        resumed_blocks = cached_blocks(
            self._started_rows, is_training, self._learner.thresholds
        )
        return self._cache.enter_context(resumed_blocks)

    def _bag(self, round_no: int) -> BagSpec:
        """Return the task-side spec for ``in_bag``, seeded by hashing the seed and bag index."""
        settings = self._settings
        bag_idx = (
            (round_no - 1) // settings.bagging_freq if settings.bagging_freq else 0
        )
        if bag_idx not in self._bag_seeds:
            bags_df = self.rows.sparkSession.range(
                bag_idx, bag_idx + _BAG_SEED_BATCH_SIZE, 1, 1
            )
            seeds_df = bags_df.selectExpr(
                "id", f"xxhash64({settings.seed}, string(id))"
            )
            self._bag_seeds = dict(seeds_df.collect())
        return self._bag_seeds[bag_idx], settings.bag_limit


def fit_rounds(
    data: StagedRows,
    is_training: Column,
    settings: BoostingSettings,
    rounds: int,
    start: Booster | None = None,
) -> Booster:
    """Train a model with exactly ``rounds`` trees, reusing any trees from ``start``."""
    with BoostingRun(data, is_training, settings, start) as run:
        run.grow_to(rounds)
        return run.booster(rounds)
