"""Histogram-based regression trees, grown level by level on Spark, and their additive ensembles.

Spark ML would resample, rebin and recache the rows for every tree, which costs far more than
growing it. Here the binned rows are reused across trees, and each level is one aggregation of
gradients by node, feature and bin. Histogram size depends on the settings, not on the row count.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial, reduce
from itertools import batched, groupby
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.modeling.blocks import (
    LEVEL_PROPERTY,
    BagSpec,
    Block,
    FlatTree,
    serialize_level,
    final_margins,
    gradient_sums,
    level_sums,
    staged_margins,
    unpack_sums,
)
from comeback.modeling.forecast import SpeculativeHistograms, Path
from comeback.sources.tables import create_small_dataframe

# Maximum histogram cells (24 bytes each) per pass. Larger levels are aggregated in several passes.
MAX_CELLS = 250_000

# Above this many cells across all partitions, histograms are merged on the executors first.
MAX_COLLECTED_CELLS = 2_000_000

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, weight double, feature int, threshold double,"
    " gain double, leftChild int, rightChild int"
)
# Nodes are stored using the schema of Spark ML's tree ensembles.
_TO_STORED = """struct(
    id, prediction, array(weight) AS impurityStats, gain, leftChild, rightChild,
    struct(feature AS featureIndex, array(threshold) AS leftCategoriesOrThreshold) AS split
) AS nodeData"""
_FROM_STORED = (
    *("treeID", "id", "prediction", "impurityStats[0]", "split.featureIndex"),
    *(
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
        "gain",
        "leftChild",
        "rightChild",
    ),
)


class _CachedPickleFunction:
    """A task function that is pickled once, since repickling it costs milliseconds per job."""

    def __init__(self, function: Callable[..., Any]) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any, **named: Any) -> Any:
        return self._function(*args, **named)

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self._pickled,)


_LEVEL_SUMS = _CachedPickleFunction(level_sums)


class _Gradients:
    """Aggregates one tree's gradients over the rows in ``bag``, after the ``earlier`` trees.

    RDD setup dominates the driver overhead of a short job, so all levels reuse the same RDD and
    pass the nodes to aggregate through a Spark local property.
    """

    def __init__(
        self, blocks: RDD[Block], earlier: Sequence[FlatTree], bag: BagSpec | None
    ) -> None:
        self._blocks = blocks
        self._partitions = blocks.getNumPartitions()
        self._of_tree = {"earlier": earlier, "bag": bag}
        self._level = blocks.mapPartitions(partial(_LEVEL_SUMS, **self._of_tree))

    def sums(self, to_slot: FlatTree, shape: tuple[int, int, int]) -> np.ndarray:
        """Aggregate ``gradient_sums`` over all blocks."""
        if self._partitions * math.prod(shape) > MAX_COLLECTED_CELLS:
            task = partial(gradient_sums, to_slot=to_slot, shape=shape, **self._of_tree)
            return self._blocks.mapPartitions(task).treeReduce(add)
        sc = self._blocks.context
        sc.setLocalProperty(LEVEL_PROPERTY, serialize_level(to_slot, shape))
        try:
            partial_sums = self._level.collect()
        finally:
            sc.setLocalProperty(LEVEL_PROPERTY, None)
        return reduce(add, (unpack_sums(packed, shape) for packed in partial_sums))


@dataclass
class Node:
    """A tree node. ``value`` is the Newton step for its rows, and ``weight`` their Hessian sum.

    A split sends rows whose ``feature`` is at most ``threshold`` to the ``left`` child. ``gain``
    is the reduction in squared error per unit of weight.
    """

    value: float
    weight: float
    feature: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    left: int = -1
    right: int = -1


# A node's ID is its list index. Parents precede their children.
Tree = list[Node]


class _TreeState(NamedTuple):
    """A tree, the path to each of its nodes, and the deepest known histogram on each branch."""

    tree: Tree
    paths: list[Path]
    deepest: dict[Path, np.ndarray]


def flatten_tree(tree: Tree, weight: float) -> FlatTree:
    """Flatten a tree for traversal on the executors, scaling its values by ``weight``."""
    splits = [
        (node_id, node.feature, node.threshold, node.left, node.right)
        for node_id, node in enumerate(tree)
        if node.left > 0
    ]
    return splits, weight * np.array([node.value for node in tree])


@dataclass(frozen=True)
class TreeLearner:
    """Fits one tree at a time to the gradients of the log loss."""

    thresholds: Sequence[np.ndarray]
    max_depth: int
    min_leaf_rows: int
    feature_fraction: float
    min_split_gain: float

    def can_bin(self, tree: Tree) -> bool:
        """Return whether every split in the tree uses one of this learner's bin thresholds."""
        return all(
            n.threshold in self.thresholds[n.feature] for n in tree if n.left > 0
        )

    def route_by_bins(self, tree: Tree, weight: float) -> FlatTree:
        """Like ``flatten_tree``, but convert thresholds to bin indices for use on binned rows."""
        splits, values = flatten_tree(tree, weight)
        return [
            (
                node_id,
                feature,
                int(self.thresholds[feature].searchsorted(threshold)),
                left,
                right,
            )
            for node_id, feature, threshold, left, right in splits
        ], values

    def fit(
        self,
        blocks: RDD[Block],
        earlier: Sequence[FlatTree],
        bag: BagSpec,
        seed: int,
        forecast: SpeculativeHistograms | None = None,
    ) -> Tree:
        """Fit the next tree on ``bag``, starting from the blocks' margins plus ``earlier`` trees.

        The first pass speculatively aggregates all nodes that ``forecast`` predicts, so correctly
        predicted levels need no extra pass. Speculation never changes the resulting tree. If the
        bag is empty, all rows are used.
        """
        predicted = initial = _TreeState([Node(0, 0)], [()], {})
        if has_forecast := forecast is not None and forecast.bag == bag:
            predicted = self._grow(forecast.sums, seed, self.max_depth - 1)
            initial = predicted if forecast.credit > 0 else initial
        for candidate_bag in (bag, None):
            gradients = _Gradients(blocks, earlier, candidate_bag)
            histograms = self._sums_of_all(gradients, initial)
            if _row_count(histograms[()]):
                break
        fitted = self._grow(histograms, seed, self.max_depth, gradients)
        if has_forecast:
            forecast.credit += 1 if predicted.paths[:2] == fitted.paths[:2] else -1
        if (
            forecast is not None
            and 2 <= 2 ** (self.max_depth - 1) <= self._nodes_per_pass
        ):
            forecast.follow(bag, fitted.deepest)
        return fitted.tree

    def _grow(
        self,
        cached: Mapping[Path, np.ndarray],
        seed: int,
        max_depth: int,
        gradients: _Gradients | None = None,
    ) -> _TreeState:
        """Grow a tree level by level. Without ``gradients``, stop if a histogram is not ``cached``.

        Uses histogram subtraction: only the smaller sibling is aggregated, and the larger one is
        derived by subtracting it from the parent.
        """
        level, rng = {0: cached[()]}, np.random.default_rng(seed % 2**64)
        tree, paths, deepest = [_make_leaf(level[0][:, 0])], [()], {}
        for depth in range(1, max_depth + 1):
            siblings = {}
            for (node_id, hist), split in zip(
                level.items(), self._best_splits(level.values(), rng)
            ):
                if not split or depth == max_depth:
                    deepest[paths[node_id]] = hist
                if not split:
                    continue
                node, (gain, feature, last_bin) = tree[node_id], split
                node.gain, node.feature = gain, feature
                node.threshold = float(self.thresholds[feature][last_bin])
                node.left, node.right = len(tree), len(tree) + 1
                left = hist[:, feature, : last_bin + 1]
                right = hist[:, feature, last_bin + 1 :]
                tree += [_make_leaf(left), _make_leaf(right)]
                paths += [
                    (*paths[node_id], (feature, last_bin, side))
                    for side in (False, True)
                ]
                smaller = node.left if left[2].sum() <= right[2].sum() else node.right
                siblings[smaller] = node.left + node.right - smaller, hist
            missing = [i for i in siblings if paths[i] not in cached]
            if depth == max_depth or not siblings or missing and gradients is None:
                break
            computed = self._sums(gradients, tree, missing) if missing else {}
            level = {
                i: computed[i] if i in computed else cached[paths[i]] for i in siblings
            }
            level |= {
                larger: parent - level[i] for i, (larger, parent) in siblings.items()
            }
        return _TreeState(tree, paths, deepest)

    def _sums_of_all(
        self, gradients: _Gradients, state: _TreeState
    ) -> dict[Path, np.ndarray]:
        """Compute every node's histogram by rolling up the leaf histograms."""
        tree, paths, _ = state
        leaf_ids = [node_id for node_id, node in enumerate(tree) if node.left < 0]
        histograms = self._sums(gradients, tree, leaf_ids)
        for node_id, node in reversed(list(enumerate(tree))):
            if node.left > 0:
                histograms[node_id] = histograms[node.left] + histograms[node.right]
        return {paths[node_id]: hist for node_id, hist in histograms.items()}

    def _sums(
        self, gradients: _Gradients, tree: Tree, leaf_ids: Sequence[int]
    ) -> dict[int, np.ndarray]:
        """Aggregate gradients, Hessians and row counts by feature and bin for the given leaves."""
        batch_size, histograms = self._nodes_per_pass, {}
        splits, _ = self.route_by_bins(tree, 1)
        for start in range(0, len(leaf_ids), batch_size):
            batch = leaf_ids[start : start + batch_size]
            slots = np.full(len(tree), -1)
            slots[batch], shape = range(len(batch)), (len(batch), *self._cells)
            histograms |= zip(
                batch, gradients.sums((splits, slots), shape).swapaxes(0, 1)
            )
        return histograms

    def _best_splits(
        self, histograms: Iterable[np.ndarray], rng: np.random.Generator
    ) -> Iterator[tuple[float, int, int] | None]:
        """Yield each node's best split as (gain, feature, last left bin), or None if it has none.

        Ties go to the lowest feature index, then the lowest bin.
        """
        num_features, num_bins = self._cells
        for batch in batched(histograms, self._nodes_per_pass):
            left = np.stack(batch, axis=1).cumsum(axis=3)
            (g_left, h_left, n_left), (g_right, h_right, n_right) = (
                left,
                left[..., -1:] - left,
            )
            allowed = np.minimum(n_left, n_right) >= self.min_leaf_rows
            if (
                num_sampled := math.ceil(self.feature_fraction * num_features)
            ) < num_features:
                for node_mask in allowed:
                    node_mask[rng.permutation(num_features)[num_sampled:]] = False
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = (
                    h_left
                    * h_right
                    * ((g_left / h_left - g_right / h_right) / (h_left + h_right)) ** 2
                )
            gains = np.where(allowed, gains, 0).reshape(len(batch), -1)
            for node_gains, best_index in zip(gains, gains.argmax(axis=1).tolist()):
                gain = float(node_gains[best_index])
                should_split = gain > 0 and gain >= self.min_split_gain
                yield (gain, *divmod(best_index, num_bins)) if should_split else None

    @cached_property
    def _cells(self) -> tuple[int, int]:
        """The number of features and the maximum number of bins per feature."""
        return len(self.thresholds), max(map(len, self.thresholds)) + 1

    @property
    def _nodes_per_pass(self) -> int:
        return max(1, MAX_CELLS // math.prod(self._cells))


def _row_count(histogram: np.ndarray) -> float:
    return histogram[2, 0].sum()


def _make_leaf(bin_sums: np.ndarray) -> Node:
    gradient, hessian, _ = bin_sums.sum(axis=1).tolist()
    return Node(gradient / hessian, hessian)


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble: each tree adds its leaf value times ``weight`` to a row's margin."""

    trees: Sequence[Tree]
    weight: float

    def __len__(self) -> int:
        return len(self.trees)

    def margin(self, base_margin: Column, features: Column) -> Column:
        """Return the margin after all trees, given ``base_margin`` and a feature array column."""
        flat_trees = [flatten_tree(tree, self.weight) for tree in self.trees]

        @F.pandas_udf("double")
        def margin(base_margins: pd.Series, rows: pd.Series) -> pd.Series:
            values = np.concatenate(rows.to_numpy()).reshape(len(rows), -1).T.copy()
            return pd.Series(final_margins(base_margins.to_numpy(), flat_trees, values))

        return margin(base_margin, features)

    def margins(self, base_margin: Column, features: Column) -> Column:
        """Return an array of ``base_margin`` followed by the cumulative margin after each tree."""
        flat_trees = [flatten_tree(tree, self.weight) for tree in self.trees]

        @F.pandas_udf("array<double>")
        def margins(base_margins: pd.Series, rows: pd.Series) -> pd.Series:
            values = np.concatenate(rows.to_numpy()).reshape(len(rows), -1).T.copy()
            margins_by_round = list(
                staged_margins(base_margins.to_numpy(), flat_trees, values)
            )
            return pd.Series(list(np.column_stack(margins_by_round)))

        return margins(base_margin, features)

    def save(self, spark: SparkSession, folder: str) -> None:
        nodes = (
            (tree_id, node_id, *astuple(node))
            for tree_id, tree in enumerate(self.trees)
            for node_id, node in enumerate(tree)
        )
        nodes_df = create_small_dataframe(spark, nodes, _NODE_SCHEMA).coalesce(1)
        nodes_df.selectExpr("treeID", _TO_STORED).write.parquet(f"{folder}/data")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, weight: float) -> TreeEnsemble:
        nodes_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        by_tree = groupby(
            sorted(nodes_df.selectExpr(*_FROM_STORED).collect()), lambda row: row[0]
        )
        return cls([[Node(*row[2:]) for row in rows] for _, rows in by_tree], weight)
