"""Merkle trees of arbitrary number and size, with only every few levels stored.

A level is a table of nodes: ``tree``, zero-based ``position``, ``width`` (the tree's node count at
that level) and ``digest``. Between two stored levels are aligned subtrees of a few hundred nodes.
Each subtree is one row, whose intermediate levels are computed on demand and then discarded.
No step collects more than one subtree, so the leaves can be heavily skewed towards one tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.frames import Store, scratch
from comeback.operators.skew import skew_aware_left_join
from comeback.sources import files

# The left and right siblings at each level of the path from a leaf to the root.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``fan_out`` children per parent, with every ``stride``-th level stored.

    The stride trades storage against recomputation. It does not affect digests or proofs.
    """

    fan_out: int = 8
    stride: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.stride < 1 or self.span > 1 << 16:
            raise ValueError(
                f"a subtree must have from 2 to 65,536 stored descendants: {self}"
            )

    @property
    def span(self) -> int:
        return self.fan_out**self.stride


def sha256_concat(*digests: Column) -> Column:
    """Return the lower-case hex SHA-256 of the concatenated strings and string arrays."""
    return F.sha2(F.concat_ws("", *digests), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: sha256_concat(step.before, node, step.after)
    )


@dataclass(frozen=True)
class MerkleForest:
    """The stored levels, from leaves to roots. A shorter tree's root is carried up unchanged."""

    levels: Sequence[DataFrame]
    shape: TreeShape

    @classmethod
    def write(cls, leaves: DataFrame, folder: str, shape: TreeShape) -> MerkleForest:
        """Build and write one tree per ``tree`` from its digests, sorted by ``key`` and ``digest``.

        ``tree`` must not be null. Extra columns are stored with the leaves. Until one node remains,
        each group of ``fan_out`` nodes is hashed into a parent; the last may have as few as one.
        """
        spark = leaves.sparkSession

        def write_level(nodes: DataFrame, level: int) -> DataFrame:
            nodes.write.parquet(path := f"{folder}/level_{level:02d}")
            return spark.read.schema(nodes.schema).parquet(path)

        with scratch(spark) as store:
            levels = [write_level(_with_leaf_positions(leaves, store), 0)]
        max_width = levels[0].agg(F.max("width")).first()[0] or 0
        while len(levels) == 1 or shape.span ** (len(levels) - 1) < max_width:
            subtree_roots = _build_subtrees(levels[-1], shape).selectExpr(
                "tree",
                "subtree AS position",
                f"(width + {shape.span - 1}) DIV {shape.span} AS width",
                f"nodes_{shape.stride}[0] AS digest",
            )
            levels.append(write_level(subtree_roots, len(levels) * shape.stride))
        return cls(levels, shape)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, shape: TreeShape) -> MerkleForest:
        names = files.children(spark, folder)
        return cls([spark.read.parquet(f"{folder}/{name}") for name in names], shape)

    @property
    def leaves(self) -> DataFrame:
        return self.levels[0]

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")

    def prove(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add the inclusion ``proof`` and the tree's root (``subroot``) to rows of ``self.leaves``.

        ``roots`` is ``self.roots`` with the ``proof`` that continues above each root. Proofs are
        propagated down one stored level at a time, so only one per subtree is ever shuffled.
        """
        parent_proofs = roots.selectExpr(
            "tree", "0L AS subtree", "digest AS subroot", "proof"
        )
        for level in reversed(self.levels[1:-1]):
            level_proofs = self._hand_down(level, level, parent_proofs)
            parent_proofs = level_proofs.selectExpr(
                "tree", "position AS subtree", "subroot", "proof"
            )
        return self._hand_down(leaves, self.leaves, parent_proofs)

    def _hand_down(
        self, nodes: DataFrame, level: DataFrame, parent_proofs: DataFrame
    ) -> DataFrame:
        """Build proofs for ``nodes`` of a stored level from those of the stored level above."""
        fan_out = self.shape.fan_out
        span = self.shape.span
        inner_levels = range(self.shape.stride)

        def build_siblings_sql(level_offset: int) -> str:
            node_index = f"int((position % {span}) DIV {fan_out**level_offset})"
            child_index = f"({node_index} % {fan_out})"
            before = f"slice(nodes_{level_offset}, {node_index} - {child_index} + 1, {child_index})"
            after = f"slice(nodes_{level_offset}, {node_index} + 2, {fan_out - 1} - {child_index})"
            return f"named_struct('before', {before}, 'after', {after})"

        height = " + ".join(
            f"int(width > {fan_out**level_offset})" for level_offset in inner_levels
        )
        proof = f"concat(slice(array({', '.join(map(build_siblings_sql, inner_levels))}), 1, {height}), proof)"
        subtrees = (
            _build_subtrees(level, self.shape)
            .drop("width")
            .join(parent_proofs, ["tree", "subtree"])
        )
        return (
            nodes.withColumn("subtree", F.expr(f"position DIV {span}"))
            .join(subtrees.hint("merge"), ["tree", "subtree"])
            .selectExpr(*nodes.columns, "subroot", f"{proof} AS proof")
        )


def _build_subtrees(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Return a row per aligned subtree: stored nodes in ``nodes_0``, parents in ``nodes_1``, etc."""
    subtree = F.expr(f"position DIV {shape.span}").alias("subtree")
    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "digest")))
    subtrees = level.groupBy("tree", subtree).agg(
        F.max("width").alias("width"), sorted_nodes["digest"].alias("nodes_0")
    )
    for level_offset in range(shape.stride):
        nodes = F.col(f"nodes_{level_offset}")
        parents = F.when(
            F.col("width") > shape.fan_out**level_offset,
            _parent_hashes(nodes, shape.fan_out),
        )
        subtrees = subtrees.withColumn(
            f"nodes_{level_offset + 1}", parents.otherwise(nodes)
        )
    return subtrees


def _parent_hashes(nodes: Column, fan_out: int) -> Column:
    group_starts = F.sequence(F.lit(1), F.size(nodes), F.lit(fan_out))
    return F.transform(
        group_starts, lambda start: sha256_concat(F.slice(nodes, start, fan_out))
    )


def _with_leaf_positions(leaves: DataFrame, store: Store) -> DataFrame:
    """Add ``position`` and ``width`` by numbering each range partition and adding its offset.

    Input row order is the final tie-breaker, so identical rows can also be split across partitions.
    """
    sort_cols = ("tree", "key", "digest", "place")
    row_id = F.monotonically_increasing_id()
    partitioned = store(leaves.withColumn("place", row_id)).repartitionByRange(
        *sort_cols
    )
    partitioned = partitioned.sortWithinPartitions(*sort_cols)
    partitioned = store(
        partitioned.withColumns({"place": row_id, "range": F.spark_partition_id()})
    )
    tree_window = Window.partitionBy("tree")
    offsets = (
        partitioned.groupBy("tree", "range")
        .agg(F.count("*").alias("size"), F.max("place").alias("last"))
        .select(
            "tree",
            "range",
            (
                F.sum("size").over(tree_window.orderBy("range")) - 1 - F.col("last")
            ).alias("shift"),
            F.sum("size").over(tree_window).alias("width"),
        )
    )
    numbered = skew_aware_left_join(partitioned, store(offsets), ["tree", "range"])
    return numbered.selectExpr(*leaves.columns, "place + shift AS position", "width")
