"""A MinHash LSH forest (Bawa et al., 2005) with tries represented as sorted tables.

A text has one signature per tree: eight 16-bit labels, each from one MinHash. Sorted by signature,
the rows of a tree are the leaves of its prefix trie in order, and consecutive rows with a common
prefix form a node. Texts under the same node are candidate pairs.

Each text starts at its leaf, and its prefix is shortened one label at a time until a pair at the
threshold would collide in some tree with the target recall. Shortening then continues while the
node stays small. Prefixes therefore stay long where boilerplate makes the trie dense, and elsewhere
recall far exceeds the target at little cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.text import Ragged, mix64

# A signature is two longs of four labels each: the head (the shortest prefix used) and the tail.
LABEL_BITS = 16
HEAD_DEPTH, FULL_DEPTH = 4, 8

_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters.

    Attributes:
        threshold: Minimum Jaccard similarity of the pairs to find.
        recall: Minimum probability of finding a pair at exactly the threshold.
        trees: More trees reach the recall with longer prefixes, giving fewer false positives.
        small_node: Maximum node size when shortening prefixes beyond the target recall.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    small_node: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.recall_at(HEAD_DEPTH) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot give this recall at {self.threshold}"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares ``depth`` labels in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Compute the MinHash signature (head and tail) for each text and tree."""
        multipliers = mix64(np.arange(1, self.trees * FULL_DEPTH + 1, dtype=np.uint64))
        minhashes = np.full(
            (len(multipliers), len(shingles.sizes)), 2**32 - 1, np.uint32
        )
        values = shingles.values.astype(np.uint32) | 1
        row_indices = shingles.owners
        # Use batches small enough to stay in the CPU cache across all hash functions.
        for start in range(0, len(values), _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE)
            batch_rows, row_starts = np.unique(row_indices[batch], return_index=True)
            batch_minhashes = [
                np.minimum.reduceat(values[batch] * multiplier, row_starts)
                for multiplier in multipliers.astype(np.uint32) | 1
            ]
            minhashes[:, batch_rows] = np.minimum(
                minhashes[:, batch_rows], batch_minhashes
            )
        labels = np.ascontiguousarray((minhashes >> 1).T, ">u2")
        return labels.view(">i8").astype(np.int64).reshape(-1, self.trees, 2)

    def nodes(self, texts: DataFrame) -> DataFrame:
        """Return ``text_id``, ``tree`` and ``node`` for each possible ``signature`` prefix collision.

        The tries are range-partitioned with the id as the last key, so even a single hot leaf is
        split across as many tasks as needed.
        """
        leaves = texts.select(
            "text_id", F.posexplode("signature").alias("tree", "path")
        )
        leaves = leaves.select("tree", "path.head", "path.tail", "text_id")
        tries = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
            *leaves.columns
        )

        def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(self.ascend, filter(len, batches))

        return tries.mapInArrow(assign_nodes, "text_id long, tree int, node long")

    def ascend(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        """Assign a sorted batch of leaves to their trie nodes, dropping known singletons."""
        tree = leaves["tree"].to_numpy().astype(np.uint64)
        head, tail = (
            leaves[name].to_numpy().view(np.uint64) for name in ("head", "tail")
        )
        branch = mix64(head + mix64(tree))
        # The first and last branch may continue in another batch, so their sizes are unknown here.
        # Both batches stop at the target recall for those branches, so they assign the same nodes.
        is_boundary = (branch == branch[0]) | (branch == branch[-1])
        node = branch.copy()
        is_candidate = is_boundary.copy()
        is_active = np.ones(len(leaves), bool)
        for depth in range(FULL_DEPTH, HEAD_DEPTH - 1, -1):
            masked_bits = LABEL_BITS * (FULL_DEPTH - depth)
            prefix = mix64(
                mix64(branch + depth) ^ (tail & np.uint64(2**64 - 2**masked_bits))
            )
            sizes = np.diff(
                np.flatnonzero(np.diff(prefix)), prepend=-1, append=len(prefix) - 1
            )
            sizes = np.repeat(sizes, sizes)
            if depth < FULL_DEPTH and self.recall_at(depth + 1) >= self.recall:
                is_active &= (sizes <= self.small_node) & ~is_boundary
            node[is_active] = prefix[is_active]
            is_candidate |= is_active & (sizes > 1)
        assignments = leaves.select(["text_id", "tree"]).append_column(
            "node", pa.array(node.view("i8"))
        )
        return assignments.filter(is_candidate)
