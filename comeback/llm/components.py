"""Distributed connected components using large-star/small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import Store
from comeback.operators.skew import skew_aware_left_join


def connected_components(edges: DataFrame, materialize: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have two columns. Each iteration links nodes to their neighbors' minimum neighbor
    and materializes the result. A chain of n nodes takes about log n iterations. A node's neighbors
    are only aggregated, never collected into a list.
    """
    edge_cols = edges.columns
    edges = edges.select(
        F.greatest(*edge_cols).alias("node"), F.least(*edge_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while True:
        symmetric_edges = edges.toDF("node", "other").union(
            edges.select("root", "node")
        )
        agg_exprs = F.min("other").alias("least"), F.count("*").alias("degree")
        neighbor_stats = materialize(symmetric_edges.groupBy("node").agg(*agg_exprs))
        if neighbor_stats.filter("least < node AND degree > 1").isEmpty():
            return edges
        large_star = skew_aware_left_join(
            edges.toDF("other", "node"), neighbor_stats, ["node"]
        )
        edges = (
            large_star.select("other", F.least("node", "least"))
            .toDF("node", "root")
            .distinct()
        )
        min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
        src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = skew_aware_left_join(edges, min_neighbors, ["node"]).select(
            src_node, "least"
        )
        edges = materialize(small_star.toDF("node", "root").distinct())
