"""Partition texts by prefix filtering so that no cross-partition pair reaches a Jaccard threshold.

Shingles are ordered globally by ascending document frequency. Two sets with similarity ``t`` share
at least a fraction ``t`` of each set, so their first common shingle lies within the first ``1 - t``
of each, its *prefix* (Bayardo, Ma and Srikant, 2007). Boilerplate is frequent and sorts last. Texts
that share only boilerplate therefore share no prefix shingle, and skipping them loses no matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm.components import connected_components
from comeback.llm.frames import Store
from comeback.operators.skew import skew_aware_left_join


def split_by_prefixes(texts: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Assign each ``text_id`` a ``part`` based on ``shingles``, omitting texts that cannot match.

    A part is a connected component of texts that share prefix shingles. Each text is linked only to
    the minimum ``text_id`` per shingle, so the cost stays linear however many texts share it.
    """
    size = F.size("shingles").alias("size")
    text_shingles = store(
        texts.select("text_id", size, F.explode("shingles").alias("shingle"))
    )
    shingle_counts = store(text_shingles.groupBy("shingle").count().filter("count > 1"))
    # Shingles unique to a text sort first. They count towards the prefix length but cannot match.
    shared_prefix_length = (
        F.size("shared") - F.ceil(F.col("size") * threshold - 1e-6).cast("int") + 1
    )
    prefix = F.slice("shared.shingle", 1, F.greatest(shared_prefix_length, F.lit(0)))
    prefixes = store(
        skew_aware_left_join(text_shingles, shingle_counts, ["shingle"])
        .dropna()
        .groupBy("text_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("shared"))
        .select("text_id", F.explode(prefix).alias("shingle"))
    )
    min_text_ids = store(
        prefixes.groupBy("shingle").agg(F.min("text_id").alias("least"))
    )
    edges = skew_aware_left_join(prefixes, min_text_ids, ["shingle"]).select(
        "text_id", "least"
    )
    components = connected_components(edges, store).toDF("text_id", "part")
    return components.union(components.select("part", "part").distinct())
