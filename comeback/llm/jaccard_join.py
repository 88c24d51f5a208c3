"""Self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with the same shingle set are deduplicated into one *text*, so copies add no pairs.
2. An LSH forest assigns each text to one node per tree. A node is identified by its *anchor*, its
   minimum text id. All nodes with the same anchor form a *unit*. Near-duplicates share most of
   their anchors, so a text's shingles are shuffled a few times, not once per tree or per pair.
3. In a large unit, the texts within half the maximum distance of the anchor form a *clique*. Jaccard
   distance is a metric, so they are all linked to each other and are counted without a comparison.
4. A unit that is still oversized, e.g. by pages from one template, is split into *parts* by an exact
   prefix filter on the texts' rarest shingles. Singleton parts are dropped from the unit.
5. A part is hashed into blocks, and a task gets *tiles* of at most two blocks. Each remaining pair
   is assigned to the unit of the first tree in which it collides, so it is verified exactly once.
6. Tiles return a link count and one spanning edge per text, never the pairs. The connected
   components of those edges are the duplicate clusters.

Exact duplicates, very similar texts and texts that only share boilerplate therefore take linear
work. Exact link counts among texts near the threshold take quadratic work, which is distributed
evenly across tiles.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.components import connected_components
from comeback.llm.frames import Store, scratch, stored, with_bloom_filter_flag
from comeback.llm.lsh_forest import LshForest
from comeback.llm.prefix_filter import split_by_prefixes
from comeback.llm.shingles import intersection_sizes, shingle_sets
from comeback.llm.text import Ragged, mix64
from comeback.llm.workers import unused_column_name, text_or_empty, with_text_columns
from comeback.operators.skew import skew_aware_left_join

_SKETCH_SCHEMA = "n_shingles long, sum1 long, sum2 long, signature array<struct<head: long, tail: long>>"


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration: the LSH forest (including the threshold), shingle length and block limits.

    A unit is oversized if it has more than ``crowded_blocks`` blocks outside its largest clique.
    The size limits only affect performance, never the result.
    """

    forest: LshForest = field(default_factory=LshForest)
    shingle_words: int = 5
    block_texts: int = 768
    block_shingles: int = 500_000
    crowded_blocks: int = 2


DEFAULT_JOIN_SETTINGS = JoinSettings()


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if the similarity of their shingle sets is greater than or equal to the
    threshold. ``n_links`` is the number of other rows that a row is linked to, including exact
    duplicates. A cluster is a connected component, and its ``class_id`` is its minimum ``doc_id``.

    Words are case-insensitive runs of letters and digits, or single characters in scripts
    without spaces. A text shorter than the shingle length is a single shingle.
    A text with no words is linked only to identical texts, and null is treated
    as empty. Rows with null or duplicate ids are processed like any other; ``class_id`` is null
    only if all ids in the cluster are null.
    """
    doc_digests, clusters = _cluster_documents(docs, settings)
    return skew_aware_left_join(doc_digests, clusters, ["digest"]).select(
        F.col("key.doc_id").alias("doc_id"),
        F.coalesce("leader.doc_id", "key.doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Keep exactly one row per cluster, unchanged: the one with the lowest ``doc_id``, nulls last."""
    doc_digests, clusters = _cluster_documents(docs, settings)
    linked = skew_aware_left_join(doc_digests, clusters, ["digest"]).filter(
        F.col("leader").isNotNull()
    )
    duplicate_keys = linked.filter("key != leader").select("key").distinct()
    is_linked_col = unused_column_name(docs, "is_linked")
    key_col = unused_column_name(docs, "key")
    docs = with_bloom_filter_flag(docs, is_linked_col, _row_key(), linked.select("key"))
    candidates = (
        docs.filter(F.col(is_linked_col))
        .withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
    )
    deduplicated = candidates.join(
        duplicate_keys.toDF(key_col), key_col, "left_anti"
    ).drop(key_col)
    return docs.filter(~F.col(is_linked_col)).union(deduplicated).drop(is_linked_col)


def _row_key() -> Column:
    """Build a key that identifies and orders rows even when ids are null or duplicated."""
    is_id_null = F.col("doc_id").isNull().alias("is_unnamed")
    return F.struct(
        is_id_null, "doc_id", F.xxhash64(text_or_empty()).alias("text_hash")
    )


def _cluster_documents(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return ``key`` and ``digest`` per row, and ``leader`` and ``n_links`` per linked digest."""
    docs = docs.select(_row_key().alias("key"), "text")
    sketches = with_text_columns(docs, partial(_sketch, settings), _SKETCH_SCHEMA)
    fallback_hash = F.when(sketches.n_shingles == 0, F.col("key.text_hash"))
    digest = F.struct(F.coalesce(fallback_hash, "sum1").alias("sum1"), "sum2").alias(
        "digest"
    )
    with scratch(docs.sparkSession) as store:
        sketches = store(sketches.select("key", digest, "n_shingles", "signature"))
        texts = sketches.groupBy("digest").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
        )
        texts = store(texts.withColumn("text_id", F.monotonically_increasing_id()))
        candidates = _find_candidates(texts, settings.forest, store)
        matches = store(_verify(store(_with_texts(candidates, docs)), settings, store))

        roots = connected_components(matches.select("text_id", "joined_to"), store)
        link_counts = matches.groupBy("text_id").agg(F.sum("links").alias("links"))
        linked = texts.join(link_counts, "text_id", "left")
        linked = linked.join(
            roots.toDF("text_id", "root"), "text_id", "left"
        ).selectExpr(
            "digest",
            "key",
            "nvl(root, text_id) AS root",
            "nvl(links, 0) + copies - 1 AS n_links",
        )
        linked = store(linked.filter("n_links > 0"))
        representatives = linked.groupBy("root").agg(F.min("key").alias("leader"))
        linked = skew_aware_left_join(linked, representatives, ["root"]).select(
            "digest", "leader", "n_links"
        )
        return stored(sketches.select("key", "digest")), stored(linked)


def _find_candidates(texts: DataFrame, forest: LshForest, store: Store) -> DataFrame:
    """Return texts that share a node with another text, with their per-tree ``anchors``."""
    members = store(forest.nodes(texts.filter("n_shingles > 0")))
    nodes = members.groupBy("node").agg(
        F.expr("min(text_id) anchor"), F.expr("count(*) size")
    )
    members = skew_aware_left_join(
        members, store(nodes.filter("size > 1").drop("size")), ["node"]
    )
    tree_anchors = [
        F.when(F.col("tree") == tree, F.col("anchor")) for tree in range(forest.trees)
    ]
    anchors = F.array(*map(F.min, tree_anchors)).alias("anchors")
    candidates = (
        members.filter(F.col("anchor").isNotNull()).groupBy("text_id").agg(anchors)
    )
    return store(
        candidates.join(
            texts.select("text_id", "key", "copies", "n_shingles"), "text_id"
        )
    )


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Join candidates to their text, using a Bloom filter to avoid shuffling other documents."""
    filtered_docs = with_bloom_filter_flag(
        docs, "wanted", docs.key, candidates.select("key")
    ).filter("wanted")
    return (
        filtered_docs.dropDuplicates(["key"])
        .join(candidates, "key")
        .drop("key", "wanted")
    )


def _verify(members: DataFrame, settings: JoinSettings, store: Store) -> DataFrame:
    """Return each linked text's ``links`` count and ``joined_to`` edge, per tile or clique."""
    cliques = _find_cliques(members, settings, store)
    clique_sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    cliques_with_size = skew_aware_left_join(cliques, clique_sizes, ["clique"])
    clique_links = cliques_with_size.selectExpr(
        "text_id", "size - copies AS links", "clique AS joined_to"
    )
    members = _with_components(
        members.join(cliques.drop("copies"), "text_id", "left"), settings, store
    )
    threshold = settings.forest.threshold

    def verify_group(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, threshold)

    tiles = _tiles(members, settings).groupBy("unit", "part", "low", "high")
    return tiles.applyInArrow(
        verify_group, "text_id long, links long, joined_to long"
    ).union(clique_links)


def _explode_units() -> Column:
    return F.explode(F.array_distinct(F.array_compact("anchors"))).alias("unit")


def _block_load_fraction(settings: JoinSettings) -> Column:
    """Return the fraction of a block's capacity that a text uses."""
    shingle_fraction = F.col("n_shingles") / settings.block_shingles
    return F.greatest(shingle_fraction, F.lit(1 / settings.block_texts))


def _with_shingles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    shingle_fn = partial(_shingle_lists, settings.shingle_words)
    return with_text_columns(members, shingle_fn, "shingles array<long>").drop("text")


def _find_cliques(
    members: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Return texts close to the anchor of their first large unit, with that anchor as ``clique``."""
    units = members.select(_explode_units(), "n_shingles").groupBy("unit")
    large_units = store(
        units.agg(F.ceil(F.sum(_block_load_fraction(settings))).alias("blocks")).filter(
            "blocks > 1"
        )
    )
    if large_units.isEmpty():
        return members.selectExpr("text_id", "copies", "text_id AS clique").limit(0)
    memberships = skew_aware_left_join(
        members.select("text_id", _explode_units()), large_units, ["unit"]
    ).dropna()
    first_units = memberships.groupBy("text_id").agg(
        F.min(F.struct("unit", "blocks")).alias("first")
    )
    texts = _with_shingles(members.join(first_units, "text_id"), settings).selectExpr(
        "text_id",
        "copies",
        "shingles",
        "first.unit",
        "pmod(xxhash64(text_id), first.blocks) salt",
    )
    anchors = _with_shingles(
        members.join(large_units, F.expr("text_id = unit")), settings
    ).selectExpr(
        "unit", "shingles AS of_anchor", "explode(sequence(0, blocks - 1)) AS salt"
    )
    union_size = F.size(F.array_union("shingles", "of_anchor"))
    similarity = (F.size("shingles") + F.size("of_anchor")) / union_size - 1
    is_close = similarity > (1 + settings.forest.threshold) / 2 + 1e-9
    clique_members = texts.join(anchors.hint("merge"), ["unit", "salt"]).filter(
        is_close
    )
    return store(clique_members.selectExpr("text_id", "copies", "unit AS clique"))


def _with_components(
    members: DataFrame, settings: JoinSettings, store: Store
) -> DataFrame:
    """Add each text's oversized units (``crowded``) and its ``part``, null if unlinked in them."""
    memberships = members.select("text_id", _explode_units(), "clique", "n_shingles")
    block_counts = _block_counts(memberships, ["unit"], settings)
    oversized_units = store(
        block_counts.filter(F.col("outer_blocks") > settings.crowded_blocks)
    )
    if oversized_units.isEmpty():
        return members.selectExpr(
            "*", "cast(NULL AS array<long>) crowded", "bigint(NULL) part"
        )
    to_split = skew_aware_left_join(memberships, oversized_units, ["unit"]).filter(
        "outer_blocks IS NOT NULL"
    )
    to_split = store(
        to_split.groupBy("text_id").agg(F.collect_list("unit").alias("crowded"))
    )
    texts = _with_shingles(
        members.select("text_id", "text").join(to_split, "text_id"), settings
    )
    components = split_by_prefixes(texts, settings.forest.threshold, store)
    return members.join(
        store(to_split.join(components, "text_id", "left")), "text_id", "left"
    )


def _explode_unit_components(members: DataFrame) -> DataFrame:
    """Return a row per text and ``unit`` where it may have a link. An unsplit unit is one part."""
    part = F.expr("if(array_contains(crowded, unit), part, -1)")
    exploded = members.select("*", _explode_units()).withColumn("part", part)
    return exploded.filter("part IS NOT NULL").drop("crowded")


def _block_counts(df: DataFrame, keys: list[str], settings: JoinSettings) -> DataFrame:
    """Return each multi-block group's largest clique and the block counts inside and outside it."""
    loads = df.groupBy(*keys, "clique").agg(
        F.sum(_block_load_fraction(settings)).alias("load")
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("load", "clique"))
    ).alias("core")
    groups = (
        loads.groupBy(*keys)
        .agg(F.sum("load").alias("load"), largest_clique)
        .filter("load > 1")
    )
    return groups.selectExpr(
        *keys,
        "core.clique AS core",
        "ceil(core.load) AS core_blocks",
        "ceil(load - nvl(core.load, 0)) AS outer_blocks",
    )


def _tiles(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replicate each text and its shingles per tile (``unit``, ``part``, ``low``, ``high``).

    A part's largest clique is its ``core``. Core blocks come last and are never paired together.
    """
    keys = ["unit", "part"]
    block_counts = _block_counts(_explode_unit_components(members), keys, settings)
    df = skew_aware_left_join(
        _explode_unit_components(_with_shingles(members, settings)), block_counts, keys
    )
    df = df.fillna({"core_blocks": 0, "outer_blocks": 1})
    in_core = F.col("clique") == F.col("core")
    id_hash = F.xxhash64("text_id")
    block = F.when(in_core, df.outer_blocks + F.pmod(id_hash, "core_blocks"))
    n_partner_blocks = df.outer_blocks + F.when(in_core, 0).otherwise(df.core_blocks)
    return (
        df.filter(n_partner_blocks > 0)
        .withColumn("block", block.otherwise(F.pmod(id_hash, "outer_blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partner_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("n_shingles", "core", "core_blocks", "outer_blocks", "partner")
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    ids, copies, block = (
        tile[name].to_numpy() for name in ("text_id", "copies", "block")
    )
    unit, low, high = (tile[name][0].as_py() for name in ("unit", "low", "high"))
    anchors = tile["anchors"].combine_chunks().flatten().fill_null(-1).to_numpy()
    anchors = anchors.reshape(len(ids), -1)
    anchors = np.where(anchors < 0, ids[:, None], anchors)
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)

    collisions = anchors[left, None] == anchors[None, right]
    pair_mask = collisions.any(axis=2) & (
        np.take_along_axis(anchors[left], collisions.argmax(axis=2), 1) == unit
    )
    cliques = tile["clique"].fill_null(-1).to_numpy()
    pair_mask &= (cliques[left, None] < 0) | (cliques[left, None] != cliques[right])
    if low == high:
        pair_mask = np.triu(pair_mask, 1)
    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    left, right, pair_mask = (
        left[left_mask],
        right[right_mask],
        pair_mask[left_mask][:, right_mask],
    )

    link_counts = np.zeros_like(copies)
    component_ids = ids
    if len(left):
        shingles = tile["shingles"].combine_chunks()
        sets = [_to_ragged(shingles.take(side)) for side in (left, right)]
        overlap = intersection_sizes(*sets)
        pair_mask &= (
            overlap / (np.add.outer(sets[0].sizes, sets[1].sizes) - overlap)
            >= threshold
        )
        link_counts[left] += pair_mask @ copies[right]
        link_counts[right] += copies[left] @ pair_mask
        pairs = np.nonzero(pair_mask)
        component_ids = _min_component_ids(ids, left[pairs[0]], right[pairs[1]])
    return pa.table(
        {"text_id": ids, "links": link_counts, "joined_to": component_ids}
    ).filter(link_counts > 0)


def _min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each id to the minimum id in its connected component. Edges are indices into ``ids``."""
    min_ids = ids.copy()
    while (min_ids[src] != min_ids[dst]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
        np.minimum.at(min_ids, dst, min_ids[src])
    return min_ids


def _sketch(settings: JoinSettings, block: pa.Array) -> list:
    sets = shingle_sets(block, settings.shingle_words)
    checksums = [
        Ragged(v, sets.bounds).sums(np.uint64)
        for v in (sets.values, mix64(sets.values))
    ]
    heads, tails = settings.forest.signatures(sets).reshape(-1, 2).T
    paths = pa.StructArray.from_arrays([heads, tails], ["head", "tail"])
    signatures = pa.FixedSizeListArray.from_arrays(paths, settings.forest.trees)
    return [
        sets.sizes,
        *(checksum.view(np.int64) for checksum in checksums),
        signatures,
    ]


def _shingle_lists(length: int, block: pa.Array) -> list[pa.Array]:
    sets = shingle_sets(block, length)
    return [pa.ListArray.from_arrays(sets.bounds, sets.values.view(np.int64))]


def _to_ragged(lists: pa.ListArray) -> Ragged:
    return Ragged(lists.values.to_numpy(), lists.offsets.to_numpy())
