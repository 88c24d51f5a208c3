"""A Merkle manifest of a dataset: one overall digest, and a short inclusion proof for every row.

Each row is a leaf. The leaves of a group, such as a language, form a tree whose *subroot* covers
only that group. The subroots form a top-level tree, whose *root* is the digest to publish. Anyone
with the root can verify a row from its proof, without the other rows.

Only every few levels are stored; see ``merkle_forest`` for how proofs are recomputed from them.
Everything runs in the JVM, and texts are hashed without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.frames import stored
from comeback.llm.merkle_forest import (
    PROOF_TYPE,
    MerkleForest,
    TreeShape,
    compute_root_from_proof,
    sha256_concat,
)
from comeback.operators.skew import skew_aware_left_join
from comeback.sources import files

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DEFAULT_SHAPE = TreeShape()

_FORESTS = ("groups", "top")

# Written last as a commit marker: a manifest without this file is incomplete.
_MANIFEST_FILE = "manifest.json"

# A leaf with its digest is about 10x the size of the numeric rows ``skew_aware_left_join`` expects.
_MAX_BROADCAST_LEAVES = 50_000


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash the fields in order, each encoded as ``<UTF-8 byte count>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return sha256_concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``root`` is None if the dataset has no rows."""

    root: str | None
    fields: Sequence[str]
    key: str
    groups: MerkleForest
    top: MerkleForest

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = files.read_json(spark, f"{folder}/{_MANIFEST_FILE}")
        shape = TreeShape(**metadata.pop("shape"))
        forests = {
            name: MerkleForest.read(spark, f"{folder}/{name}", shape)
            for name in _FORESTS
        }
        return cls(**metadata, **forests)

    def proofs(self) -> DataFrame:
        """Return each row's key, passthrough columns, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return self._prove(self.groups.leaves)

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify a full or partial dataset copy, returning row keys and ``verify_proofs`` columns.

        Each row is checked against the leaf with the same key. If there is no such leaf, more than
        one, or the key is null, ``verified`` is false and ``folded_root`` is null.
        """
        row_digests = stored(
            df.select(self.key, leaf_digest(self.fields)).toDF("key", "claimed")
        )
        location = F.min(F.struct("tree", "position", "width", "digest")).alias("place")
        leaf_locations = self.groups.leaves.groupBy("key").agg(
            location, F.count("*").alias("leaves")
        )
        leaf_locations = stored(leaf_locations.filter("leaves = 1").drop("leaves"))
        joined = stored(
            skew_aware_left_join(
                row_digests, leaf_locations, ["key"], _MAX_BROADCAST_LEAVES
            )
        )
        matched = joined.filter("place IS NOT NULL").selectExpr(
            "place.*", "(key, claimed) AS row"
        )
        checked = verify_proofs(self._prove(matched), "claimed").select(
            "key", "folded_root", "verified"
        )
        unmatched = joined.filter("place IS NULL").selectExpr(
            "key", "string(NULL)", "false"
        )
        return checked.union(unmatched).withColumnRenamed("key", self.key)

    def _prove(self, leaves: DataFrame) -> DataFrame:
        root = self.top.roots.withColumn("proof", F.array().cast(PROOF_TYPE))
        subroots = self.top.prove(self.top.leaves, root)
        subroots = subroots.selectExpr("key AS tree", "digest", "proof")
        leaf_proofs = self.groups.prove(leaves, subroots)
        proof_cols = {
            "leaf": leaf_proofs.digest,
            "subroot": leaf_proofs.subroot,
            "root": F.lit(self.root).cast("string"),
            "proof": leaf_proofs.proof,
        }
        passthrough_cols = [
            name
            for name in leaves.schema["row"].dataType.names
            if name.lower() not in proof_cols
        ]
        columns = {
            name: leaf_proofs.row[name] for name in passthrough_cols
        } | proof_cols
        return leaf_proofs.select(
            *(column.alias(name) for name, column in columns.items())
        )


def write_manifest(
    df: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    key_col: str = "doc_id",
    keep: Sequence[str] = (),
    shape: TreeShape = DEFAULT_SHAPE,
) -> Manifest:
    """Write a manifest of the rows' ``fields`` to a new ``folder``, with one tree per ``group_col``.

    A group's leaves are sorted by ``key_col``, and subroots by the UTF-8 bytes of the group name,
    both ascending with nulls first. Key ties are broken by leaf digest, and each duplicate row gets
    its own leaf, so the root is independent of row order and file layout. A single leaf is its own
    subroot, and a single subroot is the root; an empty table has no root and no proofs.

    Null and empty fields hash differently, and texts are hashed in full, however long. Other
    columns do not affect any digest. Columns in ``keep`` are stored with the leaves and returned
    with their proofs, unless their names collide with an output column.
    """
    spark = df.sparkSession
    leaves = df.select(
        F.coalesce(
            F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
        ).alias("tree"),
        F.col(key_col).alias("key"),
        leaf_digest(fields).alias("digest"),
        F.struct(*dict.fromkeys([key_col, *keep])).alias("row"),
    )
    groups = MerkleForest.write(leaves, f"{folder}/groups", shape)
    subroots = groups.roots.selectExpr("'' AS tree", "tree AS key", "digest")
    top = MerkleForest.write(subroots, f"{folder}/top", shape)
    metadata = {
        "root": top.roots.agg(F.max("digest")).first()[0],
        "fields": list(fields),
        "key": key_col,
    }
    files.write_json(
        spark, f"{folder}/{_MANIFEST_FILE}", metadata | {"shape": asdict(shape)}
    )
    return Manifest(**metadata, groups=groups, top=top)


def verify_proofs(proofs: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf_col`` and ``proof``, and a ``verified`` flag."""
    recomputed = proofs.withColumn(
        "folded_root", compute_root_from_proof(F.col(leaf_col), F.col("proof"))
    )
    return recomputed.withColumn(
        "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
    )
