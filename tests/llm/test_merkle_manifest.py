"""Test the manifest and its proofs against full Merkle trees built in Python, on synthetic rows."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from comeback.llm import queries
from comeback.llm.merkle_forest import TreeShape
from comeback.llm.merkle_manifest import (
    DOCUMENT_FIELDS,
    Manifest,
    verify_proofs,
    write_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan, generate_text
from tests.support import settings

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, subtree_size = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // subtree_size, fan_out)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, subtree_size = [
            sha256_hex(*group) for group in groups
        ], subtree_size * fan_out
    return nodes[0], proofs


def reference_manifest(rows, fan_out=8):
    """Return a (row, leaf hash, subroot, root, proof) tuple for each row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
        )

    sorted_rows = sorted(rows, key=lambda row: (sort_key(row), plain_leaf(row)))
    groups = [list(members) for _, members in groupby(sorted_rows, lambda row: row[2])]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, members)), fan_out)
        for members in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(members, proofs)
    ]


def reference_summaries(rows, transform_row=lambda row: row):
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        node = plain_leaf(transform_row(row))
        for left, right in proof:
            node = sha256_hex(*left, node, *right)
        siblings_hash = sha256_hex(
            *(digest for left, right in proof for digest in left + right)
        )
        yield row[0], leaf, subroot, root, siblings_hash, node, node == root


def make_rows(sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (n * 37 % 1009 - 500, "web", lang, n, f"text {n}")
        for n, lang in enumerate(langs)
    ]


@pytest.mark.parametrize(
    ("shape", "sizes", "levels"),
    [
        (TreeShape(), {"en": 513, "de": 64, "fr": 9, "es": 8}, [0, 3, 6]),
        (
            TreeShape(2, 2),
            {"en": 33, "de": 16, "fr": 4, "es": 2, "it": 5},
            [0, 2, 4, 6],
        ),
    ],
)
def test_proofs_match_reference_trees(spark, tmp_path, shape, sizes, levels):
    rows = make_rows(sizes | dict.fromkeys(["", "Z", "é", "\uffff", "😀"], 1))
    rows += [
        (3, None, None, None, text)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 300_000)]
    ]
    rows += [(None,) * 5] * 3
    docs = spark.createDataFrame(rows[::-1], SCHEMA).withColumns(
        dict.fromkeys(["tree", "position", "leaf", "row"], F.col("n_chars"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_manifest(docs, str(tmp_path), keep=["position", "leaf"], shape=shape)
    proofs = verify_proofs(Manifest.read(spark, str(tmp_path)).proofs())

    actual = [
        (*r[:5], repr(list(map(tuple, r.proof))), r.verified) for r in proofs.collect()
    ]
    expected = reference_manifest(rows, shape.fan_out)
    expected = [
        (row[0], row[3], *digests, repr(proof), True)
        for row, *digests, proof in expected
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        sorted(int(path.name[-2:]) for path in (tmp_path / "groups").iterdir())
        == levels
    )
    assert not any(
        operator in get_executed_plan(proofs)
        for operator in ("Python", "Arrow", "NestedLoop", "Window")
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, tmp_path):
    docs = spark.createDataFrame(rows := make_rows({"en": 1}), SCHEMA)
    (row,) = verify_proofs(write_manifest(docs, f"{tmp_path}/one").proofs()).collect()
    assert row[1:] == (*[plain_leaf(rows[0])] * 3, [], plain_leaf(rows[0]), True)
    empty_manifest = write_manifest(docs.limit(0), f"{tmp_path}/none")
    assert (
        empty_manifest.root is None
        and verify_proofs(empty_manifest.proofs()).collect() == []
    )


def test_audit_detects_modified_rows(spark, tmp_path):
    rows = [
        (n, "web", "en" if n % 2 else None, n, f"text {n}") for n in [*range(20), 19]
    ]
    manifest = write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    modified_rows = [
        (0, "web", None, 0, "Text 0"),
        (1, "web", "de", 1, "text 1"),
        (2, "web", "", 2, "text 2"),
    ]
    modified_df = spark.createDataFrame(
        [*modified_rows, *rows[3:20], (99, *rows[3][1:]), (None,) * 5], SCHEMA
    )
    audit = {row.doc_id: row for row in manifest.audit(modified_df).collect()}
    assert {doc_id for doc_id, row in audit.items() if row.verified} == set(
        range(3, 19)
    )
    assert {doc_id for doc_id, row in audit.items() if row.folded_root is None} == {
        19,
        99,
        None,
    }


def test_query_matches_reference_manifest(spark, tiny_dir):
    rows = (
        queries.read_table(spark, tiny_dir, "documents")
        .select(*DOCUMENT_FIELDS)
        .collect()
    )
    actual = queries.document_proofs(spark, tiny_dir).collect()
    assert sorted(actual) == sorted(reference_summaries(rows))
