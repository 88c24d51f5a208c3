from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from comeback.llm import jaccard_join, queries
from comeback.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from comeback.llm.lsh_forest import LshForest
from comeback.llm.text import Ragged, sizes_to_bounds
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    documents,
    reference_tokenize,
    generate_text,
    generate_unspaced_text,
    mutate_words,
)


def reference_jaccard_clusters(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = reference_tokenize(text)
        shingles[doc_id] = {
            " ".join(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    degrees = Counter()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees.update([a, b])
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts)


def test_tiling_does_not_drop_or_duplicate_pairs(spark):
    base = generate_text(1, 150)
    passage = generate_text(2, 80)
    words = generate_text(3, 400).split()
    texts = [mutate_words(base, seed, seed % 5) for seed in range(120)]
    texts += [f"{passage} {generate_text(100 + seed, seed % 25)}" for seed in range(60)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_text(1000 + seed, 50) for seed in range(40)]
    result_df = find_near_duplicates(
        documents(spark, texts), JoinSettings(block_texts=16)
    )
    assert sorted(result_df.collect()) == reference_jaccard_clusters(
        dict(enumerate(texts))
    )


@pytest.fixture
def tile_rows(monkeypatch):
    make_tiles, counts = jaccard_join._tiles, []

    def spy_on_tiles(members, settings):
        counts.append(make_tiles(members, settings).count())
        return make_tiles(members, settings)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    return counts


def test_pages_sharing_only_boilerplate_are_not_tiled(spark, tile_rows):
    pages = [
        f"{generate_text(1, 140)} {generate_text(seed, 45)}" for seed in range(2, 402)
    ]
    texts = pages + [f"{page} updated today" for page in pages[::20]]
    result_df = find_near_duplicates(
        documents(spark, texts), JoinSettings(block_texts=8, crowded_blocks=1)
    )
    assert sorted(result_df.collect()) == reference_jaccard_clusters(
        dict(enumerate(texts))
    )
    # Without splitting, each of the 32 trees would produce a node of about 80 pages,
    # with every page replicated across 10 of that node's tiles.
    assert tile_rows[0] < 3 * len(texts)


def test_counts_large_near_duplicate_cluster_without_tiling(spark, tile_rows):
    docs = documents(
        spark, [f"{generate_text(1, 200)} visitor {n % 300}" for n in range(900)]
    )
    result_df = find_near_duplicates(docs, JoinSettings(block_texts=16))
    assert sorted(result_df.collect()) == [(n, 0, 899) for n in range(900)]
    assert tile_rows == [0]


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows_and_results = [
        ((1, "a b c d e f g h i"), (1, 1)),
        ((2, "A, b c d e f g h!"), (1, 1)),
        ((3, None), (3, 1)),
        ((4, ""), (3, 1)),
        ((5, "?!"), (5, 0)),
        ((6, "two words"), (6, 2)),
        ((6, "two words"), (6, 2)),
        ((None, "Two words."), (6, 2)),
        ((6, "same id but other words"), (6, 0)),
        ((None, "nameless"), (None, 0)),
        ((10, generate_unspaced_text(1, 419)), (10, 1)),
        (
            (
                11,
                generate_unspaced_text(1, 200)
                + "龙"
                + generate_unspaced_text(1, 419)[201:],
            ),
            (10, 1),
        ),
        ((7, long_text), (7, 1)),
        ((8, "new start " + long_text), (7, 1)),
        ((9, long_text[:600_000] + generate_text(2, 100_000)), (9, 0)),
    ]
    docs = spark.createDataFrame([row for row, _ in rows_and_results], DOCS_SCHEMA)
    docs = docs.selectExpr("*", "'x' key", "'y' class_id", "0 is_linked")
    expected = Counter((row[0], *result) for row, result in rows_and_results)
    assert Counter(find_near_duplicates(docs).collect()) == expected
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_deduped = [
        rows_and_results[n][0] + ("x", "y", 0) for n in (0, 2, 4, 5, 8, 9, 10, 12, 14)
    ]
    assert Counter(deduped_df.collect()) == Counter(expected_deduped)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_meet_target_recall_at_similarity_threshold():
    values = np.random.default_rng(1).integers(2**64, size=(5000, 50), dtype=np.uint64)
    bounds = sizes_to_bounds(np.full(len(values), 45))
    left, right = (
        LshForest().signatures(Ragged(side.ravel(), bounds))
        for side in (values[:, 5:], values[:, :45])
    )
    prefix_matches = (left[..., 0] == right[..., 0]) & (
        left[..., 1] >> 32 == right[..., 1] >> 32
    )
    assert prefix_matches.mean() == pytest.approx(0.8**6, abs=0.01)
    assert prefix_matches.any(axis=1).mean() > 0.999


def test_prefixes_shorten_to_target_recall_and_further_for_sparse_nodes():
    sparse = [(1, 1 << 48), (1, 2 << 48)]
    dense = [(2, 1 << 16), (2, 2 << 16), *((2, label << 32) for label in range(1, 10))]
    heads, tails = zip((0, 0), *sparse, *dense, (3, 0))
    leaves = {
        "tree": [0] * len(heads),
        "head": heads,
        "tail": tails,
        "text_id": range(len(heads)),
    }
    nodes = (
        LshForest()
        .ascend(pa.record_batch(leaves))
        .to_pandas()
        .groupby("node")
        .text_id.agg(list)
    )
    assert sorted(members for members in nodes if len(members) > 1) == [[1, 2], [3, 4]]
    with pytest.raises(ValueError, match="recall"):
        LshForest(threshold=0.3)


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    result_df = queries.near_copy_classes(spark, sample_dir)
    assert sorted(result_df.collect()) == reference_jaccard_clusters(texts)
