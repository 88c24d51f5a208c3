"""Test queries against Python reference implementations, on synthetic hosts and texts."""

import hashlib
import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from comeback.llm import queries, shrinkage
from comeback.llm.quality import apply_site_prior
from comeback.llm.sharding import BITS_PER_DIMENSION, hilbert_index
from comeback.llm.url_filter import BLOCK
from tests.llm.support import collect_by_doc_id


def reference_prior_strength(groups):
    """Estimate one level's prior strength from its group outcomes by the method of moments."""
    overdispersion = scale = 0
    for parent in {key[:-1] for key in groups}:
        siblings = [outcomes for key, outcomes in groups.items() if key[:-1] == parent]
        trials = sum(map(len, siblings))
        rate, dof = sum(map(sum, siblings)) / trials, len(siblings) - 1
        sum_squares = sum(
            len(outcomes) * (np.mean(outcomes) - rate) ** 2 for outcomes in siblings
        )
        if 0 < rate < 1:
            overdispersion += sum_squares / (rate * (1 - rate)) - dof
            scale += (
                trials - sum(len(outcomes) ** 2 for outcomes in siblings) / trials - dof
            )
    return np.clip(
        scale / max(overdispersion, 1e-9) - 1,
        shrinkage.MIN_STRENGTH,
        shrinkage.MAX_STRENGTH,
    )


def reference_posterior_mean(observations, key, held_out=()):
    """Compute a group's posterior mean top-down, excluding ``held_out`` from each level's update."""
    mean = (sum(outcome for _, outcome in observations) + 0.5) / (len(observations) + 1)
    for depth in range(1, len(key) + 1):
        groups = defaultdict(list)
        for observed_key, outcome in observations:
            groups[observed_key[:depth]].append(outcome)
        strength = reference_prior_strength(groups)
        outcomes = groups[key[:depth]]
        mean = (strength * mean + sum(outcomes) - sum(held_out)) / (
            strength + len(outcomes) - len(held_out)
        )
    return mean


def write(spark, data_dir, table_name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def test_host_reputation_matches_reference_and_blocks_without_rule(spark, tmp_path):
    hosts = [
        (suffix, name, sub)
        for suffix in ("net", "io")
        for name in "xyz"
        for sub in "ab"
    ]
    rng, toxic_host = random.Random(1), hosts[-1]
    keys = [host for i, host in enumerate(hosts) for _ in range(3 + 4 * i)]
    observations = [
        (key, int(rng.random() < (0.95 if key == toxic_host else 0.1))) for key in keys
    ]
    pages = [
        (n, f"https://{'.'.join(key[::-1])}/{n}.html") for n, key in enumerate(keys)
    ]
    labels = [(n, 1, is_toxic) for n, (_, is_toxic) in enumerate(observations)]
    labels += [(None, 0, 1), (len(observations) - 1, 1, 0)]
    write(spark, tmp_path, "pages", pages, "page_id long, url string")
    write(spark, tmp_path, "labels", labels, "doc_id long, quality int, toxic int")

    rows = {
        row.host: row for row in queries.url_verdicts(spark, str(tmp_path)).collect()
    }
    for host in hosts:
        assert rows[".".join(host[::-1])].bad_rate == pytest.approx(
            reference_posterior_mean(observations, host)
        )
    assert [(host, row.rule) for host, row in rows.items() if row.verdict == BLOCK] == [
        ("b.z.io", None)
    ]


def test_site_scores_match_leave_one_out_reference(spark):
    rng = random.Random(1)
    site_alphas = {
        (host, path): rng.uniform(0.3, 4) for host in "abcd" for path in "xyz"
    }
    observations = [
        (site, rng.betavariate(site_alphas[site], 0.4))
        for site in rng.choices([*site_alphas], k=150)
    ]
    columns = ["host", "path", "text_score"]
    scored_df = spark.createDataFrame(
        [(*site, score) for site, score in observations], columns
    )
    rows = apply_site_prior(scored_df).collect()
    for row in rows:
        assert row.site_score == pytest.approx(
            reference_posterior_mean(observations, row[:2], [row.text_score])
        )
    max_score_df = scored_df.limit(1).selectExpr("host", "path", "1D AS text_score")
    assert apply_site_prior(max_score_df, min_score=1).first().keep


def test_shards_match_reference_hilbert_partitioning(spark, tiny_dir):
    docs = queries.read_table(spark, tiny_dir, "documents").collect()

    def quantize_by_rank(values):
        sorted_values = sorted(values)
        midranks = [
            (bisect_left(sorted_values, v) + bisect_right(sorted_values, v)) / 2
            for v in values
        ]
        return (np.array(midranks) / len(values) * 2**BITS_PER_DIMENSION).astype(int)

    dimensions = zip(*((row.lang, row.source, len(row.text.encode())) for row in docs))
    hilbert_indices = hilbert_index(
        list(map(quantize_by_rank, dimensions)), BITS_PER_DIMENSION
    )
    sorted_docs = sorted(zip(hilbert_indices, (row.doc_id for row in docs)))
    expected = {
        doc_id: (2 * rank + 1) * queries.SHARDS // (2 * len(docs))
        for rank, (_, doc_id) in enumerate(sorted_docs)
    }
    assert (
        collect_by_doc_id(queries.document_shards(spark, tiny_dir), "shard") == expected
    )


def test_exact_duplicate_groups_match_reference(spark, sample_dir):
    groups = defaultdict(list)
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        groups[re.sub("[A-Z]", lambda match: match[0].lower(), row.text)].append(
            row.doc_id
        )
    assert sorted(queries.exact_copy_groups(spark, sample_dir).collect()) == sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_queries_handle_all_null_row(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string"
    write(spark, tmp_path, "documents", [(None,) * 4], schema)
    assert queries.token_counts(spark, str(tmp_path)).first() == (None, 0, 0, False)
    assert queries.document_languages(spark, str(tmp_path)).first() == (
        None,
        False,
        "und",
        0,
    )
    assert queries.document_shards(spark, str(tmp_path)).first()[:3] == (
        None,
        16,
        zlib.crc32(b""),
    )
