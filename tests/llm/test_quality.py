import random

import pytest

from comeback.llm import queries
from comeback.llm.quality import (
    classify_texts,
    train_ngram_weights,
    compute_text_statistics,
    train_classifier,
    apply_site_prior,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

SCORED_DOCS_SCHEMA = "doc_id string, host string, path string, text_score double"


def test_held_out_accuracy(spark, sample_dir):
    docs = compute_text_statistics(queries.read_table(spark, sample_dir, "documents"))
    labels = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality good"
    )
    docs = docs.join(labels, "doc_id").selectExpr("*", "source host", "lang path")
    classifier = train_classifier(docs.filter("doc_id % 3 != 0"))
    rows = apply_site_prior(
        classify_texts(docs.filter("doc_id % 3 = 0"), classifier)
    ).collect()
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        correct = [row.keep == label for row in rows if row.good == label]
        assert sum(correct) / len(correct) >= min_recall


def test_site_prior_decides_borderline_texts_and_shrinks_sparse_site_scores(spark):
    site_scores = {
        ("fine", "/a/"): 0.97,
        ("fine", "/b/"): 0.97,
        ("fine", "/tags/"): 0.03,
    }
    site_scores |= {("poor", "/a/"): 0.03, ("poor", "/b/"): 0.03, (None, None): 0.97}
    rows = [
        ("", *site, score) for site, score in site_scores.items() for _ in range(60)
    ]
    rows += [
        ("good path", "fine", "/a/", 0.4),
        ("bad path", "fine", "/tags/", 0.6),
        ("new path", "poor", "/new/", 0.5),
        ("clear", "poor", "/a/", 0.9999),
        ("alone", "lone", "/", 0.7),
        ("unscored", "", "", None),
    ]
    scored_df = spark.createDataFrame(rows, SCORED_DOCS_SCHEMA).selectExpr(
        "*", "'x' keep", "'y' hit"
    )
    actual = {row.doc_id: row for row in apply_site_prior(scored_df).collect()}
    assert {doc_id for doc_id in actual if doc_id and actual[doc_id].keep} == {
        "good path",
        "clear",
        "alone",
    }
    assert actual["alone"].score == pytest.approx(0.7) and actual["alone"].hit == "y"
    assert (
        actual["clear"].site_score
        < actual["new path"].site_score
        < actual["alone"].site_score
    )
    assert apply_site_prior(scored_df.limit(0)).collect() == []


def test_handles_edge_case_texts_with_single_class_or_empty_training_set(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        generate_text(2, 50),
        generate_text(2, 50),
    ]
    docs = compute_text_statistics(
        documents(spark, texts).selectExpr("*", "true good", "0 statistics")
    )
    untrained_scores = collect_by_doc_id(
        classify_texts(docs, train_classifier(docs.limit(0))), "text_score"
    )
    assert untrained_scores == {
        n: 0 if n in (0, 1, 2, 4) else 0.5 for n in range(len(texts))
    }
    scores = collect_by_doc_id(
        classify_texts(docs, train_classifier(docs)), "text_score"
    )
    assert all((scores[n] > 0.5) == (untrained_scores[n] > 0) for n in scores)
    assert scores[len(texts) - 1] == scores[len(texts) - 2]


def test_held_out_texts_score_higher_than_shuffled_versions(spark):
    rng = random.Random(1)
    slot_vocabs = [generate_text(seed, 12).split() for seed in range(5)]
    texts = []
    for _ in range(150):
        ordered_words = [rng.choice(vocab) for vocab in slot_vocabs * 12]
        texts += [
            " ".join(rng.sample(ordered_words, len(ordered_words))),
            " ".join(ordered_words),
        ]
    docs = documents(spark, texts).selectExpr("*", "doc_id % 2 AS good")
    features_df = compute_text_statistics(
        docs, train_ngram_weights(docs, docs.filter("doc_id < 100"))
    )
    classifier = train_classifier(features_df.filter("doc_id BETWEEN 100 AND 199"))
    scores = collect_by_doc_id(classify_texts(features_df, classifier), "text_score")
    assert all(scores[n] < 0.5 < scores[n + 1] for n in range(200, 300, 2))
    assert not train_ngram_weights(docs, docs.limit(0)).any()


def test_query_scores_every_row_and_predicts_held_out_labels(
    spark, sample_dir, tmp_path
):
    docs, labels, pages = (
        queries.read_table(spark, sample_dir, name)
        for name in ("documents", "labels", "pages")
    )
    null_id_docs = docs.filter("doc_id % 2 = 0").selectExpr(
        "bigint(NULL) doc_id", "* EXCEPT (doc_id)"
    )
    docs.union(null_id_docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels.filter("doc_id % 3 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.quality_scores(spark, str(tmp_path)).collect()

    assert len(rows) == docs.count() + null_id_docs.count()
    predictions = {row.doc_id: row.keep for row in rows}
    held_out = collect_by_doc_id(labels.filter("doc_id % 3 = 0"), "quality")
    assert sum(
        predictions[doc_id] == label for doc_id, label in held_out.items()
    ) > 0.97 * len(held_out)
