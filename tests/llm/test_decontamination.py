import math
import random
from collections import Counter

import numpy as np
import pytest

from comeback.llm import bm25, queries
from comeback.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    find_unsearchable_items,
)
from comeback.llm.text import mix64
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    reference_tokenize,
    get_executed_plan,
    generate_text,
    generate_unspaced_text,
    mutate_words,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25_scores(entries, query):
    doc_frequencies = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        weights = {
            term: math.log((len(entries) + 1) / (doc_frequencies[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield sum(weights.get(term, 0) for term in query) / sum(weights.values())


def collect_leaked_item_ids(df):
    leaks_by_doc = collect_by_doc_id(df, "leaks")
    return {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
        if leaks
    }


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.8])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = random.Random(3)

    def sample_terms(count):
        return [int(rng.paretovariate(0.5)) % 200 for _ in range(count)]

    entries = [sample_terms(rng.randint(2, 30)) for _ in range(400)]
    index = bm25.Bm25Index([mix64(np.array(entry, np.uint64)) for entry in entries])
    for _ in range(30):
        query = list(set(sample_terms(rng.randint(1, 60))))
        _, term_ids = index.find_terms(mix64(np.array(query, np.uint64)))
        expected = {
            n: s
            for n, s in enumerate(reference_bm25_scores(entries, query))
            if s >= threshold
        }
        assert dict(index.search(term_ids.tolist(), threshold)) == pytest.approx(
            expected
        )


def test_detects_items_at_any_offset_and_after_minor_edits(spark):
    question = generate_text(1, 40)
    essay = generate_text(2, 500)
    filler = generate_text(3, 300).split()
    texts = [" ".join([*filler[:n], question, *filler[n:]]) for n in range(140)]
    texts += [question.upper().replace(" ", ",\n"), mutate_words(question, 1, 3)]
    texts += [generate_text(4, 400_000) + " " + question]
    expected = dict.fromkeys(range(len(texts)), [1, 5]) | {len(texts): [2]}
    texts += [
        essay,
        " ".join(question.split()[:8]),
        " ".join(sorted(question.split())),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (1, question),
        (1, question),
        (5, question),
        (2, essay),
        (3, None),
        (4, "and tabs"),
    ]
    items = spark.createDataFrame(rows, "item_id long, question string")
    docs = documents(spark, texts).selectExpr("*", "'x' leaks", "'y' found")

    result_df = find_leaks(docs, items)
    assert collect_leaked_item_ids(
        result_df
    ) == expected and "Exchange" not in get_executed_plan(result_df)
    assert collect_by_doc_id(result_df, "leaks")[70][0] == (
        1,
        pytest.approx(1),
        1,
        None,
        70,
        110,
    )
    assert (
        collect_leaked_item_ids(find_leaks(docs, items, index_bytes=1500)) == expected
    )
    expected_clean = dict.fromkeys(set(range(len(texts))) - set(expected), "x")
    assert collect_by_doc_id(drop_contaminated(docs, items), "leaks") == expected_clean


def test_sharded_index_materializes_only_contaminated_rows(spark):
    questions = [generate_text(seed, 30) for seed in range(12)]
    items = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, question string"
    )
    contaminated = [
        (1, " ".join(questions)),
        *[(2, questions[3])] * 40,
        (None, questions[4]),
    ]
    clean = [
        (3, None),
        (4, ""),
        *((seed, generate_text(seed, 50)) for seed in range(100, 180)),
    ]
    docs = (
        spark.createDataFrame(contaminated + clean, DOCS_SCHEMA)
        .coalesce(3)
        .selectExpr("*", "'x' digest")
    )

    result_df = find_leaks(docs, items, index_bytes=900)
    rows = result_df.collect()
    assert result_df.columns == [*docs.columns, "leaks"] and {
        row.digest for row in rows
    } == {"x"}
    expected = {(1, *range(12)): 1, (2, 3): 40, (None, 4): 1} | {
        (row[0],): 1 for row in clean
    }
    assert (
        Counter((row.doc_id, *(leak.item_id for leak in row.leaks)) for row in rows)
        == expected
    )
    written_dfs = [spark.read.parquet(path) for path in result_df.inputFiles()]
    assert sum(df.count() for df in written_dfs if "text" in df.columns) == len(
        contaminated
    )
    assert find_leaks(docs.limit(0), items, index_bytes=1500).collect() == []


def test_requires_answer_near_question(spark):
    question = generate_text(1, 20)
    items = spark.createDataFrame([(None, question, "forty two")], ITEMS_SCHEMA)
    distant_answer_text = f"{question} {generate_text(2, 900)} forty two"
    docs = documents(
        spark, [f"{question}? Forty-two.", question, distant_answer_text, "forty two"]
    )
    assert collect_leaked_item_ids(find_leaks(docs, items)) == {0: [None]}
    assert set(
        collect_leaked_item_ids(
            find_leaks(docs, items, LeakSettings(min_answer_overlap=0))
        )
    ) == {0, 1, 2}


def test_detects_long_excerpt_from_any_part_of_item(spark):
    essay = generate_text(1, 600).split()
    items = spark.createDataFrame([(1, " ".join(essay), None)], ITEMS_SCHEMA)
    excerpts = [essay[start : start + 50] for start in range(0, 550, 7)] + [
        essay[100:130]
    ]
    texts = [
        f"{generate_text(n, n)} x {' '.join(excerpt)} x"
        for n, excerpt in enumerate(excerpts, start=2)
    ]
    assert set(
        collect_leaked_item_ids(find_leaks(documents(spark, texts), items))
    ) == set(range(len(texts) - 1))


def test_detects_short_question_combined_with_answer(spark):
    items = spark.createDataFrame(
        [(1, "Capital of Peru?", "It is Lima"), (2, "Why?", "No")], ITEMS_SCHEMA
    )
    texts = [
        f"{generate_text(1, 80)} capital of Peru: it is Lima.",
        "The capital of Peru is big",
        "Why no",
    ]
    assert collect_leaked_item_ids(find_leaks(documents(spark, texts), items)) == {
        0: [1]
    }


def test_detects_short_and_unspaced_items_and_reports_unsearchable_items(spark, caplog):
    questions = [
        "小明有三个苹果，吃了一个，还剩几个？",
        "日本で一番高い山は何ですか",
        "เมืองหลวงของประเทศไทยคืออะไร",
        "Define mitochondrial oxidative phosphorylation",
    ]
    fillers = [
        generate_unspaced_text(1, 300),
        generate_unspaced_text(2, 300, "ぁ", 80),
        generate_unspaced_text(3, 300, "ก", 45),
        " and ",
    ]
    rows = [
        (n, question, None) for n, question in enumerate([*questions, "Why not?", None])
    ]
    items = spark.createDataFrame(rows, ITEMS_SCHEMA)
    texts = [filler + question + filler for question, filler in zip(questions, fillers)]
    texts += [
        *fillers,
        "小明有三本书",
        "日本で一番",
        "oxidative phosphorylation: define it. Why not?",
    ]
    assert collect_leaked_item_ids(find_leaks(documents(spark, texts), items)) == {
        n: [n] for n in range(4)
    }
    assert (
        find_unsearchable_items(items).collect() == rows[4:]
        and "2 items" in caplog.text
    )


def test_handles_empty_items_and_empty_documents(spark):
    items = spark.createDataFrame([(1, generate_text(1, 20), None)], ITEMS_SCHEMA)
    assert (
        collect_leaked_item_ids(
            find_leaks(documents(spark, [generate_text(1, 20)]), items.limit(0))
        )
        == {}
    )
    assert find_leaks(documents(spark, []), items).collect() == []


def test_query_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = queries.read_benchmark(spark, sample_dir).collect()
    questions = [" ".join(reference_tokenize(item.question)) for item in items]
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    texts = {
        doc_id: " ".join(reference_tokenize(text)) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: any(q in text for q in questions) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_doc_id(queries.benchmark_leaks(spark, sample_dir), "contaminated")
        == expected
    )
