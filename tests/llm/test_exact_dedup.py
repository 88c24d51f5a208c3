from collections import Counter

from comeback.llm import exact_dedup, queries, queries_sql
from comeback.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import assert_matches_sql

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    (1, "Same"),
    (2, "sAME"),
    (2, "sAME"),
    (None, "same"),
    (3, None),
    (4, ""),
    (5, "É"),
    (6, "é"),
    (7, LONG_TEXT + "a"),
    (8, LONG_TEXT + "b"),
    (9, LONG_TEXT.upper() + "A"),
    (None, "nameless"),
]


def test_deduplicates_edge_case_rows(spark):
    docs = spark.createDataFrame(ROWS, DOCS_SCHEMA).selectExpr(
        "*", "'x' kept", "0 working", "1 count"
    )
    result_df = find_exact_duplicates(docs)
    assert Counter(
        result_df.select("doc_id", "keep_id", "group_size", "kept").collect()
    ) == Counter(
        [
            (1, 2, 4, False),
            (2, 2, 4, True),
            (2, 2, 4, False),
            (None, 2, 4, False),
            (3, 4, 2, False),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
            (7, 9, 2, False),
            (8, 8, 1, True),
            (9, 9, 2, True),
            (None, None, 1, True),
        ]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 4, 5, 6, 8, 9, None]
    )
    assert "Python" not in get_executed_plan(result_df) + get_executed_plan(deduped_df)


def test_only_rows_sharing_length_and_prefix_are_fully_hashed(spark):
    docs = documents(spark, ["abcd1", "ABCD2", "abcd12", "zbcd1"])
    candidate_flags = collect_by_doc_id(
        exact_dedup._with_candidate_flag(docs, "survives", prefix_chars=4), "survives"
    )
    assert candidate_flags == {0: True, 1: True, 2: False, 3: False}


def test_deduplicates_skewed_key_without_window_or_hash_shuffle(spark):
    docs = spark.range(0, 3000, 1, 3).selectExpr("if(id % 3 = 0, -1, id) doc_id")
    result_df = find_exact_duplicates(docs.selectExpr("*", "string(doc_id) text"))
    hot_key_counts = Counter(result_df.filter("doc_id = -1").collect())
    assert hot_key_counts == {(-1, -1, 1000, True): 1, (-1, -1, 1000, False): 999}
    assert "Window" not in get_executed_plan(
        result_df
    ) and "hashpartitioning" not in get_executed_plan(result_df)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.exact_copy_groups(spark, sample_dir)
    assert_matches_sql(groups, queries_sql.EXACT_COPY_GROUPS_SQL, sample_dir)
