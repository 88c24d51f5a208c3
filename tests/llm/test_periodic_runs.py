"""Test periodic run detection against a brute-force word comparison, on synthetic texts."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.llm import queries
from comeback.llm.periodic_runs import find_runs, measure_runs, find_sequence_runs
from comeback.llm.suffix_array import build_suffix_array
from comeback.llm.text import as_block
from comeback.llm.wavelet_tree import NONE, WaveletTree
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
)

# Nest repetitions, each possibly truncated, to generate overlapping and nested runs.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=7),
    lambda inner: st.lists(st.tuples(inner, st.floats(1, 6)), max_size=3).map(
        lambda parts: [
            x for unit, n in parts for x in (unit * 6)[: int(n * len(unit))]
        ][:600]
    ),
)


def reference_periodic_runs(words, min_repeats=4, min_words=6):
    """Return (start, length, period) for each run, found by brute force.

    Periods are tried in ascending order, so the first one recorded for a span is its smallest.
    """
    ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(ids) // min_repeats + 1):
        matches = np.concatenate([[0], ids[period:] == ids[:-period], [0]])
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_result(words):
    runs = reference_periodic_runs([word + "." for word in words])
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_summary(words):
    runs, collapsed = reference_result(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    )
    return (len(runs), *longest_stats, *digests)


@given(NESTED_REPEATS_STRATEGY)
@settings(deadline=None)
def test_suffix_array_is_sorted_and_block_ranges_match_occurrences(symbols):
    suffixes, blocks = build_suffix_array(np.array(symbols, np.int64))
    assert list(suffixes) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    for start, length, low, high in zip(*blocks):
        block = symbols[start : start + length]
        expected = [i for i in range(len(symbols)) if symbols[i : i + length] == block]
        assert start % length == 0 and sorted(suffixes[low:high]) == expected != [start]


@given(st.lists(st.integers(0, 127), max_size=130), st.integers(-2, 300))
@settings(deadline=None)
def test_range_successor_and_predecessor(values, limit):
    tree = WaveletTree(np.array(values, np.int64))
    ranges = [
        (a, b) for a in range(0, len(values) + 1, 7) for b in range(a, len(values) + 1)
    ]
    query = (*np.array(ranges).T, np.full(len(ranges), limit))
    successors = [
        min((v for v in values[a:b] if v > limit), default=NONE) for a, b in ranges
    ]
    predecessors = [
        max((v for v in values[a:b] if v < limit), default=NONE) for a, b in ranges
    ]
    assert (list(tree.successor(*query)), list(tree.predecessor(*query))) == (
        successors,
        predecessors,
    )


@given(NESTED_REPEATS_STRATEGY, st.integers(4, 6), st.integers(1, 9))
@settings(deadline=None, max_examples=400)
def test_sequence_runs_match_brute_force_search(symbols, min_repeats, min_words):
    actual = find_sequence_runs(np.array(symbols, np.int64), min_repeats, min_words)
    assert list(map(tuple, actual.T.tolist())) == reference_periodic_runs(
        symbols, min_repeats, min_words
    )


@pytest.mark.parametrize("period", [2, 3, 4, 5, 8, 9, 16, 17, 33])
def test_min_repeats_boundary_at_every_alignment(period):
    for start in range(2 * period + 1):
        symbols = np.array([*range(100, 100 + start), *list(range(period)) * 4])
        assert find_sequence_runs(symbols, 4, 6).T.tolist() == [
            [start, 4 * period, period]
        ]
        assert not find_sequence_runs(symbols[:-1], 4, 6).size


@given(st.lists(st.text("ab \n\x0b\xa0", max_size=60), min_size=1))
@settings(deadline=None)
def test_runs_do_not_cross_document_boundaries(texts):
    texts = [*texts, "a a a a", "a a a a", "", "a " * 6]
    runs, collapsed = (
        column.to_pylist() for column in measure_runs(4, 6, as_block(["x", *texts])[1:])
    )
    actual = [
        ([tuple(run.values()) for run in doc_runs], text)
        for doc_runs, text in zip(runs, collapsed)
    ]
    assert actual == [reference_result(split_on_whitespace(text)) for text in texts]


def test_handles_edge_case_rows_column_name_collisions_and_long_text(spark):
    unit = generate_text(1, 60_000)
    nested = ("la " * 7 + "stop ") * 4
    texts = [
        *EDGE_CASE_TEXTS,
        nested,
        nested,
        "No no no no no no",
        "a b " * 4 + "c d " * 4,
    ]
    rows = [(None, text, text, 0) for text in texts] + [
        (1, f"first {f'{unit} ' * 5}last", None, 0)
    ]
    docs = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, working string, runs int")
    result_df = find_runs(docs)
    *short_rows, long_row = result_df.drop("text").collect()

    assert result_df.columns == [
        *docs.columns,
        "collapsed",
    ] and "Exchange" not in get_executed_plan(result_df)
    assert [row.working for row in short_rows] == texts
    for row in short_rows:
        assert (row.runs, row.collapsed) == reference_result(
            split_on_whitespace(row.working)
        )
    assert (long_row.runs, long_row.collapsed) == (
        [(1, 300_000, 60_000)],
        f"first {unit} last",
    )
    summaries = queries.summarise_runs(result_df).collect()[:-1]
    assert [row[1:] for row in summaries] == [
        reference_summary(split_on_whitespace(text)) for text in texts
    ]
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="fewer than 4"):
        find_runs(docs, min_repeats=3)


def test_query_matches_brute_force_search(spark, tiny_dir):
    docs = queries.read_table(spark, tiny_dir, "documents").collect()
    expected = {
        row.doc_id: reference_summary(split_on_whitespace(row.text)) for row in docs
    }
    assert {
        row[0]: row[1:] for row in queries.document_runs(spark, tiny_dir).collect()
    } == expected
