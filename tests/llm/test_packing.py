import json
import math
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from comeback.llm import packing, queries
from comeback.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    bin_count_lower_bound,
)
from comeback.llm.byte_level import ByteLevelEncoder
from comeback.llm.text import as_block
from comeback.llm.workers import read_tokenizer
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(packing.DEFAULT_TOKENIZER).decode()


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder(definition):
    return ByteLevelEncoder(definition)


def brute_force_min_bins(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted([*bins[:k], load + length, *bins[k + 1 :]]))
            for bins in states
            for k, load in enumerate([*bins, 0])
            if load + length <= capacity
        }
    return min(map(len, states))


def assert_contiguous_packing(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_solver_is_optimal_even_when_best_fit_is_not():
    rng, improved_count = random.Random(1), 0
    for _ in range(300):
        lengths = [
            rng.randint(*rng.choice([(5, 14), (6, 12), (1, 30)])) for _ in range(10)
        ]
        bins, lower_bound, is_optimal = solve_bin_packing(lengths, 30, math.inf)
        assert is_optimal and lower_bound <= len(bins)
        assert Counter(length for items in bins for length in items) == Counter(lengths)
        assert max(map(sum, bins)) <= 30
        assert (
            bin_count_lower_bound(lengths, 30)
            <= len(bins)
            == brute_force_min_bins(lengths, 30)
        )
        improved_count += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert improved_count > 5


@pytest.mark.parametrize("steps", [0, 500, 40_000])
def test_solver_packs_all_items_with_limited_step_budget(steps):
    rng = random.Random(2)
    lengths = [rng.randint(400, 900) for _ in range(1000)]
    bins = solve_bin_packing(lengths, 2048, steps).bins
    assert Counter(length for items in bins for length in items) == Counter(lengths)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048)) - 10 * (steps > 500)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n 'stlé.,1à"), min_size=1, max_size=4))
def test_token_ids_match_tokenizers_library(encoder, encode, texts):
    ids = encoder.encode(as_block(texts))
    assert [[*ids.row(n), 0] for n in range(len(texts))] == list(map(encode, texts))


def test_encoder_respects_merge_order_when_it_differs_from_id_order(definition):
    modified_definition = json.loads(definition)
    modified_definition["model"]["merges"].reverse()
    modified_definition = json.dumps(modified_definition)
    text = generate_text(1, 100)
    ids = ByteLevelEncoder(modified_definition).encode(as_block([text])).values
    assert ids.tolist() == Tokenizer.from_str(modified_definition).encode(text).ids


def test_documents_round_trip_through_packed_sequences(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " the" * 63,
        " the" * 64,
        generate_text(1, 30_000),
    ]
    pieces = packing.split_into_pieces(
        documents(spark, texts).selectExpr("*", "1 ids"), capacity=64
    )
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'x' offset"), 64, pieces_per_group=600
    )
    assert_contiguous_packing(packed.collect(), 64)
    sequences = dict(
        packing.assemble_sequences(packed).select("sequence_id", "ids").collect()
    )
    restored = defaultdict(list)
    for piece in sorted(packed.collect()):
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        ids = array("I", sequences[piece.sequence_id])
        restored[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert restored == dict(enumerate(map(encode, texts)))


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "c"), (1, "c")], DOCS_SCHEMA)
    pieces = queries.build_packing_plan(docs).collect()
    assert len(pieces) == 3 and assert_contiguous_packing(pieces, 7) == 1
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_null_doc_ids_do_not_skew_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_TASKS", 4)
    ids = spark.range(0, 6000, 1, 3).selectExpr("if(id % 3 = 0, NULL, id) doc_id")
    pieces = ids.selectExpr(
        "*", "0 piece", "nvl(doc_id % 60, 6) + 1 length", "'mine' place"
    )
    packed = packing.pack_pieces(pieces, 64, pieces_per_group=200).collect()
    assert Counter(piece[:4] for piece in packed) == Counter(pieces.collect())
    assert_contiguous_packing(packed, 64)
    assert max(Counter(piece.sequence_id % 30 for piece in packed).values()) < 300


def test_plan_beats_best_fit_and_flags_incomplete_search(spark):
    lengths = [1020] * 2 + [816] * 2 + [612] * 4
    plan = queries.build_packing_plan(
        documents(spark, [" a" * (length - 1) for length in lengths])
    )

    def summarize_packing(packed):
        rows = packed.orderBy("doc_id").collect()
        placements = [(row.sequence_id, row.offset) for row in rows]
        assert [row.length for row in rows] == lengths and placements[4:] == sorted(
            placements[4:]
        )
        return len(dict(placements)), *{
            (row.group_bound, row.group_optimal) for row in rows
        }

    assert len(best_fit_decreasing(lengths, 2048)) == 4
    assert summarize_packing(plan) == (3, (3, True))
    assert summarize_packing(packing.pack_pieces(plan, steps_per_piece=None)) == (
        3,
        (3, True),
    )
    assert summarize_packing(packing.pack_pieces(plan, steps_per_piece=0)) == (
        4,
        (3, False),
    )


def test_rejects_tokenizer_with_normalizer(definition):
    modified_definition = json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelEncoder(json.dumps(modified_definition))


def test_query_packs_within_one_sequence_of_lower_bound(spark, sample_dir, encode):
    texts = collect_by_doc_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    ids = {doc_id: array("I", encode(text)) for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    lengths = [piece.length for piece in pieces]
    assert sum(lengths) == sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    assert (
        assert_contiguous_packing(pieces, 2048)
        <= bin_count_lower_bound(lengths, 2048) + 1
    )
