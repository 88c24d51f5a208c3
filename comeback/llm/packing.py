"""Pack tokenised documents into as few training sequences as possible.

``split_into_pieces`` tokenises and splits documents, ``pack_pieces`` assigns each piece a sequence
and offset, and ``assemble_sequences`` builds the training rows. Token ids are stored as binary
values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comeback.llm.bin_completion import Bin, solve_bin_packing
from comeback.llm.byte_level import ByteLevelEncoder
from comeback.llm.frames import stored, with_bloom_filter_flag
from comeback.llm.text import as_binaries, sizes_to_bounds, ragged_arange
from comeback.llm.workers import (
    read_tokenizer,
    ship_package,
    unused_column_name,
    with_text_columns,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048

# Each group wastes about half a sequence, so larger groups save fewer than 1 in 10,000 sequences.
PIECES_PER_GROUP = 16_384
STEPS_PER_PIECE = 40

# Above this many groups, each task packs several groups sequentially.
MAX_TASKS = 32_768

_PLACEMENT_SCHEMA = "sequence_id long, offset long, group_id long, group_bound long, group_optimal boolean"
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``; other columns are dropped.
    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, and only their first piece may be partial. Rows
    with a null or duplicate ``doc_id`` are treated as separate documents.
    """
    encoder = ByteLevelEncoder(read_tokenizer(tokenizer_path).decode())
    split_batch = partial(_tokenize_and_split, encoder, capacity, end_id)
    tokenized_df = with_text_columns(
        docs.select("doc_id", "text"), split_batch, _PIECES_SCHEMA
    )
    return tokenized_df.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
    steps_per_piece: int | None = STEPS_PER_PIECE,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, so groups have the same
    length distribution regardless of sources and duplicates. Each group is packed by bin
    completion. ``steps_per_piece`` limits only the search: every piece is placed, and the result is
    at least as good as best fit. Pieces of equal length are placed in ``doc_id``, ``piece`` order.
    If null or duplicate ids skew a group beyond twice its target size, its pieces are redistributed
    by row id.

    Each row also gets solver diagnostics: ``group_id``, ``group_bound`` (a lower bound on the
    group's sequence count) and ``group_optimal`` (false if the step budget ran out before the
    packing was proved optimal). With ``steps_per_piece=None`` every search runs to completion,
    which can take exponential time.
    """
    ship_package(pieces.sparkSession)
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    pieces, group_col = pieces.drop(*placement_schema.names), unused_column_name(pieces)
    grouped_df, num_groups = _assign_hash_groups(pieces, group_col, pieces_per_group)
    step_budget = math.inf if steps_per_piece is None else steps_per_piece

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_pylist()
        group_id = table[group_col][0].as_py()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        bins, *solver_stats = solve_bin_packing(
            lengths, capacity, step_budget * len(table)
        )
        bin_ids, offsets = _place(lengths, bins)
        table = table.drop_columns(group_col)
        diagnostics = (
            np.full(len(table), value) for value in (group_id, *solver_stats)
        )
        columns = [
            *table.columns,
            bin_ids * num_groups + group_id,
            offsets,
            *diagnostics,
        ]
        return pa.table(columns, [*table.column_names, *placement_schema.names])

    schema = StructType([*pieces.schema, *placement_schema])
    # The search is expensive even for small inputs, so Spark must not coalesce these partitions.
    partitioned_df = grouped_df.repartitionById(
        min(num_groups, MAX_TASKS), F.col(group_col)
    )
    return partitioned_df.groupBy(group_col).applyInArrow(pack_group, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``.

    Pieces are sorted by offset, which is unique within a sequence. Null ``doc_id`` values are kept.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    empty_ids = F.lit(b"")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", empty_ids, lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _assign_hash_groups(
    pieces: DataFrame, group_col: str, pieces_per_group: int
) -> tuple[DataFrame, int]:
    """Return the pieces with a hash-based group id in ``group_col``, and the number of groups."""
    row_id_col = unused_column_name(pieces, "place")
    is_skewed_col = unused_column_name(pieces, "is_crowded")
    pieces = stored(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    num_groups = max(1, -(-pieces.count() // pieces_per_group))
    key_group = F.pmod(F.hash("doc_id", "piece", "length"), F.lit(num_groups))
    group_sizes = pieces.groupBy(key_group.alias("group")).count()
    skewed_groups = group_sizes.filter(F.col("count") > 2 * pieces_per_group).select(
        "group"
    )
    group_id = F.when(
        F.col(is_skewed_col), F.pmod(F.hash(row_id_col), F.lit(num_groups))
    ).otherwise(key_group)
    grouped_df = with_bloom_filter_flag(
        pieces, is_skewed_col, key_group, skewed_groups
    ).withColumn(group_col, group_id)
    return grouped_df.drop(row_id_col, is_skewed_col), num_groups


def _place(lengths: list[int], bins: list[Bin]) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin."""
    items_by_length = defaultdict(list)
    for item in reversed(range(len(lengths))):
        items_by_length[lengths[item]].append(item)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_id, bin_lengths in enumerate(bins):
        offset = 0
        for length in bin_lengths:
            item = items_by_length[length].pop()
            bin_ids[item], offsets[item] = bin_id, offset
            offset += length
    return bin_ids, offsets


def _tokenize_and_split(
    encoder: ByteLevelEncoder, capacity: int, end_id: int, block: pa.Array
) -> list[pa.Array]:
    ids, bounds = encoder.encode(block)
    ids = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(bounds) + 1
    piece_counts = -(-token_counts // capacity)
    piece_indices = ragged_arange(piece_counts)
    ends = (
        np.repeat((token_counts - 1) % capacity + 1, piece_counts)
        + piece_indices * capacity
    )
    lengths = np.minimum(ends, capacity)
    pieces = pa.StructArray.from_arrays(
        [
            piece_indices,
            ends - lengths,
            lengths,
            as_binaries(ids, sizes_to_bounds(lengths)),
        ],
        ["piece", "start", "length", "ids"],
    )
    return [pa.ListArray.from_arrays(sizes_to_bounds(piece_counts), pieces)]
