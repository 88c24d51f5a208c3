"""Range sharding along a Hilbert curve over multiple metadata columns.

Rows with similar values in all of these columns are clustered in the same shard, so each file
covers a narrow range of every column. Readers can then use min/max statistics to prune files on any
of the columns, whereas a plain sort only supports pruning on the first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comeback.llm.frames import Store, scratch, stored
from comeback.llm.workers import ship_package
from comeback.sources.tables import create_small_dataframe

BITS_PER_DIMENSION = 10

_OUTPUT_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight_col: str | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's consecutive index within its shard).

    Each column in ``dimensions`` is quantised by rank into ``2 ** bits`` cells, nulls first. Rows
    are sorted by their cell's Hilbert index, then by ``doc_id``, and split into contiguous ranges
    whose row counts differ by at most one. If ``weight_col`` names an integer column (nulls count
    as 0), shards are instead balanced by total weight, to within the largest row weight.

    A boundary may fall inside a cell, so even a value or id shared by a third of the rows does not
    skew shards or tasks. Duplicate rows get adjacent slots. If there are fewer rows than shards,
    some shards are empty.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "sharding needs a shard, and from 1 to 63 bits over all dimensions"
        )
    spark = docs.sparkSession
    ship_package(spark)
    scales = _rank_scales(docs, dimensions, bits)

    @F.arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        cells = [
            _quantise(column, *scale)
            for column, scale in zip(columns, scales, strict=True)
        ]
        return pa.array(hilbert_index(cells, bits))

    df = docs.select(
        F.struct(
            *(docs[f"`{name}`"] for name in docs.drop(*_OUTPUT_COLUMNS).columns)
        ).alias("row"),
        curve_index(*dimensions).alias("curve_index"),
        F.greatest(F.col(weight_col) if weight_col else F.lit(1), F.lit(0))
        .cast("long")
        .alias("weight"),
        F.spark_partition_id().alias("origin"),
    )
    # Break final ties by source partition id so that range partitioning can split duplicate ids.
    df, total_weight = _with_running_totals(
        df, ["curve_index", "row.doc_id", "origin"], stored
    )
    midpoint_expr = "(2 * CAST(weight_before AS decimal(20)) + weight)"
    shard = F.expr(
        f"int(least({midpoint_expr} * {n_shards} DIV {2 * max(total_weight, 1)}, {n_shards - 1}))"
    )
    df = df.withColumn("shard", shard)
    shard_starts = df.groupBy("shard").agg(F.min("rows_before").alias("first"))
    slot = (F.col("rows_before") - F.col("first")).alias("slot")
    return df.join(F.broadcast(shard_starts), "shard").select(
        "row.*", "curve_index", "shard", slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard, sorted by slot, under the new directory ``path``.

    A shard that is too large for one task is split across several. Each of its files still covers a
    contiguous range of the curve, and the file names sort in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index from one coordinate array per axis (Skilling, 2004)."""
    axes = [axis.astype(np.int64) for axis in cells]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index, parity = np.zeros((2, len(axes[0])), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> bit & 1
            index = index << 1 | parity
    return index


def _rank_scales(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the lower bounds and ids of each dimension's non-empty cells, using exact ranks."""
    names = [f"value{axis}" for axis in range(len(dimensions))]
    stacked = docs.select(*dimensions).toDF(*names)
    stacked = stacked.withColumn("axis", F.explode(F.lit(list(range(len(names))))))
    values = {
        name: F.when(F.col("axis") == axis, F.col(name))
        for axis, name in enumerate(names)
    }
    counts = (
        stacked.withColumns(values)
        .groupBy("axis", *names)
        .agg(F.count("*").alias("weight"))
    )
    with scratch(docs.sparkSession) as store:
        ranked, total = _with_running_totals(store(counts), ["axis", *names], store)
        rank = F.expr("weight_before + weight / 2") / max(
            total // len(names), 1
        ) - F.col("axis")
        cells = ranked.groupBy("axis", F.floor(rank * 2**bits).alias("cell"))
        table = (
            cells.agg(*(F.min(name).alias(name) for name in names))
            .toArrow()
            .sort_by("cell")
        )
    scales = [table.select([name, "cell"]).drop_null() for name in names]
    return [(scale[0].to_numpy(), scale["cell"].to_numpy()) for scale in scales]


def _quantise(
    values: pa.Array, lower_bounds: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    encoded = values.dictionary_encode()
    distinct_values = encoded.dictionary.to_numpy(zero_copy_only=False)
    cell_lookup = np.append(0, cells)[
        np.searchsorted(lower_bounds, distinct_values, "right")
    ]
    return (
        pa.array(cell_lookup, pa.int64()).take(encoded.indices).fill_null(0).to_numpy()
    )


def _with_running_totals(
    df: DataFrame, sort_cols: Sequence[str], store: Store
) -> tuple[DataFrame, int]:
    """Add ``rows_before`` and ``weight_before`` in sort order, and return the total ``weight`` too.

    Each range partition computes local running totals. The result is materialised before partition
    totals are collected, so executor loss cannot change the ranges and invalidate the offsets.
    """

    def add_local_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        row_count = 0
        weight_sum = 0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            batch = batch.append_column(
                "part", pa.array(np.full(len(batch), partition_id))
            )
            batch = batch.append_column(
                "rows_before", pa.array(row_count + np.arange(len(batch)))
            )
            weight_before = weight_sum + weights.cumsum() - weights
            yield batch.append_column("weight_before", pa.array(weight_before))
            row_count = row_count + len(batch)
            weight_sum = weight_sum + weights.sum()

    extra_fields = StructType.fromDDL("part long, rows_before long, weight_before long")
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    df = store(
        sorted_df.mapInArrow(add_local_totals, StructType([*df.schema, *extra_fields]))
    )
    totals = sorted(df.groupBy("part").agg(F.count("*"), F.sum("weight")).collect())
    partition_ids, counts, weights = (
        zip(*totals, strict=True) if totals else ((), (), ())
    )
    offsets = zip(
        partition_ids, accumulate(counts, initial=0), accumulate(weights, initial=0)
    )
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "part long, rows long, weights long"
    )
    df = df.join(F.broadcast(offsets_df), "part").withColumns(
        {
            "rows_before": F.expr("rows_before + rows"),
            "weight_before": F.expr("weight_before + weights"),
        }
    )
    return df.drop(*offsets_df.columns), sum(weights)
