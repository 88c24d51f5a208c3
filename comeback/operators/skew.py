"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.functions.expressions import Expressions, columns

# A lookup table with this many rows and a few numeric columns takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# A key is hot if it exceeds this fraction of the rows, so there are at most 10,000 hot keys.
HOT_KEY_FRACTION = 0.0001

# Up to this many partitions, tasks see enough rows per key for map-side aggregation to help.
LOW_PARTITION_THRESHOLD = 128

# Target number of log rows per aggregation or sort task. Spark sizes tasks by compressed input, but
# a row of a few bytes can expand to hundreds of bytes during an aggregation.
ROWS_PER_TASK = 500_000

# Rows sampled per ROWS_PER_TASK input rows when detecting skewed users.
_SAMPLES_PER_TASK = 1000

_RANK_BLOCK_BITS = 16


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count for ``rows`` log rows: 1 or a multiple of the core count."""
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    return 1 if num_tasks <= 1 else math.ceil(num_tasks / num_cores) * num_cores


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> DataFrame:
    """Repartition by key to a fixed count that AQE will not coalesce. No-op if the count is 1."""
    return rows.repartition(partitions, *keys) if partitions > 1 else rows


def find_skewed_users(log: DataFrame) -> dict[int, int]:
    """Return estimated row counts for users with more than half of ``ROWS_PER_TASK`` rows."""
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    sample_counts = (
        log.select("user_id").dropna().sample(fraction, 0).groupBy("user_id").count()
    )
    skewed_users = sample_counts.filter(F.col("count") > fraction * ROWS_PER_TASK / 2)
    return {
        user_id: round(count / fraction)
        for user_id, count in sorted(skewed_users.collect())
    }


def repartition_with_salting(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows by key, splitting hot keys across as many partitions as needed.

    Rebalances on a hash of the keys. With the keys themselves, a downstream aggregation would rely
    on each key being in a single partition, and Spark would no longer split skewed partitions.
    """
    return (
        rows.withColumn("_place", F.hash(*keys))
        .hint("rebalance", "_place")
        .drop("_place")
    )


def aggregate_wide(
    rows: DataFrame, keys: Sequence[str], aggregates: Expressions
) -> DataFrame:
    """Compute many aggregates per key over narrow rows that are not partitioned by key.

    With many partitions a task sees about one row per key, so map-side aggregation would only
    widen every row before the shuffle. In that case the narrow rows are repartitioned first.
    """
    if (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > LOW_PARTITION_THRESHOLD
    ):
        rows = repartition_with_salting(rows, keys)
    return rows.groupBy(*keys).agg(*columns(aggregates))


def skew_aware_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, to ``rows`` whose join keys may be skewed.

    Counts the lookup table and broadcasts it if it is small. Otherwise only the hot keys use a
    broadcast join, and the remaining non-skewed rows use a shuffle join.
    """
    keys = list(keys)
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), keys, "left")
    key_counts = rows.groupBy(*keys).count()
    hot_keys = key_counts.filter(F.col("count") > HOT_KEY_FRACTION * rows.count()).drop(
        "count"
    )
    hot_lookup = lookup.join(F.broadcast(hot_keys), keys, "left_semi")
    # Struct fields are compared null-safely, so a frequent null key is handled like any hot key.
    hot_key_structs = F.broadcast(hot_keys.select(F.struct(*keys).alias("_hot_key")))
    is_hot = F.struct(*keys) == F.col("_hot_key")
    hot_rows = rows.join(hot_key_structs, is_hot, "left_semi").join(
        F.broadcast(hot_lookup), keys, "left"
    )
    return hot_rows.unionByName(
        rows.join(hot_key_structs, is_hot, "left_anti").join(lookup, keys, "left")
    )


def rank_distinct_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rank distinct integers per group, adding a zero-based ``position`` and group size ``width``.

    Values are ranked within blocks of 65,536 consecutive integers, then offset by the row count of
    the preceding blocks, so no task has to sort a whole group.
    """
    block_keys = [*groups, "_block"]
    blocks = df.withColumn("_block", F.shiftright(value, _RANK_BLOCK_BITS))
    group_window = Window.partitionBy(*groups)
    offsets = (
        blocks.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (
                F.sum("count").over(group_window.orderBy("_block")) - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("width"),
        )
    )
    rank_in_block = F.row_number().over(Window.partitionBy(*block_keys).orderBy(value))
    return blocks.join(offsets, block_keys).select(
        *groups,
        value,
        (F.col("_offset") + rank_in_block - 1).alias("position"),
        "width",
    )
