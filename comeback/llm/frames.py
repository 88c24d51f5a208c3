"""DataFrame helpers shared by the corpus operators, all robust to hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm.workers import unused_column_name
from comeback.sources import files

Store = Callable[[DataFrame], DataFrame]

# Maximum rows (two longs each) in a Bloom filter table, regardless of the number of keys.
FILTER_WORDS = 1 << 21


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage, so the result survives executor loss."""
    return _write_and_read(rows, files.output_folder(rows.sparkSession, None, "corpus"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` that writes to a temporary directory, deleted on exit."""
    temp_dir = files.output_folder(spark, None, "scratch")
    try:
        yield lambda rows: _write_and_read(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def bounded_sample(
    rows: DataFrame, sample_hash: Column, size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``size`` rows from each ``per`` group, based only on ``sample_hash``.

    Rows are hashed into ``size`` buckets, and the row with the smallest hash in each is kept. This
    plain aggregation needs no count, deduplicates rows, and never collects a group in one task.
    """
    buckets = rows.groupBy(*per, F.pmod(sample_hash, F.lit(size)))
    return buckets.agg(F.min_by(F.struct(rows["*"]), sample_hash).alias("row")).select(
        "row.*"
    )


def with_bloom_filter_flag(
    rows: DataFrame, flag_col: str, key: Column, keys: DataFrame
) -> DataFrame:
    """Add ``flag_col``, true if ``key`` is in the single-column ``keys`` or is a false positive.

    A fixed-size Bloom filter is broadcast, so wide rows can be prefiltered for an exact step
    without a shuffle. With tens of millions of keys it saturates and prunes fewer rows.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (hashed % 64).cast("int")
        )
        return F.shiftrightunsigned(hashed, 6) % FILTER_WORDS, mask

    word_col = unused_column_name(rows, "filter_word")
    bits_col = unused_column_name(rows, "filter_bits")
    word_idx, mask = hash_to_word_and_mask(F.col(keys.columns[0]))
    bloom_filter = keys.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_idx, mask = hash_to_word_and_mask(key)
    might_contain = F.coalesce(F.col(bits_col).bitwiseAND(mask) != 0, F.lit(False))
    joined = rows.join(F.broadcast(bloom_filter), word_idx == F.col(word_col), "left")
    return joined.withColumn(flag_col, might_contain).drop(word_col, bits_col)
