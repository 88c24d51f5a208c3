"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty. Rows
are grouped by length, then by prefix hash where lengths collide. Only rows that collide on both
have their full text normalised and hashed. Each grouping is a count with map-side aggregation,
so even a text with a billion duplicates causes no task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import scratch, stored, with_bloom_filter_flag
from comeback.llm.workers import lower_ascii, unused_column_name, text_or_empty
from comeback.operators.skew import skew_aware_left_join

PREFIX_CHARS = 128


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return F.sha2(lower_ascii(text_or_empty()), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return all rows, with ``text`` replaced by ``keep_id``, ``group_size`` and ``kept``.

    Each duplicate group keeps the row with the largest ``doc_id``; null ids sort first. Identical
    rows all count towards ``group_size``, and exactly one row per group is marked ``kept``.
    """
    digest_col = unused_column_name(docs)
    row_id_col = unused_column_name(docs, "place")
    df = _with_candidate_flag(docs, digest_col, prefix_chars)
    df = df.withColumn(digest_col, F.when(F.col(digest_col), F.unhex(text_digest())))
    # A materialised row id breaks ties between identical rows, so the aggregation picks just one.
    df = df.withColumn(row_id_col, F.monotonically_increasing_id())
    df = stored(df.drop("text", "keep_id", "group_size", "kept"))
    candidates = df.filter(F.col(digest_col).isNotNull())
    unique_docs = df.filter(F.col(digest_col).isNull())
    sort_key = F.struct("doc_id", row_id_col)
    canonical_col = unused_column_name(docs, "leader")
    groups = candidates.groupBy(digest_col).agg(
        F.max(sort_key).alias(canonical_col), F.expr("count(*) group_size")
    )
    candidates = skew_aware_left_join(
        candidates, stored(groups.filter("group_size > 1")), [digest_col]
    )
    return candidates.unionByName(unique_docs, allowMissingColumns=True).select(
        *(f"`{name}`" for name in df.drop(digest_col, row_id_col).columns),
        F.coalesce(F.col(canonical_col).doc_id, "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(
            F.col(canonical_col)[row_id_col] == F.col(row_id_col), F.lit(True)
        ).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the full rows kept by ``find_exact_duplicates``. Only candidate texts are shuffled."""
    flag_col = unused_column_name(docs)
    df = _with_candidate_flag(docs, flag_col, prefix_chars)
    # Wrap the id in a struct so that max_by orders null ids instead of skipping them.
    canonical_row = F.max_by(F.struct(df["*"]), F.struct("doc_id")).alias("row")
    deduplicated = (
        df.filter(F.col(flag_col))
        .groupBy(text_digest())
        .agg(canonical_row)
        .select("row.*")
    )
    return df.filter(~F.col(flag_col)).union(deduplicated).drop(flag_col)


def _with_candidate_flag(
    docs: DataFrame, flag_col: str, prefix_chars: int
) -> DataFrame:
    """Flag duplicate candidates. ``flag_col`` is false only if the length or prefix is unique."""
    length = F.octet_length(text_or_empty())
    prefix_hash = F.xxhash64(
        length, lower_ascii(F.substring(text_or_empty(), 1, prefix_chars))
    )
    with scratch(docs.sparkSession) as store:
        keys = store(docs.select(length.alias("length"), prefix_hash.alias("prefix")))
        keys = with_bloom_filter_flag(
            keys, "survives", F.col("length"), _find_duplicate_keys(keys, "length")
        )
        duplicate_prefixes = stored(
            _find_duplicate_keys(keys.filter("survives"), "prefix")
        )
    return with_bloom_filter_flag(docs, flag_col, prefix_hash, duplicate_prefixes)


def _find_duplicate_keys(keys: DataFrame, column: str) -> DataFrame:
    return keys.groupBy(column).count().filter("count > 1").select(column)
