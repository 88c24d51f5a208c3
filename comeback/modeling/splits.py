"""Deterministic, key-based holdout and fold assignment.

Assignments do not depend on row order or partitioning, so they are stable across runs and across
task retries after an executor is lost.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from comeback.modeling.examples import IS_LABELLED
from comeback.timeline import SNAPSHOT_USER

SEED = 624
HOLDOUT_SHARE = 0.1
FOLDS = 5


def uniform_draw(seed: int, *keys: str) -> Column:
    """Hash the seed and key columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def with_roles(
    examples: DataFrame,
    default_role: str,
    seed: int = SEED,
    keys: tuple[str, ...] = SNAPSHOT_USER,
) -> DataFrame:
    """Add ``role``, set to ``holdout`` for about 10% of the labelled rows by hashing ``keys``.

    The remaining labelled rows get ``default_role``, and unlabelled rows get ``score``.
    """
    role = (
        F.when(~F.expr(IS_LABELLED), "score")
        .when(uniform_draw(seed, *keys) < HOLDOUT_SHARE, "holdout")
        .otherwise(default_role)
    )
    return examples.withColumn("role", role)


def split_by_row(
    examples: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``role``, and a stratified ``fold`` for the ``cv`` rows."""
    df = with_roles(examples, "cv", seed)
    is_cv = F.col("role") == "cv"
    return df.withColumn(
        "fold", F.when(is_cv, stratified_fold(df.filter(is_cv), num_folds))
    )


def split_by_user(
    examples: DataFrame, num_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``role`` and ``fold`` by hashing ``user_id``, so that no user leaks across splits."""
    rescaled_hash = (uniform_draw(seed, "user_id") - HOLDOUT_SHARE) / (
        1 - HOLDOUT_SHARE
    )
    fold = F.least(F.floor(rescaled_hash * num_folds), F.lit(num_folds - 1)).cast("int")
    df = with_roles(examples, "cv", seed, keys=("user_id",))
    return df.withColumn("fold", F.when(F.col("role") == "cv", fold))


def split_without_holdout(examples: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``role`` and ``fold``, assigning every labelled row to a stratified fold."""
    is_labelled = F.expr(IS_LABELLED)
    fold = stratified_fold(examples.filter(is_labelled), num_folds)
    return examples.withColumns(
        {
            "role": F.when(is_labelled, "cv").otherwise("score"),
            "fold": F.when(is_labelled, fold),
        }
    )


def stratified_fold(labelled: DataFrame, num_folds: int = FOLDS) -> Column:
    """Return a column that splits each label's rows into equal, contiguous folds in key order.

    If the rows do not divide evenly, the first folds get one extra row. Only the boundary keys are
    looked up, so the fold is a simple comparison and the wide rows are never sorted.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds: {num_folds}")
    boundary_checks = [
        f"int(label = {row.label} AND (snapshot_id, user_id) >= {_key_literal(row.key)})"
        for row in _block_starts(labelled, num_folds)
    ]
    return F.expr(" + ".join(boundary_checks) or "0")


def _block_starts(labelled: DataFrame, num_folds: int) -> list[Row]:
    """Return the label and starting key of every fold except the first, for each label.

    The first pass counts the keys in each range partition. The second sorts only the few ranges
    that contain a fold boundary.
    """
    keys = labelled.select("label", *SNAPSHOT_USER)
    key = F.struct(*SNAPSHOT_USER)
    ranges = (
        keys.repartitionByRange(*keys.columns)
        .groupBy("label", F.spark_partition_id())
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.count("*").alias("size"),
        )
        .collect()
    )
    cases, predicates = [], []
    for label, group in groupby(
        sorted(ranges, key=lambda r: (r.label, r.low)), lambda r: r.label
    ):
        label_ranges = list(group)
        fold_size, remainder = divmod(sum(r.size for r in label_ranges), num_folds)
        starts = [
            fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
        ]
        for r in label_ranges:
            if in_range := [start for start in starts if 0 <= start < r.size]:
                predicates += [
                    f"(part = {len(cases)} AND position = {start})"
                    for start in in_range
                ]
                bounds = f"{_key_literal(r.low)} AND {_key_literal(r.high)}"
                cases.append(
                    f"WHEN label = {label} AND key BETWEEN {bounds} THEN {len(cases)}"
                )
            starts = [start - r.size for start in starts]
    if not predicates:
        return []
    return (
        keys.select("label", key.alias("key"))
        .withColumn("part", F.expr(f"CASE {' '.join(cases)} END"))
        .filter("part IS NOT NULL")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("part").orderBy("key")) - 1,
        )
        .filter(" OR ".join(predicates))
        .collect()
    )


def _key_literal(key: Row) -> str:
    return f"({key.snapshot_id}L AS snapshot_id, {key.user_id}L AS user_id)"
