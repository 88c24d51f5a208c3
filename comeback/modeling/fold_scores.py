"""Utilities for stored cross-validation predictions, with one row per example and fold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comeback.functions.expressions import columns
from comeback.modeling.examples import ID_AND_LABEL_COLUMNS, IS_LABELLED
from comeback.modeling.splits import FOLDS
from comeback.timeline import SNAPSHOT_USER

IS_PROBABILITY = "probability BETWEEN 0 AND 1"


def labelled_scores(scores_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Return valid, deduplicated predictions for labelled examples, joined with their ``label``."""
    labels_df = examples_df.filter(IS_LABELLED).select(*ID_AND_LABEL_COLUMNS)
    # Repartition by the join keys so that deduplication and the join share one shuffle.
    valid_df = scores_df.filter(IS_PROBABILITY).repartition(*SNAPSHOT_USER)
    return valid_df.distinct().join(labels_df, list(SNAPSHOT_USER))


def average_folds(scores_df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Pivot valid predictions into ``prob_<fold>``, ``fold_count`` and ``mean_prob`` per example.

    Rows with the same example and fold are treated as duplicates and counted once.
    """
    fold_exprs = {
        f"prob_{fold}": f"max(if(fold = {fold} AND {IS_PROBABILITY}, probability, NULL))"
        for fold in range(num_folds)
    }
    count = " + ".join(f"bigint({name} IS NOT NULL)" for name in fold_exprs)
    total = " + ".join(f"coalesce({name}, 0)" for name in fold_exprs)
    return (
        scores_df.groupBy(*SNAPSHOT_USER)
        .agg(*columns(fold_exprs))
        .selectExpr(
            "*", f"{count} AS fold_count", f"try_divide({total}, {count}) AS mean_prob"
        )
    )
