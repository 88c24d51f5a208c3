"""Area under the ROC curve: the fraction of positive-negative pairs that are ranked correctly.

A tied pair counts as 0.5. The DataFrame functions return, per group, ``positives``, ``negatives``
and ``auc``, which is null if a class is absent.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comeback.functions.expressions import columns
from comeback.modeling.blocks import ScoreCounts, count_pairs, cut_tallies

# The approximation error is at most 1 / QUANTILES + 2 / SKETCH_ACCURACY = 0.0007.
QUANTILES = 2000
SKETCH_ACCURACY = 10_000

# Target number of scores per range partition, and samples per range used to pick the boundaries.
SCORES_PER_RANGE = 1_000_000
_SAMPLES_PER_RANGE = 50

_AUC = "try_divide(wins, double(positives) * negatives) AS auc"


def exact_auc(
    scored_df: DataFrame, groups: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute the exact AUC per group without sorting a whole group in a single task.

    Rows are aggregated by score, and the distinct scores are range-partitioned. Pairs are counted
    within each range, and then across ranges using the per-range totals.
    """
    class_aggs = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
    }
    ties = _with_tied_pairs(scored_df.groupBy(*groups, score).agg(*columns(class_aggs)))
    ranges = ties.repartitionByRange(*groups, score).withColumn(
        "_range", F.spark_partition_id()
    )
    range_totals = _merge_score_blocks(ranges, [*groups, "_range"], score)
    totals = _merge_score_blocks(range_totals, groups, "_range")
    return totals.selectExpr(*groups, "positives", "negatives", _AUC)


def exact_auc_from_counts(
    counts: RDD[tuple[int, list[ScoreCounts]]], groups: int, rows_per_group: int
) -> list[float | None]:
    """Compute the exact AUC from an RDD of score counts, range-partitioned as in ``exact_auc``.

    Group IDs run from 0 to ``groups - 1``. Each group has ``rows_per_group`` rows, whose counts may
    be spread over any number of RDD records.
    """
    bounds = _range_bounds(counts) if rows_per_group > SCORES_PER_RANGE else {}
    num_partitions = max(1, math.ceil(groups * rows_per_group / SCORES_PER_RANGE))
    ranges = counts.flatMap(partial(cut_tallies, bounds=bounds)).groupByKey(
        num_partitions
    )
    totals = [(0, 0, 0.0)] * groups
    for (group, _), (negatives, positives, wins) in sorted(
        ranges.mapValues(count_pairs).collect()
    ):
        n_neg, n_pos, n_wins = totals[group]
        totals[group] = (
            n_neg + negatives,
            n_pos + positives,
            n_wins + wins + positives * n_neg,
        )
    return [
        wins / (n_neg * n_pos) if n_neg and n_pos else None
        for n_neg, n_pos, wins in totals
    ]


def _range_bounds(counts: RDD[tuple[int, list[ScoreCounts]]]) -> dict[int, np.ndarray]:
    """Estimate range boundaries per group. Sampling affects partition balance, not the AUC."""
    sample_fraction = _SAMPLES_PER_RANGE / SCORES_PER_RANGE

    def sample_scores(class_counts: list[ScoreCounts]) -> np.ndarray:
        scores = np.concatenate(
            [distinct_scores for distinct_scores, _ in class_counts]
        )
        return scores[np.random.default_rng().random(len(scores)) < sample_fraction]

    def select_bounds(samples: Iterable[np.ndarray]) -> np.ndarray:
        scores = np.sort(np.concatenate(list(samples)))
        return np.unique(scores[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])

    return (
        counts.mapValues(sample_scores)
        .groupByKey()
        .mapValues(select_bounds)
        .collectAsMap()
    )


def sketched_auc(
    scored_df: DataFrame, groups: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Approximate the AUC from a quantile sketch per class, in one pass without shuffling raw rows.

    Each class is summarized by evenly spaced quantiles, each representing an equal share of its
    rows. Unlike fixed bins, this bounds the error even when the scores are tightly clustered.
    """
    percentiles = ", ".join(
        f"{(index + 0.5) / QUANTILES}D" for index in range(QUANTILES)
    )
    sketch_aggs = {
        "size": "count(*)",
        "quantiles": f"percentile_approx({score}, array({percentiles}), {SKETCH_ACCURACY})",
    }
    class_aggs = {
        name: f"sum(if(label = {label}, size, 0))"
        for name, label in (("positives", 1), ("negatives", 0))
    }
    ties = (
        scored_df.groupBy(*groups, "label")
        .agg(*columns(sketch_aggs))
        .selectExpr(*groups, "label", "size", "explode(quantiles) AS quantile")
        .groupBy(*groups, "quantile")
        .agg(*columns(class_aggs))
    )
    count_exprs = (f"{name} DIV {QUANTILES} AS {name}" for name in class_aggs)
    totals = _merge_score_blocks(_with_tied_pairs(ties), groups, "quantile")
    return totals.selectExpr(*groups, *count_exprs, _AUC)


def _with_tied_pairs(ties: DataFrame) -> DataFrame:
    return ties.selectExpr("*", "double(positives) * negatives / 2 AS wins")


def _merge_score_blocks(
    blocks: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge blocks in ascending score order; positives outrank all preceding blocks' negatives."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total_aggs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "wins": "sum(wins + double(positives) * coalesce(beaten, 0))",
    }
    with_preceding_negatives = blocks.withColumn(
        "beaten", F.sum("negatives").over(window)
    )
    return with_preceding_negatives.groupBy(*keys).agg(*columns(total_aggs))
