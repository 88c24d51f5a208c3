"""Empirical Bayes rate estimates for nested groups, such as hosts within domains within suffixes.

Each group's rate has a beta prior centred on its parent's posterior mean. The prior strength, in
pseudo-observations, is estimated per level from the overdispersion between groups. Groups with few
observations therefore shrink towards their parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.llm.frames import stored
from comeback.operators.skew import skew_aware_left_join

# Prior strength bounds, in pseudo-observations. The cap lets enough data outweigh the prior even
# when most groups are similar. The default applies to levels where no group has a sibling.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 200.0


class Hierarchy(NamedTuple):
    """Fitted priors. ``leaves`` has ``<level>_hits`` and ``<level>_trials`` columns per level."""

    overall_rate: float
    strengths: dict[str, float]
    leaves: DataFrame

    def posterior(self, own_hit: Column | None = None) -> tuple[Column, Column]:
        """Return the leaf group's alpha and beta, excluding one ``own_hit`` trial if given."""
        mean = F.lit(self.overall_rate)
        for level, strength in self.strengths.items():
            hits = F.col(f"{level}_hits")
            trials = F.col(f"{level}_trials")
            if own_hit is not None:
                hits, trials = hits - own_hit, trials - 1
            concentration = strength + trials
            mean = (strength * mean + hits) / concentration
        return mean * concentration, (1 - mean) * concentration


def fit_hierarchy(observations: DataFrame, levels: Sequence[str]) -> Hierarchy:
    """Fit priors to rows with a ``hit`` in [0, 1] (null if unobserved) and one long key per level.

    ``levels`` is ordered from root to leaf, and each key must uniquely determine its ancestor keys.
    Rows are pre-aggregated by leaf group, so hot keys do not cause skew.
    """
    totals = [
        F.coalesce(F.sum("hit"), F.lit(0.0)).alias("hits"),
        F.count("hit").alias("trials"),
    ]
    counts = stored(observations.groupBy(*levels).agg(*totals))
    hits, trials = counts.agg(F.sum("hits"), F.sum("trials")).first()
    overall_rate = ((hits or 0) + 0.5) / ((trials or 0) + 1)
    leaves, strengths = counts, {}
    for depth, level in enumerate(levels):
        groups = counts.groupBy(*levels[: depth + 1]).agg(
            F.sum("hits").alias("hits"), F.sum("trials").alias("trials")
        )
        strengths[level] = _estimate_prior_strength(groups, levels[:depth])
        renames = {"hits": f"{level}_hits", "trials": f"{level}_trials"}
        if level == levels[-1]:
            leaves = leaves.withColumnsRenamed(renames)
        else:
            level_counts = groups.select(level, *renames).withColumnsRenamed(renames)
            leaves = skew_aware_left_join(leaves, level_counts, [level])
    return Hierarchy(overall_rate, strengths, leaves.drop(*levels[:-1]))


def _estimate_prior_strength(groups: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the prior strength by the method of moments.

    With strength k, the excess chi-squared among sibling groups is proportional to 1 / (k + 1).
    """
    sibling_stats = (
        groups.filter("trials > 0")
        .groupBy(*parent_keys)
        .agg(
            F.count("*").alias("members"),
            F.sum("trials").alias("n"),
            F.expr("try_divide(sum(hits), sum(trials))").alias("rate"),
            F.expr("sum(hits * hits / trials)").alias("squared_hits"),
            F.expr("sum(double(trials) * trials)").alias("squared_trials"),
        )
        .filter("members > 1 AND rate BETWEEN 1e-9 AND 1 - 1e-9")
    )
    excess_chi2, scale = sibling_stats.selectExpr(
        "sum((squared_hits - n * rate * rate) / (rate * (1 - rate)) - (members - 1))",
        "sum(n - squared_trials / n - (members - 1))",
    ).first()
    if not scale or scale < 1e-9:
        return DEFAULT_STRENGTH
    return float(
        np.clip(scale / max(excess_chi2, 1e-9) - 1, MIN_STRENGTH, MAX_STRENGTH)
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate beta quantiles to about three digits by integrating over the log odds."""
    alpha, beta = (np.maximum(shape, 1e-3)[:, None] for shape in (alpha, beta))
    scale = np.sqrt(1 / alpha + 1 / alpha**2 + 1 / beta + 1 / beta**2)
    log_odds = np.log(alpha / beta) + scale * np.sinh(np.linspace(-6, 6, 301)) / 14
    log_density = alpha * log_odds - (alpha + beta) * np.logaddexp(0, log_odds)
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    masses = (density[:, 1:] + density[:, :-1]) * np.diff(log_odds)
    excess = np.cumsum(masses, axis=1) - probability * masses.sum(axis=1, keepdims=True)
    index = np.arange(len(log_odds)), (excess >= 0).argmax(axis=1)
    quantile_logit = (
        log_odds[:, 1:][index]
        - np.diff(log_odds)[index] * excess[index] / masses[index]
    )
    return np.exp(-np.logaddexp(0, -quantile_logit))
