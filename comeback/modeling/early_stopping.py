"""Select the number of boosting rounds by early stopping on validation AUC."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.concurrency import alongside
from comeback.modeling.booster import Booster
from comeback.modeling.boosting import (
    TREES_PER_STRETCH,
    BoostingSettings,
    BoostingRun,
    StagedRows,
    staged,
)
from comeback.modeling.splits import uniform_draw
from comeback.timeline import SNAPSHOT_USER

VALIDATION_SHARE = 0.2

# Called after each batch of trees with the per-row margins from ``BoostingRun.store_margins``.
ValidationCallback = Callable[[DataFrame], object]


class CurvePoint(NamedTuple):
    round_no: int
    valid_auc: float | None
    best_round: int


def track_best_auc(aucs: Iterable[float | None], patience: int) -> list[CurvePoint]:
    """Track the best round, earliest on ties, until AUC has not improved in ``patience`` rounds."""
    curve: list[CurvePoint] = []
    best_round, best_auc = 1, -1.0
    for round_no, auc in enumerate(aucs, start=1):
        if auc is not None and auc > best_auc:
            best_round, best_auc = round_no, auc
        curve.append(CurvePoint(round_no, auc, best_round))
        if round_no - best_round >= patience:
            break
    return curve


def fit_until_auc_stalls(
    data: StagedRows,
    is_validation: Column,
    settings: BoostingSettings,
    watch: ValidationCallback | None = None,
    on_best: Callable[[int], object] | None = None,
) -> tuple[Booster, list[CurvePoint]]:
    """Train with early stopping and return the best-round model and the validation AUC curve.

    Early stopping cannot trigger until ``patience`` rounds after the current best, so trees up to
    that point are trained and then evaluated in batches. No tree is trained unnecessarily or
    evaluated twice. If the validation set is missing a class, the first round remains the best.
    ``on_best`` is called with the current best round after each batch.
    """
    aucs: list[float | None] = []
    best_round = 1
    with BoostingRun(data, ~is_validation, settings) as run:
        while run.rounds < (
            stop_round := min(best_round + settings.patience, settings.max_rounds)
        ):
            run.grow_to(min(stop_round, run.rounds + TREES_PER_STRETCH))
            if watch is not None:
                watch(run.store_margins())
            aucs += run.validation_aucs(after=len(aucs))
            curve = track_best_auc(aucs, settings.patience)
            best_round = curve[-1].best_round
            if on_best is not None:
                on_best(best_round)
        return run.booster(best_round), curve


def fit_single_model(
    labelled_df: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> Booster:
    """Train one model on all rows, choosing the round count on a 20% hash-based validation split.

    The best round never decreases, so the final model trains up to it concurrently with the search.
    """
    # Use a different seed from the holdout split, which may already have filtered these rows.
    is_validation = uniform_draw(settings.seed + 1, *SNAPSHOT_USER) < VALIDATION_SHARE
    with (
        staged(labelled_df, features, [is_validation.alias("is_validation")]) as data,
        BoostingRun(data, F.lit(True), settings) as full_run,
    ):
        with alongside(labelled_df.sparkSession, full_run.grow_to) as grow_to:
            grow_to(1)
            if data.vectors.select("is_validation").distinct().count() == 2:
                fit_until_auc_stalls(
                    data, F.col("is_validation"), settings, on_best=grow_to
                )
        return full_run.booster(full_run.rounds)
