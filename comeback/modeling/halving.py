"""Hyperparameter grid search by successive halving: only the best candidates get more rounds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched, product
from typing import NamedTuple

from comeback.concurrency import MAX_CONCURRENT_ACTIONS, map_concurrently
from comeback.modeling.booster import Booster
from comeback.modeling.boosting import BoostingSettings
from comeback.modeling.cross_validation import FoldedExamples
from comeback.modeling.tuning import CHANCE_AUC, CONCURRENT_TRIALS
from comeback.sources import files
from comeback.sources.versions import VersionStore, fingerprint

# Maps each hyperparameter name to the values to try.
Grid = Mapping[str, Sequence[float]]

DEFAULT_GRID: Grid = {
    "max_depth": (3, 4),
    "feature_fraction": (0.7, 1.0),
    "row_fraction": (0.7, 0.9),
    "bagging_freq": (5, 10),
}
INITIAL_ROUNDS = 10

# Returns each candidate's mean validation AUC after exactly the given number of boosting rounds.
Evaluate = Callable[[Sequence[BoostingSettings], int], Sequence[float]]


class CandidateResult(NamedTuple):
    rung: int
    candidate: int
    rounds: int
    mean_auc: float
    rank: int


def grid_candidates(base: BoostingSettings, grid: Grid) -> list[BoostingSettings]:
    """Return a copy of ``base`` for each grid combination; the last setting varies fastest."""
    if not all(grid.values()):
        raise ValueError(f"every setting of a grid needs a value: {grid}")
    return [
        replace(base, **dict(zip(grid, values))) for values in product(*grid.values())
    ]


def successive_halving(
    evaluate: Evaluate, candidates: Sequence[BoostingSettings], initial_rounds: int
) -> list[list[CandidateResult]]:
    """Return the results of each rung, best first, with AUC ties going to the lower index.

    Each rung keeps the top half of the candidates, rounded up, and doubles the rounds. The search
    stops after a rung with at most two candidates.
    """
    if initial_rounds < 1:
        raise ValueError(f"the first rung needs at least one round: {initial_rounds}")
    rungs = [rank(evaluate, dict(enumerate(candidates)), initial_rounds)]
    while len(results := rungs[-1]) > 2:
        promoted = {
            r.candidate: candidates[r.candidate]
            for r in results[: -(len(results) // 2)]
        }
        rungs.append(rank(evaluate, promoted, 2 * results[0].rounds, len(rungs)))
    return rungs


def rank(
    evaluate: Evaluate,
    candidates: Mapping[int, BoostingSettings],
    rounds: int,
    rung: int = 0,
) -> list[CandidateResult]:
    aucs = dict(
        zip(candidates, evaluate(list(candidates.values()), rounds), strict=True)
    )
    ranked = sorted(aucs, key=lambda index: (-aucs[index], index))
    return [
        CandidateResult(rung, i, rounds, aucs[i], pos)
        for pos, i in enumerate(ranked, start=1)
    ]


class CheckpointedFoldModels:
    """Trains and checkpoints per-fold models so that completed rounds are never recomputed.

    ``dataset_id`` identifies the examples and their split.
    """

    def __init__(self, data: FoldedExamples, folder: str, dataset_id: str) -> None:
        self._data = data
        self._folder = folder
        self._data_label = dataset_id
        self._spark = data.vectors.sparkSession
        self._saved_here: dict[str, Booster] = {}

    def mean_aucs(
        self, candidates: Sequence[BoostingSettings], rounds: int
    ) -> list[float]:
        """Return each candidate's mean validation AUC after ``rounds`` boosting rounds.

        Candidates without a stored AUC are trained, then evaluated together in one pass.
        """
        spark, num_folds = self._spark, self._data.folds
        stores = {
            c: VersionStore(spark, f"{self._folder_of(c)}/{rounds}") for c in candidates
        }
        if pending := [c for c, store in stores.items() if not store.is_current("auc")]:
            jobs = product(pending, range(num_folds))
            limit = CONCURRENT_TRIALS * min(num_folds, MAX_CONCURRENT_ACTIONS)
            boosters = map_concurrently(
                spark, lambda job: self._grow(*job, rounds), jobs, limit
            )
            for settings, metrics in zip(
                pending, self._data.qualities(list(batched(boosters, num_folds)))
            ):
                stores[settings].add("auc", partial(self._write_auc, metrics.valid_auc))
        paths = (stores[settings].current.path for settings in candidates)
        return [files.read_json(spark, f"{path}/auc.json") for path in paths]

    def _folder_of(self, settings: BoostingSettings) -> str:
        return (
            f"{self._folder}/{fingerprint(self._spark, [], self._data_label, settings)}"
        )

    def _grow(self, settings: BoostingSettings, fold: int, rounds: int) -> Booster:
        spark, checkpoint = self._spark, None
        model_store = VersionStore(spark, f"{self._folder_of(settings)}/fold_{fold}")
        if latest := model_store.current:
            checkpoint = self._saved_here.pop(latest.path, None) or Booster.load(
                spark, latest.path
            )
        booster = self._data.fit_rounds(fold, settings, rounds, checkpoint)
        if checkpoint is None or checkpoint.rounds < rounds:
            version = model_store.add(f"rounds-{rounds}", partial(booster.save, spark))
            self._saved_here[version.path] = booster
        return booster

    def _write_auc(self, auc: float | None, path: str) -> None:
        files.write_json(
            self._spark, f"{path}/auc.json", CHANCE_AUC if auc is None else auc
        )
