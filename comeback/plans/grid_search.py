"""Tune hyperparameters jointly by grid search; the staged search tunes one group at a time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import MAX_CONCURRENT_ACTIONS
from comeback.modeling import halving, splits, tuning
from comeback.modeling.boosting import BoostingSettings
from comeback.modeling.cross_validation import FoldedExamples
from comeback.modeling.examples import IS_LABELLED, feature_names
from comeback.modeling.halving import Grid, CheckpointedFoldModels, CandidateResult
from comeback.modeling.splits import FOLDS
from comeback.modeling.stages import BoostedTreesClassifier, ExactAucEvaluator
from comeback.plans.training import examples_label
from comeback.sources import files
from comeback.sources.tables import read_examples, create_small_dataframe
from comeback.sources.versions import fingerprint, publish

logger = logging.getLogger(__name__)

HALVING_BASE = BoostingSettings(learning_rate=0.05)

# ``CrossValidator`` does not pass the validation fold to the estimator, so all of its models train
# for the same number of rounds.
FIXED_ROUNDS_BASE = BoostingSettings(learning_rate=0.1, max_rounds=20)
TREE_SIZE_GRID: Grid = {"max_depth": (3, 5), "min_leaf_rows": (20, 100)}


def halving_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = HALVING_BASE,
    folds: int = FOLDS,
    grid: Grid = halving.DEFAULT_GRID,
    first_rounds: int = halving.INITIAL_ROUNDS,
    compare_exhaustive: bool = False,
) -> DataFrame:
    """Search a grid by successive halving, save the best settings, and return each rung's results.

    All candidates train ``first_rounds`` trees on the same folds. Each later rung doubles the tree
    count of the top half, resuming from their checkpoints. An interrupted search resumes the same
    way. ``compare_exhaustive`` then trains all candidates for as many rounds as the winner, and
    writes the exhaustive search's best candidate and AUC gain to ``comparisons``.
    """
    examples_df = read_examples(spark, data_dir).filter(IS_LABELLED)
    folder = files.output_folder(spark, output_dir, "halving")
    candidates = halving.grid_candidates(settings, grid)
    split_df = splits.split_by_row(examples_df, folds)
    with FoldedExamples(split_df, feature_names(examples_df), folds) as cv_data:
        fold_models = CheckpointedFoldModels(
            cv_data, f"{folder}/fits", examples_label(spark, data_dir, folds)
        )
        rungs = halving.successive_halving(
            fold_models.mean_aucs, candidates, first_rounds
        )
        winner = rungs[-1][0]
        tuning.store_settings(spark, folder, candidates[winner.candidate])
        if compare_exhaustive:
            _store_comparison(spark, folder, fold_models, candidates, winner)

    param_names = list(dict.fromkeys([*halving.DEFAULT_GRID, *grid]))
    return create_small_dataframe(
        spark,
        [
            (
                result.rung,
                result.candidate,
                *(getattr(candidates[result.candidate], name) for name in param_names),
            )
            + (result.rounds, result.mean_auc, result.rank, result is winner)
            for rung_results in rungs
            for result in rung_results
        ],
        f"rung int, candidate int, {tuning.settings_schema(param_names)},"
        " rounds int, mean_auc double, rung_rank int, is_best boolean",
    )


def _store_comparison(
    spark: SparkSession,
    folder: str,
    fits: CheckpointedFoldModels,
    candidates: Sequence[BoostingSettings],
    winner: CandidateResult,
) -> None:
    ranked_results = halving.rank(
        fits.mean_aucs, dict(enumerate(candidates)), winner.rounds
    )
    auc_by_candidate = {result.candidate: result.mean_auc for result in ranked_results}
    report = {
        "rounds": winner.rounds,
        "halving_winner": winner.candidate,
        "exhaustive_winner": ranked_results[0].candidate,
        "rank_of_halving_winner": list(auc_by_candidate).index(winner.candidate) + 1,
        "auc_given_up": ranked_results[0].mean_auc - winner.mean_auc,
        "mean_aucs": [auc_by_candidate[index] for index in sorted(auc_by_candidate)],
    }
    logger.info("halving against the exhaustive search: %s", report)

    def write_report(path: str) -> None:
        files.write_json(spark, f"{path}/comparison.json", report)

    publish(
        spark, f"{folder}/comparisons", fingerprint(spark, [], report), write_report
    )


def cross_validator_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FIXED_ROUNDS_BASE,
    folds: int = FOLDS,
    grid: Grid = TREE_SIZE_GRID,
) -> DataFrame:
    """Search a grid with ``CrossValidator`` and save the best model in Spark ML format.

    Uses the same stratified folds as the other jobs. Returns each candidate's mean and standard
    deviation of validation AUC. The best candidate is refitted on all folds and saved under
    ``validators``; ``holdout_auc`` is computed with the reloaded model.
    """
    examples_df = read_examples(spark, data_dir).filter(IS_LABELLED)
    split_df = splits.split_by_row(examples_df, folds)
    evaluator = ExactAucEvaluator()
    output_dir = files.output_folder(spark, output_dir, "validator")
    candidates = halving.grid_candidates(settings, grid)

    def fit_and_save(folder: str) -> None:
        classifier = BoostedTreesClassifier(
            inputCols=feature_names(examples_df), **asdict(settings)
        )
        grid_builder = ParamGridBuilder()
        for name, values in grid.items():
            grid_builder.addGrid(classifier.getParam(name), list(values))
        validator = CrossValidator(
            estimator=classifier,
            estimatorParamMaps=grid_builder.build(),
            evaluator=evaluator,
            numFolds=folds,
            foldCol="fold",
            parallelism=MAX_CONCURRENT_ACTIONS,
        )
        validator.fit(split_df.filter("role = 'cv'")).save(f"{folder}/model")

    version_label = examples_label(spark, data_dir, candidates, folds)
    version_dir = publish(
        spark, f"{output_dir}/validators", version_label, fit_and_save
    )
    model = CrossValidatorModel.load(f"{version_dir}/model")
    best_index = model.avgMetrics.index(max(model.avgMetrics))
    tuning.store_settings(spark, output_dir, candidates[best_index])
    holdout_auc = evaluator.evaluate(
        model.transform(split_df.filter("role = 'holdout'"))
    )
    return create_small_dataframe(
        spark,
        [
            (index, *(getattr(candidate, name) for name in grid), candidate.max_rounds)
            + (model.avgMetrics[index], model.stdMetrics[index])
            + (index == best_index, holdout_auc if index == best_index else None)
            for index, candidate in enumerate(candidates)
        ],
        f"candidate int, {tuning.settings_schema(grid)}, rounds int,"
        " mean_auc double, std_auc double, is_best boolean, holdout_auc double",
    )
