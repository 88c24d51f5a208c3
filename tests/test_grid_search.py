"""Tests for grid search with successive halving and for the boosted tree Spark ML stages."""

import json
from dataclasses import asdict, replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from comeback.modeling import halving
from comeback.modeling.stages import BoostedTreesClassifier, ExactAucEvaluator
from comeback.sources.tables import read_examples
from tests.support import (
    FEATURES,
    SMALL_MODEL_SETTINGS,
    pairwise_auc,
)

SETTINGS = replace(SMALL_MODEL_SETTINGS, learning_rate=0.3, max_rounds=2)


def mean_auc(data, settings, rounds):
    """Compute the mean validation AUC by fitting each fold sequentially from scratch."""
    return data.quality(
        [data.fit_rounds(fold, settings, rounds) for fold in range(2)]
    ).valid_auc


def test_successive_halving_doubles_rounds_for_top_half_and_breaks_ties_by_lowest_index():
    aucs = {
        10: [0.6, 0.7, 0.7, 0.9, 0.7],
        20: [0, 0.8, 0.9, 0.7, 1],
        40: [1, 0.9, 0.9, 1, 1],
    }
    rungs = halving.successive_halving(
        lambda candidates, n: [aucs[n][c] for c in candidates], range(5), 10
    )
    ranked = [[(trial.rounds, trial.candidate) for trial in rung] for rung in rungs]
    assert ranked == [
        [(10, 3), (10, 1), (10, 2), (10, 4), (10, 0)],
        [(20, 2), (20, 1), (20, 3)],
        [(40, 1), (40, 2)],
    ]
    assert (
        len(halving.successive_halving(lambda candidates, n: [0.5], range(1), 10)) == 1
    )
    assert (
        len(set(halving.grid_candidates(SMALL_MODEL_SETTINGS, halving.DEFAULT_GRID)))
        == 16
    )


def test_classifier_pipeline_save_load_round_trip(spark, tiny_dir, tmp_path):
    df = read_examples(spark, tiny_dir).withColumnsRenamed(
        {"label": "back", "user_id": "who"}
    )
    classifier = BoostedTreesClassifier(
        inputCols=FEATURES,
        keyCols=["who"],
        labelCol="back",
        probabilityCol="chance",
        validationIndicatorCol="is_late",
        **asdict(SETTINGS),
    )
    validation_flag_stage = SQLTransformer(
        statement="SELECT *, snapshot_id = 3 is_late, 1 features FROM __THIS__"
    )
    Pipeline(stages=[validation_flag_stage, classifier]).save(f"{tmp_path}/pipeline")
    pipeline = Pipeline.load(f"{tmp_path}/pipeline")
    assert pipeline.getStages()[1].boosting_settings() == SETTINGS
    model = pipeline.fit(df)
    model.save(f"{tmp_path}/model")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(df)

    assert scored_df.columns == [*df.columns, "is_late", "features", "chance"]
    assert scored_df.collect() == model.transform(df).collect()
    labelled_pdf = scored_df.where("back IS NOT NULL").toPandas()
    evaluator = ExactAucEvaluator(labelCol="back", probabilityCol="chance")
    assert evaluator.evaluate(scored_df) == pytest.approx(
        pairwise_auc(labelled_pdf.back, labelled_pdf.chance)
    )
    with pytest.raises(ValueError, match="max_rounds"):
        BoostedTreesClassifier(inputCols=FEATURES).fit(df)
