"""Tests that binned rows are reused across fits and give the same results as feature vectors."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.modeling import binned, blocks, boosting, metrics
from comeback.modeling.boosting import BoostingSettings, BoostingRun, fit_rounds, staged
from comeback.modeling.early_stopping import fit_until_auc_stalls
from comeback.sources import files

SETTINGS = BoostingSettings(
    0.3, max_depth=2, min_leaf_rows=5, bagging_freq=2, max_rounds=5
)


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        *("1L AS snapshot_id", "nullif(id % 550, 0) AS user_id", "id % 3 AS fold"),
        *("id % 47 AS a", "nullif(id % 11 - 5, 2) AS b"),
        "int(pmod(hash(id), 60) < id % 47 + id % 11) AS label",
    )
    with mock.patch.object(boosting, "VALUES_PER_PARTITION", 500):
        with staged(df, ["a", "b"], ["fold"]) as staged_data:
            yield staged_data


def test_fold_is_binned_once_across_trees_and_settings(data, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_STRETCH", 2)
    monkeypatch.setattr(
        BoostingRun, "store_margins", mock.Mock(side_effect=AssertionError("a write"))
    )
    df_class = type(data.vectors)
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as binning_spy:
        fit_until_auc_stalls(data, F.col("fold") == 0, SETTINGS)
        fit_until_auc_stalls(
            data, F.col("fold") == 0, replace(SETTINGS, row_fraction=0.5)
        )
    assert (
        binning_spy.call_count == 2
    ), "once the training rows, and once the validation rows"


def test_binned_cache_is_keyed_by_filter_seed_and_max_bins(data):
    cached = data.binned(F.col("fold") != 0, SETTINGS)
    assert data.binned(F.col("fold") != 0, replace(SETTINGS, max_depth=1)) is cached
    assert data.binned(F.col("fold") != 1, SETTINGS) is not cached
    assert data.binned(F.col("fold") != 0, replace(SETTINGS, seed=1)) is not cached
    assert data.binned(F.col("fold") != 0, replace(SETTINGS, max_bins=3)) is not cached


def test_margin_updates_and_checkpoints_do_not_change_trees_or_auc(
    data, tmp_path, monkeypatch
):
    auc_by_round = {}

    def record_validation_auc(margins_df):
        auc_df = metrics.exact_auc(
            margins_df.where("NOT is_training"), ["round_no"], "margin"
        )
        auc_by_round.update(auc_df.select("round_no", "auc").collect())

    baseline = fit_until_auc_stalls(
        data, F.col("fold") == 1, SETTINGS, record_validation_auc
    )
    assert {point.round_no: point.valid_auc for point in baseline[1]} == auc_by_round

    mock_output_folder = mock.Mock(side_effect=[f"{tmp_path}/{i}" for i in range(9)])
    monkeypatch.setattr(files, "output_folder", mock_output_folder)
    monkeypatch.setattr(boosting, "TREES_PER_STRETCH", 1)
    monkeypatch.setattr("comeback.modeling.early_stopping.TREES_PER_STRETCH", 2)
    monkeypatch.setattr(binned, "UPDATES_PER_SAVE", 2)
    assert fit_until_auc_stalls(data, F.col("fold") == 1, SETTINGS) == baseline
    assert mock_output_folder.call_count == 3 and not any(tmp_path.iterdir())


def test_range_partitioned_auc_matches_pairwise_auc(spark, monkeypatch):
    monkeypatch.setattr(metrics, "SCORES_PER_RANGE", 100)
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    scores = rng.integers(0, 150, 600) / 7
    partitions = [(None, labels[k::3], scores[k::3], None) for k in range(3)]
    score_counts = [
        counts
        for partition in partitions
        for counts in blocks.scores_by_round(partition, [], 1)
    ]
    actual = metrics.exact_auc_from_counts(
        spark.sparkContext.parallelize(score_counts, 3), 2, 600
    )
    concordance = (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0])) / 2
    assert actual == [concordance.mean(), None]


@pytest.mark.parametrize("is_validation", ["false", "fold = 2 AND label = 1"])
def test_auc_is_none_when_validation_set_is_missing_a_class(data, is_validation):
    model, curve = fit_until_auc_stalls(
        data, F.expr(is_validation), replace(SETTINGS, patience=1)
    )
    assert model.rounds == 1 and [point.valid_auc for point in curve] == [None, None]


def test_warm_start_from_model_with_different_bin_thresholds(data):
    settings = replace(SETTINGS, max_depth=0, max_bins=2, bagging_freq=0)
    initial_model = fit_rounds(data, F.lit(True), SETTINGS, 1)
    first_tree, (leaf,) = fit_rounds(
        data, F.lit(True), settings, 2, initial_model
    ).ensemble.trees
    scored = initial_model.score_vectors(data.vectors).toPandas()
    newton_step = (scored.label - scored.probability).sum() / (
        scored.probability * (1 - scored.probability)
    ).sum()
    assert [first_tree] == initial_model.ensemble.trees and leaf.value == pytest.approx(
        newton_step
    )
