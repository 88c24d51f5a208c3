"""Tests that a model without folds trains concurrently with its early stopping search."""

from threading import Event
from unittest import mock

import pytest
from pyspark.sql import functions as F

from comeback import concurrency
from comeback.modeling import early_stopping
from comeback.modeling.boosting import BoostingSettings, BoostingRun, fit_rounds, staged
from tests.support import spy_on_tree_fits

SETTINGS = BoostingSettings(
    0.3, max_depth=1, min_leaf_rows=5, max_rounds=12, patience=2
)


def test_model_trains_concurrently_with_search_and_stops_at_best_round(
    spark, monkeypatch
):
    df = spark.range(0, 600, 1, 2).selectExpr(
        *("1L AS snapshot_id", "id AS user_id", "id % 7 AS a", "id % 11 AS b"),
        "int(pmod(hash(id), 20) < id % 7 + id % 11) AS label",
    )
    original_search = early_stopping.fit_until_auc_stalls
    original_grow_to = BoostingRun.grow_to
    started_runs = set()
    both_runs_started = Event()
    curve = []

    def grow_and_record_run(run, rounds):
        original_grow_to(run, rounds)
        if rounds > 1:
            started_runs.add(run)
        if len(started_runs) == 2:
            both_runs_started.set()

    def search_and_wait(*args, **kwargs):
        result = original_search(*args, **kwargs)
        assert both_runs_started.wait(30), "the model waits for the end of the search"
        curve.extend(result[1])
        return result

    monkeypatch.setattr(BoostingRun, "grow_to", grow_and_record_run)
    monkeypatch.setattr(early_stopping, "fit_until_auc_stalls", search_and_wait)
    with spy_on_tree_fits() as fit_spy:
        model = early_stopping.fit_single_model(df, ["a", "b"], SETTINGS)
    assert fit_spy.call_count == len(curve) + curve[-1].best_round
    with staged(df, ["a", "b"]) as data:
        assert model == fit_rounds(data, F.lit(True), SETTINGS, curve[-1].best_round)


def test_background_error_propagates_and_skips_remaining_items(spark):
    action = mock.Mock(side_effect=[None, OSError("lost"), None])
    with pytest.raises(OSError, match="lost"), concurrency.alongside(
        spark, action
    ) as submit:
        for item in range(3):
            submit(item)
    assert action.call_args_list == [mock.call(0), mock.call(1)]
