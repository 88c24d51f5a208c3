"""Tests that speculating on a tree's upper splits saves data passes without changing the tree."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from comeback.modeling.boosting import BoostingSettings, BoostingRun, fit_rounds, staged
from comeback.modeling.forecast import SpeculativeHistograms
from comeback.modeling.trees import TreeLearner


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(0, 900, 1, 2).selectExpr(
        *(
            "1L AS snapshot_id",
            "id AS user_id",
            "id % 7 AS a",
            "id % 11 AS b",
            "id % 13 AS c",
        ),
        "int(pmod(hash(id), 30) < id % 7 + id % 11 + id % 13) AS label",
    )
    with mock.patch("comeback.modeling.boosting.VALUES_PER_PARTITION", 1500):
        with staged(df, ["a", "b", "c"]) as staged_data:
            yield staged_data


def test_correct_speculation_takes_one_pass_per_tree(data):
    settings = BoostingSettings(1e-6, max_depth=4, min_leaf_rows=5)
    spy_kwargs = {"autospec": True, "side_effect": TreeLearner._sums}
    with BoostingRun(data, F.lit(True), settings) as run:
        run.grow_to(2)
        with mock.patch.object(TreeLearner, "_sums", **spy_kwargs) as histogram_spy:
            run.grow_to(5)
    assert histogram_spy.call_count == 3


@pytest.mark.parametrize(
    "choices",
    [{}, {"feature_fraction": 0.6}, {"min_leaf_rows": 150}, {"row_fraction": 1e-9}],
)
def test_trees_match_with_and_without_speculation(data, choices):
    settings = BoostingSettings(0.1, max_depth=4, **choices)
    speculative_model = fit_rounds(data, F.lit(True), settings, 7)
    with mock.patch.object(SpeculativeHistograms, "follow"):
        assert speculative_model == fit_rounds(data, F.lit(True), settings, 7)


def test_incorrect_speculation_reduces_credit_without_changing_tree(data):
    binned = data.binned(F.lit(True), BoostingSettings())
    bag = (0, 2**53)
    learner = TreeLearner(binned.thresholds, 3, 5, 1.0, 0.0)
    blocks = binned.blocks(True)
    speculation = SpeculativeHistograms(0.02, credit=1)
    tree = learner.fit(blocks, [], bag, 0, speculation)
    for histogram in speculation.sums.values():
        histogram[0, tree[0].feature] = 0
    assert (
        learner.fit(blocks, [], bag, 0, speculation) == tree and speculation.credit == 0
    )
