"""Tests for the boosting loop: bagging, boosting rounds, persisted state and the node table."""

import json
import math
import re
import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from comeback.modeling import boosting
from comeback.modeling.booster import Booster
from comeback.modeling.boosting import BoostingSettings, BoostingRun, fit_rounds, staged
from comeback.modeling.examples import IS_LABELLED
from comeback.sources import files
from comeback.sources.tables import read_examples
from tests.support import FEATURES, SMALL_MODEL_SETTINGS, spy_on_tree_fits

KEYS = ["snapshot_id", "user_id"]


@pytest.fixture
def labelled(spark, tiny_dir):
    return read_examples(spark, tiny_dir).where(IS_LABELLED)


def trace_decision_paths(node_table, examples):
    """Traverse the node table in Python and return the root-to-leaf path per tree and example."""
    nodes_by_id = {
        (node.tree_no, node.node_id): node for node in node_table.itertuples()
    }

    def trace_path(tree_no, example):
        path = [nodes_by_id[tree_no, 1]]
        while pd.notna((node := path[-1]).feature_name):
            goes_right = example[node.feature_name] > node.threshold
            path.append(nodes_by_id[tree_no, 2 * node.node_id + goes_right])
        return path

    records = examples.to_dict("records")
    return [
        [trace_path(tree_no, record) for record in records]
        for tree_no in sorted(set(node_table.tree_no))
    ]


def test_bagging_and_predictions_are_independent_of_partition_count(
    labelled, monkeypatch
):
    def fit_and_score(df):
        with staged(df, FEATURES[:8], KEYS) as data:
            booster = fit_rounds(
                data, F.lit(True), replace(SMALL_MODEL_SETTINGS, min_leaf_rows=20), 2
            )
            bag_flags_df = data.vectors.selectExpr(
                *KEYS, "features", *map(SMALL_MODEL_SETTINGS.in_bag, (1, 6, 11))
            )
            scored_df = (
                booster.score_vectors(bag_flags_df).drop("features").orderBy(*KEYS)
            )
            return data.partitions, scored_df.toPandas()

    baseline_num_partitions, baseline_scores = fit_and_score(labelled.coalesce(1))
    monkeypatch.setattr(boosting, "VALUES_PER_PARTITION", 8 * 50)
    num_partitions, repartitioned_scores = fit_and_score(labelled.repartition(3))
    assert baseline_num_partitions == 1 and num_partitions > 3
    pd.testing.assert_frame_equal(baseline_scores, repartitioned_scores)


def test_all_rows_are_used_when_bagging_is_disabled(labelled):
    with staged(labelled, FEATURES) as data:
        in_bag_df = data.vectors.where(BoostingSettings(bagging_freq=0).in_bag(7))
        assert in_bag_df.count() == labelled.count()


def test_empty_bag_and_duplicate_keys_preserve_row_count(labelled):
    df = labelled.orderBy(*KEYS).limit(2)
    settings = replace(SMALL_MODEL_SETTINGS, row_fraction=0.001)
    with staged(df.union(df), FEATURES) as data, BoostingRun(
        data, F.lit(True), settings
    ) as run:
        run.grow_to(1)
        assert run.store_margins().count() == run.rows.count() == 4


def test_fit_writes_only_margins_and_joins_without_shuffle(
    labelled, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(files, "output_folder", lambda *_: f"{tmp_path}/{uuid.uuid4()}")

    def measure_bytes_written(features):
        monkeypatch.setattr(boosting, "VALUES_PER_PARTITION", 100 * len(features))
        with staged(labelled, features) as data, BoostingRun(
            data, F.lit(True), SMALL_MODEL_SETTINGS
        ) as run:
            for rounds in (1, 2):
                run.grow_to(rounds)
                run.store_margins()
            (margins_dir,) = tmp_path.iterdir()
            size_bytes = sum(path.stat().st_size for path in margins_dir.iterdir())
            run.rows.explain()
        assert not any(tmp_path.iterdir())
        plan_nodes = re.findall(
            r"[:+]- (?:\*\(\d+\) )?(?!Filter)(\w+)", capsys.readouterr().out
        )
        left, right = (
            i for i, node in enumerate(plan_nodes) if node == "InMemoryTableScan"
        )
        assert (plan_nodes[left - 1], plan_nodes[right - 1]) == (
            "SortMergeJoin",
            "Scan",
        )
        return size_bytes

    assert measure_bytes_written(FEATURES * 5) < 1.05 * measure_bytes_written(
        FEATURES[:4]
    )


def test_fit_resumes_from_saved_model_without_refitting_trees(
    spark, labelled, tmp_path
):
    settings = replace(
        SMALL_MODEL_SETTINGS, learning_rate=0.3, bagging_freq=1, feature_fraction=0.5
    )
    with staged(labelled, FEATURES) as data:
        baseline_model = fit_rounds(data, F.lit(True), settings, 3)
        fit_rounds(data, F.lit(True), settings, 2).save(spark, str(tmp_path))
        initial_model = Booster.load(spark, str(tmp_path))
        with spy_on_tree_fits() as fit_spy:
            resumed_model = fit_rounds(data, F.lit(True), settings, 3, initial_model)
    scored = resumed_model.score(
        baseline_model.score(labelled, "whole"), "resumed"
    ).toPandas()
    assert fit_spy.call_count == 1 and list(scored.resumed) == pytest.approx(
        list(scored.whole)
    )


@pytest.mark.parametrize(
    "wrong", [{"row_fraction": 0}, {"bagging_freq": -1}, {"patience": 0}]
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        BoostingSettings(**wrong)
