"""Tests that candidates in a Spark ML hyperparameter search reuse staged training data."""

from unittest import mock

from comeback.modeling import stages


def test_fit_multiple_stages_once_per_column_set_and_matches_individual_fits(spark):
    df = spark.range(0, 300, 1, 2).selectExpr(
        *("1L AS snapshot_id", "id AS user_id", "id % 7 AS a", "id % 11 AS b"),
        "int(pmod(hash(id), 20) < id % 7 + id % 11) AS label",
    )
    classifier = stages.BoostedTreesClassifier(
        inputCols=["a", "b"], max_depth=1, max_rounds=2
    )
    param_grid = [{}, {classifier.max_depth: 2}, {classifier.inputCols: ["a"]}]
    with mock.patch.object(stages, "staged", wraps=stages.staged) as staged_spy:
        models = dict(classifier.fitMultiple(df, param_grid))
    assert staged_spy.call_count == 2
    for index, params in enumerate(param_grid):
        expected_model = classifier.fit(df, params)
        assert models[index].booster == expected_model.booster
        assert models[index].boosting_settings() == expected_model.boosting_settings()
