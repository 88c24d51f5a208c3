"""Test plans against hand-calculated results, independent of the repository's reference SQL."""

import pytest
from pytest import approx

from comeback.plans import activity, cross_log, evaluation, habits, ingestion, signups
from tests.small_tables import AUTHOR_ONLY, REGULAR, SILENT, TRIED_ONCE, UNREGISTERED
from tests.support import write_tables


def values(df, num_key_columns):
    """Collect rows into a dict mapping the leading key columns to the remaining values."""
    return {row[:num_key_columns]: row[num_key_columns:] for row in df.collect()}


@pytest.fixture(scope="module")
def scores_dir(tmp_path_factory):
    labels = {1: 1, 2: 1, 3: 0}
    scores = {
        (1, 0): 0.9,
        (2, 0): 0.4,
        (3, 0): 0.4,
        (1, 1): 0.1,
        (3, 1): 0.2,
        (2, 1): 1.5,
    }
    return write_tables(
        tmp_path_factory.mktemp("scores"),
        model_examples=[
            (user, 2, *[0.0] * 40, label) for user, label in labels.items()
        ],
        prior_scores=[(user, 2, fold, score) for (user, fold), score in scores.items()]
        * 2,
    )


def test_log_quality_report(spark, small_dir):
    assert values(ingestion.log_quality_report(spark, small_dir), 1) == {
        ("register",): (5, 4, 0, 0, 1, 0, 0, 0, 0),
        ("launch",): (6, 2, 0, 0, 0, 0, 1, 0, 0),
        ("video",): (3, 2, 0, 0, 0, 0, 0, 0, 0),
        ("activity",): (5, 2, 0, 0, 0, 0, 0, 2, 0),
    }


def test_active_ids_union(spark, small_dir):
    assert values(ingestion.active_ids_union(spark, small_dir), 1) == {
        (REGULAR,): (True, True, True, True),
        (AUTHOR_ONLY,): (False, True, False, True),
        (TRIED_ONCE,): (True, False, False, True),
        (UNREGISTERED,): (False, False, True, False),
    }


def test_register_onehot(spark, small_dir):
    actual = values(signups.register_onehot(spark, small_dir), 3)
    assert actual[1, REGULAR, "register_type"] == (1, 1, 3)
    assert actual[1, SILENT, "register_type"] == (11, 2, 3)
    assert actual[1, REGULAR, "device_type_count"] == (2, 1, 2)
    assert actual[1, AUTHOR_ONLY, "device_type_count"] == (None, None, 2)


def test_user_daily_counts(spark, small_dir):
    actual = values(habits.user_daily_counts(spark, small_dir), 2)
    assert actual[REGULAR, 9] == (1, 0, 2) + (0, 2, 0, 0, 0) + (1, 0, 0, 0, 0, 1)
    assert actual[REGULAR, 7] == (2,) + (0,) * 13


def test_category_mix_extended(spark, small_dir):
    actual = values(activity.category_mix_extended(spark, small_dir), 4)
    pages = (1, 2, 0, 0, 0)
    actions = (2, 0, 0, 0, 0, 1)
    expected_own = (
        3,
        *pages,
        *(n / 3 for n in pages),
        *actions,
        *(n / 3 for n in actions),
    )
    assert actual[1, REGULAR, "own", "7"] == approx(expected_own)
    assert actual[1, REGULAR, "received", "2"][:4] == (1, 0, 0, 1)
    assert (1, REGULAR, "received", "1") not in actual
    assert (1, AUTHOR_ONLY, "received", "all") not in actual


def test_distinct_watch_counts(spark, small_dir):
    actual = values(activity.distinct_watch_counts(spark, small_dir), 2)
    assert actual[1, REGULAR] == (2, 1, 1, 1, 1, 2, 2) + (1,) * 7
    assert actual[2, REGULAR] == (2, 0, 0, 0, 1, 1, 2) + (1, 0, 0, 0, 1, 1, 1)


def test_repeat_shape_stats(spark, tmp_path):
    views = [(1, 9, 0, video_id, 7, 0) for video_id in (10, 11, 12, 13, 13, 13, 13, 13)]
    data_dir = write_tables(tmp_path, activity_log=views)
    actual = values(activity.repeat_shape_stats(spark, data_dir), 4)
    assert actual[1, 1, "video", "all"] == approx((4, 5, 1, 2, 2, 2, 4))
    assert actual[1, 1, "author", "1"] == (1, 8, 8, 8, None, None, None)


def test_per_day_means(spark, small_dir):
    actual = values(cross_log.per_day_means(spark, small_dir), 2)
    counts = (
        (1, 2, 0, 0, 0)
        + (2, 0, 0, 0, 0, 1)
        + (1,)
        + (0, 0, 1, 0, 0)
        + (0, 1, 0, 0, 0, 0)
    )
    assert actual[1, REGULAR] == (8, *(n / 8 for n in counts))
    assert actual[1, AUTHOR_ONLY] == (7,) + (0,) * 23


def test_cross_ratios_extended(spark, small_dir):
    recent_launches = 1 + 2 / 3**2
    launches = recent_launches + 1 / 8**2 + 0.00001
    expected = (
        (2 + 1 / 7**2) / launches,
        recent_launches / launches,
        1 / 8**2 / launches,
        1,
        1 / 2,
        1 / 2,
    )
    actual = values(cross_log.cross_ratios_extended(spark, small_dir), 2)
    assert actual[1, REGULAR] == approx(expected)


def test_fold_auc_summary(spark, scores_dir):
    summary = evaluation.fold_auc_summary(spark, scores_dir).collect()
    assert summary == [(2, 3, 2, 0.375, 0, 0.75, 1)]


def test_fold_mean_scores(spark, scores_dir):
    actual = values(evaluation.fold_mean_scores(spark, scores_dir), 2)
    assert actual[2, 1] == (0.9, 0.1, None, None, None, 2, 0.5)
    assert actual[2, 2] == (0.4, None, None, None, None, 1, 0.4)
