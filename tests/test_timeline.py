"""Tests for timeline snapshots and their label windows."""

import pytest

from comeback import DEFAULT_TIMELINE, Timeline


def test_default_timeline_has_four_feature_and_three_label_slices():
    day_ranges = {
        (s.snapshot_id, s.role): (s.first_day, s.last_day)
        for s in DEFAULT_TIMELINE.slices
    }
    assert day_ranges == {
        (1, "feature"): (1, 9),
        (1, "label"): (10, 16),
        (2, "feature"): (1, 16),
        (2, "label"): (17, 23),
        (3, "feature"): (1, 23),
        (3, "label"): (24, 30),
        (4, "feature"): (1, 30),
    }


@pytest.mark.parametrize(
    ("end_days", "label_days"),
    [((), 7), ((0, 9), 7), ((9, 9), 7), ((16, 9), 7), ((9, 15), 7), ((9, 16), 0)],
)
def test_invalid_timelines_are_rejected(end_days, label_days):
    with pytest.raises(ValueError):
        Timeline(end_days, label_days)
