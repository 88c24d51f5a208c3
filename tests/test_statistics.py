"""Test series statistics against exact arithmetic, from single values to billions of events."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from statistics import fmean, multimode

import pandas as pd
import pytest

from comeback.functions import day_features
from comeback.functions.statistics import describe
from comeback.operators.daily import summarize_days, with_history
from comeback.sources.tables import create_small_dataframe
from tests.support import approx_or_missing, collect_by_key

BILLION = 10**9

# One {day: event count} mapping per user.
SERIES = [
    {5: 1},
    {5: 2},
    {5: 4},
    {3: 1, 30: 1},
    {1: 2, 2: 1, 9: 5},
    {1: 3, 4: 3, 7: 3, 10: 3, 13: 3},
    {1: 1, 2: 2, 4: 3, 7: 4, 11: 5},
    {2: 1, 3: 4, 5: 1, 6: 4, 20: 7},
    {2: 9, 3: 1, 4: 1, 5: 9, 6: 2, 8: 2, 9: 3},
    {1: BILLION, 2: BILLION + 1, 3: BILLION + 3, 5: BILLION + 11, 8: BILLION},
    {
        1: BILLION,
        2: 2 * BILLION,
        3: 3 * BILLION + 1,
        4: 4 * BILLION + 5,
        5: 5 * BILLION,
    },
    {28: 1, 29: 1, 30: 1000 * BILLION},
]


def compute_exact_statistics(frequencies):
    """Compute statistics from values or a frequency map, rounding only in the final step."""
    frequencies = +Counter(frequencies)
    n = frequencies.total()
    stats = dict.fromkeys(("max", "min", "mean", "std", "skew", "kurt"))
    if n == 0:
        return stats
    mean = Fraction(sum(value * count for value, count in frequencies.items()), n)
    m2, m3, m4 = (
        sum((v - mean) ** k * f for v, f in frequencies.items()) / n for k in (2, 3, 4)
    )
    stats.update(max=max(frequencies), min=min(frequencies), mean=float(mean))
    if n >= 2:
        stats["std"] = math.sqrt(m2 * n / (n - 1))
    if n >= 3:
        stats["skew"] = math.sqrt(n * (n - 1)) / (n - 2) * m3 / m2**1.5 if m2 else 0
    if n >= 4:
        excess = (n + 1) * m4 / m2**2 - 3 * (n - 1) if m2 else 0
        stats["kurt"] = float(excess * (n - 1) / (n - 2) / (n - 3))
    return stats


def differences(values):
    return [current - previous for previous, current in pairwise(values)]


def event_gaps(series):
    return Counter(differences(series)) + Counter(
        {0: sum(series.values()) - len(series)}
    )


@pytest.fixture(scope="module")
def summarize(spark):
    rows = [
        (user, day, n, 30)
        for user, series in enumerate(SERIES)
        for day, n in series.items()
    ]
    daily_df = create_small_dataframe(
        spark, reversed(rows), "user_id long, day int, events long, end_day int"
    )
    history_df = with_history(daily_df)
    return lambda features: collect_by_key(
        summarize_days(history_df, features, ["user_id"]), "user_id"
    )


@pytest.mark.parametrize(
    "values", [[1, 2, 4], [3, 3, 3, 3], [0, 0, 1, 7], [5, 1, 2, 2, 9, 4]]
)
def test_exact_statistics_match_pandas(values):
    series = pd.Series(values)
    for name, value in compute_exact_statistics(values).items():
        assert series.agg(name) == pytest.approx(
            math.nan if value is None else value, nan_ok=True
        )


@pytest.mark.parametrize(
    ("features", "values_of"),
    [
        pytest.param(day_features.volume_stats(), lambda s: s.values(), id="volume"),
        pytest.param(
            day_features.trend_stats(), lambda s: differences(s.values()), id="trend"
        ),
        pytest.param(day_features.pause_stats(), differences, id="pauses"),
        pytest.param(day_features.event_gap_stats(), event_gaps, id="event gaps"),
        pytest.param(day_features.event_day_stats(), Counter, id="event days"),
        pytest.param(day_features.active_day_stats(), list, id="active days"),
    ],
)
def test_day_statistics_match_exact_values(summarize, features, values_of):
    for user, row in summarize(features).items():
        for name, expected in compute_exact_statistics(values_of(SERIES[user])).items():
            assert row[name] == approx_or_missing(expected, rel=1e-10), (
                name,
                SERIES[user],
            )


def test_mergeable_statistics_are_numerically_stable_for_large_nearly_equal_values(
    summarize,
):
    for user, row in summarize(describe("events", "day")).items():
        counts = list(SERIES[user].values())
        for name, expected in (
            compute_exact_statistics(counts) | {"last": counts[-1]}
        ).items():
            assert row[name] == approx_or_missing(expected, rel=1e-6), (name, counts)


@pytest.mark.parametrize(("power", "whole", "weekly"), [(None, 1, 2), (3, 3, 3)])
def test_decayed_counts_use_default_or_custom_exponent(summarize, power, whole, weekly):
    for user, row in summarize(day_features.decayed_counts(["all", 7], power)).items():
        counts_by_age = {31 - day: count for day, count in SERIES[user].items()}
        assert row["all"] == pytest.approx(
            sum(n / age**whole for age, n in counts_by_age.items())
        )
        assert row["7"] == pytest.approx(
            sum(n / age**weekly for age, n in counts_by_age.items() if age < 8)
        )


def test_tied_modes_are_averaged_and_tied_peaks_resolve_to_latest_day(summarize):
    features = {
        "mode": day_features.MEAN_OF_MODES,
        "modes": day_features.MODE_COUNT,
        "peak": day_features.PEAK_DAY,
    }
    for user, row in summarize(features).items():
        series = SERIES[user]
        modes = multimode(series.values())
        assert (row.mode, row.modes) == (
            pytest.approx(fmean(modes), rel=1e-15),
            len(modes),
        )
        assert row.peak == max((count, day) for day, count in series.items())[1]
