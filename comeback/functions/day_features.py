"""Features of a user's daily activity, as aggregate expressions for ``summarize_days``.

The expressions expect one row per active day with ``day``, ``events`` and the columns added by
``with_history`` and ``summarize_days``. Inactive days have no row and do not count as zeros.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from comeback.functions.expressions import Expressions
from comeback.functions.lookback import FULL_WINDOW, Lookback, sum_in_window
from comeback.functions.statistics import (
    describe_centered,
    describe_offsets,
    last_non_null,
)

ACTIVE_DAYS = "count(*)"
FIRST_ACTIVE_DAY = "min(day)"
LAST_ACTIVE_DAY = "max(day)"
DAYS_SINCE_LAST_ACTIVE = "min(age) - 1"

# ``x * end_day + day`` orders days by x and breaks ties by date.
PEAK_DAY = "max_by(day, events * end_day + day)"
PEAK_DAY_FROM_END = f"{PEAK_DAY} - max(end_day)"

# The modes are the daily counts that reach the maximum frequency (``like_days``). The running
# aggregates on the last day with that frequency cover all of the modes.
MODE_DAYS = "max(like_days)"
MODE_COUNT = "max_by(ties, like_days * end_day + day)"
MEAN_OF_MODES = "max_by(mean_of_ties, like_days * end_day + day)"


def trailing_counts(windows: Iterable[Lookback]) -> Expressions:
    """Return the event count for each window, keyed by window name."""
    return {str(window): sum_in_window(window, "events") for window in windows}


def decayed_counts(
    windows: Iterable[Lookback], power: int | None = None
) -> Expressions:
    """Return event counts weighted by ``1 / age^power``, keyed by window name.

    ``power`` defaults to 1 for the full snapshot and 2 (faster decay) for fixed-length windows.
    """

    def build_decay_expr(window: Lookback) -> str:
        default_power = 1 if window == FULL_WINDOW else 2
        return f"events / pow(age, {default_power if power is None else power})"

    return {
        str(window): sum_in_window(window, build_decay_expr(window))
        for window in windows
    }


def code_distribution(
    codes: Collection[str], window: Lookback, template: str = "{code}_{measure}"
) -> Expressions:
    """Return each code's count in the window, then its share of the window's total events."""
    counts = {code: sum_in_window(window, code) for code in codes}
    total = sum_in_window(window, "events")
    shares = {code: f"try_divide({count}, {total})" for code, count in counts.items()}
    return {
        template.format(code=code, measure=measure, window=window): sql
        for measure, expressions in (("count", counts), ("pct", shares))
        for code, sql in expressions.items()
    }


def code_distributions(
    codes: Collection[str],
    windows: Iterable[Lookback],
    template: str = "{code}_{measure}_{window}",
) -> Expressions:
    """Combine the ``code_distribution`` expressions for all windows, in order."""
    return {
        column: sql
        for window in windows
        for column, sql in code_distribution(codes, window, template).items()
    }


def recency_features() -> Expressions:
    return {
        "last_day": LAST_ACTIVE_DAY,
        "first_day": FIRST_ACTIVE_DAY,
        "rest_day": DAYS_SINCE_LAST_ACTIVE,
    }


def volume_stats(count_col: str = "events") -> Expressions:
    """Return statistics of a daily count, excluding days on which it is zero."""
    value = f"{count_col}_if_any"
    return describe_centered(value, f"{count_col}_offset") | {
        "last": last_non_null(value, "day")
    }


def trend_stats() -> Expressions:
    """Return statistics of the change in event count between consecutive active days."""
    return describe_centered("change", "change_offset") | {
        "last": "max_by(change, day)"
    }


def pause_stats() -> Expressions:
    """Return statistics of the gaps between active days. Gaps are small and need no centering."""
    return describe_centered("gap", "double(gap)") | {"last": "max_by(gap, day)"}


def event_gap_stats() -> Expressions:
    """Return statistics of the gaps between consecutive events; same-day events have a gap of 0.

    A day with k events contributes the gap since the previous active day and k - 1 zeros, which
    avoids sorting individual events.
    """
    has_zero_gap = "max(events) > 1"
    summary = describe_offsets(
        "double(gap)",
        count="sum(events) - 1",
        total="max(day) - min(day)",
        greatest=f"coalesce(max(gap), if({has_zero_gap}, 0, NULL))",
        least=f"if({has_zero_gap}, 0, min(gap))",
    )
    return summary | {"last": "max_by(if(events > 1, 0, gap), day)"}


def event_day_stats() -> Expressions:
    """Return statistics of the day numbers, weighted by event count."""
    return describe_offsets(
        "double(day - peak_day)",
        count="sum(events)",
        total="sum(events * day)",
        greatest=LAST_ACTIVE_DAY,
        least=FIRST_ACTIVE_DAY,
        weight="events",
    )


def active_day_stats() -> Expressions:
    """Return statistics of the day numbers, counting each active day once."""
    return describe_centered("day", "double(-age)")
