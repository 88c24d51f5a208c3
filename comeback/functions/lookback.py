"""Lookback windows covering the last N days of a snapshot or the full snapshot."""

from __future__ import annotations

from comeback.timeline import Slice

FULL_WINDOW = "all"
Lookback = int | str

# The standard feature matrix uses seven windows for launches and videos, and four for activity.
SEVEN_WINDOWS: tuple[Lookback, ...] = (FULL_WINDOW, 1, 2, 3, 5, 7, 10)
FOUR_WINDOWS: tuple[Lookback, ...] = (FULL_WINDOW, 1, 3, 7)


def window_start_day(window: Lookback, snapshot: Slice) -> int:
    if window == FULL_WINDOW:
        return snapshot.first_day
    return max(snapshot.first_day, snapshot.last_day - int(window) + 1)


def sum_in_window(window: Lookback, value: str) -> str:
    """Build a SQL sum of ``value`` over rows whose ``age`` (1 on the last day) is in the window."""
    return (
        f"sum({value})"
        if window == FULL_WINDOW
        else f"sum(if(age <= {window}, {value}, 0))"
    )
