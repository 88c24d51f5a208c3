"""Aggregate a log to one row per user and day, then compute per-snapshot features from those rows.

The daily aggregation runs first and uses a map-side combine. It leaves even the most active user
with at most one row per timeline day, so the downstream window functions cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.functions.day_features import PEAK_DAY
from comeback.functions.expressions import (
    Expressions,
    columns,
    apply_name_template,
    to_select_exprs,
)
from comeback.operators.slicing import (
    estimate_slice_partitions,
    explode_slices,
    explode_slices_by_log,
    union_all,
    union_logs,
    within,
)
from comeback.sources.files import checkpoint_to_shared_storage
from comeback.sources.schemas import ACTIONS, COMMON_ACTIONS, PAGES
from comeback.timeline import FIRST_DAY, SNAPSHOT_USER, Slice, Timeline

# Activity categories that are counted separately: {column name: SQL predicate}.
PAGE_CODES = {f"page{page}": f"page = {page}" for page in PAGES}
ACTION_CODES = {f"action{action}": f"action_type = {action}" for action in ACTIONS}
COMMON_ACTION_CODES = {
    f"action{action}": f"action_type = {action}" for action in COMMON_ACTIONS
}
COMMON_CODES = PAGE_CODES | COMMON_ACTION_CODES
ALL_CODES = PAGE_CODES | ACTION_CODES

# For partition sizing: this many features per user-day use about as much memory as one log row.
_FEATURES_PER_ROW = 80


def code_counts(codes: Mapping[str, str]) -> Expressions:
    return {
        name: f"count(if({condition}, 1, NULL))" for name, condition in codes.items()
    }


def count_by_day(log: DataFrame, codes: Mapping[str, str] | None = None) -> DataFrame:
    """Count total ``events`` and the events matching each code, per user and non-null ``day``."""
    counts = {"events": "count(*)"} | code_counts(codes or {})
    return log.filter("day IS NOT NULL").groupBy("user_id", "day").agg(*columns(counts))


def count_logs_by_day(
    logs: Mapping[str, DataFrame], codes: Mapping[str, str] | None = None
) -> DataFrame:
    """Union the logs and compute each ``<log>_count`` and ``<code>_count`` per user and day."""
    tagged = union_all(
        log.selectExpr("*", f"{i} AS log") for i, log in enumerate(logs.values())
    )
    conditions = {name: f"log = {i}" for i, name in enumerate(logs)} | dict(codes or {})
    return count_by_day(tagged, apply_name_template("{}_count", conditions)).drop(
        "events"
    )


def key_by_author(activity: DataFrame) -> DataFrame:
    """Rekey the activity log so that ``user_id`` is the video's author, dropping null authors."""
    return (
        activity.filter("author_id IS NOT NULL")
        .drop("user_id")
        .withColumnRenamed("author_id", "user_id")
    )


def get_active_users(log: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Return the (snapshot, user) pairs that have rows in the log."""
    first_days = (
        within(log, slices).groupBy("user_id").agg(*columns({"day": "min(day)"}))
    )
    return explode_slices(first_days, slices).select(*SNAPSHOT_USER)


def with_history(
    daily: DataFrame,
    keys: Sequence[str] = ("user_id",),
    counts: Sequence[str] = (),
    partitions: int = 1,
) -> DataFrame:
    """Add per-key lag and cumulative window columns to rows of ``day`` and ``events``.

    No window looks ahead, so the columns are computed once and are valid for every snapshot. Spark
    prunes the columns that no feature uses, along with their sorts. ``partitions`` is a count as
    returned by ``estimate_partitions``.

    - ``gap``, ``change``: the difference in ``day`` and ``events`` from the previous active day
    - ``<count>_if_any``, for ``events`` and each of ``counts``: the count, or null if it is 0
    - ``<count>_offset``, ``change_offset``: the value minus the first value in its series
    - ``like_days``: the running count of days with the same event count as this day
    - ``ties``, ``mean_of_ties``: the number and mean of the distinct event counts that have reached
      this ``like_days`` frequency so far
    """

    def build_running_window(*extra_keys: str) -> str:
        partition_cols = ", ".join([*keys, *extra_keys])
        return f"OVER (PARTITION BY {partition_cols} ORDER BY day ROWS UNBOUNDED PRECEDING)"

    lag_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    change = f"events - lag(events) {lag_window}"
    first_change = f"nth_value(events, 2) {build_running_window()} - first(events) {build_running_window()}"
    count_cols = ("events", *counts)
    history_exprs = {
        "gap": f"day - lag(day) {lag_window}",
        "change": change,
        "change_offset": f"double({change} - ({first_change}))",
        "like_days": f"count(*) {build_running_window('events')}",
    }
    for name in count_cols:
        history_exprs[f"{name}_offset"] = (
            f"double({name}_if_any - first({name}_if_any) IGNORE NULLS {build_running_window()})"
        )
    tie_exprs = {
        "ties": f"count(*) {build_running_window('like_days')}",
        "mean_of_ties": f"avg(events) {build_running_window('like_days')}",
    }
    # Shuffle the narrow daily rows even if no window needs it: partial aggregation would produce
    # much wider rows while barely reducing the row count.
    by_key = (
        daily.repartition(partitions, *keys)
        if partitions > 1
        else daily.repartition(*keys)
    )
    return (
        by_key.selectExpr(
            "*", *(f"if({c} > 0, {c}, NULL) AS {c}_if_any" for c in count_cols)
        )
        .selectExpr("*", *to_select_exprs(history_exprs))
        .selectExpr("*", *to_select_exprs(tie_exprs))
    )


def summarize_days(
    history: DataFrame, features: Expressions, keys: Sequence[str] = SNAPSHOT_USER
) -> DataFrame:
    """Aggregate ``with_history`` output that has an ``end_day`` column to one row per key.

    Feature expressions may also use ``age`` (1 on ``end_day``, 2 on the day before and so on)
    and ``peak_day`` (the key's most active day).
    """
    derived = {
        "age": "end_day + 1 - day",
        "peak_day": f"{PEAK_DAY} OVER (PARTITION BY {', '.join(keys)})",
    }
    return (
        history.selectExpr("*", *to_select_exprs(derived))
        .groupBy(*keys)
        .agg(*columns(features))
    )


def summarize_log(
    log: DataFrame,
    slices: Sequence[Slice],
    features: Expressions,
    codes: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Compute ``features`` per snapshot and active user in a single scan of the log.

    Rows are exploded per snapshot only after the last shuffle, just before the aggregation. The
    result is partitioned by user; ``partitions`` defaults to an estimate from the log's row count.
    """
    daily = count_by_day(within(log, slices), codes)
    return summarize_user_days(
        daily, slices, features, partitions or estimate_slice_partitions(log, slices)
    )


def checkpoint_user_days(
    log: DataFrame, timeline: Timeline, codes: Mapping[str, str] | None = None
) -> DataFrame:
    """Checkpoint the ``count_by_day`` output so that bounds, labels and features share one scan."""
    return checkpoint_to_shared_storage(
        count_by_day(log.filter(timeline.holds()), codes)
    )


def summarize_user_days(
    daily: DataFrame,
    slices: Sequence[Slice],
    features: Expressions,
    partitions: int | None = None,
) -> DataFrame:
    """Like ``summarize_log``, but for a log that is already aggregated to daily counts."""
    counts = [
        name for name in daily.columns if name not in ("user_id", "day", "events")
    ]
    row_weight = 1 + len(features) // _FEATURES_PER_ROW
    partitions = partitions or estimate_slice_partitions(daily, slices, row_weight)
    history = with_history(daily, counts=counts, partitions=partitions)
    return summarize_days(explode_slices(history, slices), features)


def summarize_logs(
    logs: Mapping[str, DataFrame],
    slices: Mapping[str, Sequence[Slice]],
    features: Expressions,
) -> DataFrame:
    """Like ``summarize_log``, but for several logs in one aggregation, keyed by ``log_name``."""
    daily = union_logs(
        {name: count_by_day(within(log, slices[name])) for name, log in logs.items()}
    )
    partitions = max(
        estimate_slice_partitions(log, slices[name]) for name, log in logs.items()
    )
    history = with_history(daily, ("user_id", "log_name"), partitions=partitions)
    history = explode_slices_by_log(history, slices)
    return summarize_days(history, features, ("snapshot_id", "log_name", "user_id"))


def day_histogram(log: DataFrame, days: Slice) -> DataFrame:
    """Build ``events_by_day``, an array of daily event counts, for each user active in ``days``.

    This fixed-size array is all that the day features need for a user, so incremental jobs use it
    as their state.
    """
    counts = code_counts(
        {str(d): f"day = {d}" for d in range(days.first_day, days.last_day + 1)}
    )
    histogram = columns({"events_by_day": f"array({', '.join(counts.values())})"})
    return log.filter(days.holds()).groupBy("user_id").agg(*histogram)


def explode_histograms(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode histograms starting on day 1 into one ``events`` row per key and active ``day``."""
    return (
        histograms.selectExpr(*keys, "posexplode(events_by_day) AS (position, events)")
        .filter("events > 0")
        .selectExpr(*keys, f"position + {FIRST_DAY} AS day", "events")
    )
