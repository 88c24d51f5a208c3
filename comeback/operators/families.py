"""Feature families built from the event logs, each with one row per snapshot and user in the log.

A statistic is null if the user has too few rows; nulls are only zero-filled in the feature matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from comeback.functions import day_features as days
from comeback.functions.expressions import Expressions, apply_name_template
from comeback.functions.lookback import FOUR_WINDOWS, SEVEN_WINDOWS, Lookback
from comeback.operators.daily import (
    COMMON_ACTION_CODES,
    COMMON_CODES,
    PAGE_CODES,
    key_by_author,
    summarize_log,
    summarize_user_days,
)
from comeback.operators.entities import (
    count_distinct,
    repeat_features,
    summarize_repeats,
)
from comeback.operators.joining import PackedFeatures, join_received, joining_partitions
from comeback.operators.skew import estimate_partitions
from comeback.operators.slicing import within
from comeback.timeline import Slice

REPEAT_STATS = ("max", "min", "mean", "std", "last")


def volume_features(log_name: str, windows: Sequence[Lookback]) -> Expressions:
    """Return expressions for the raw and time-decayed event counts in each window."""
    counts = apply_name_template(
        f"{log_name}_total_count_{{}}", days.trailing_counts(windows)
    )
    return counts | apply_name_template(
        f"{log_name}_decay_{{}}", days.decayed_counts(windows)
    )


def peak_features(log_name: str) -> Expressions:
    return {
        f"most_{log_name}_day": days.PEAK_DAY,
        f"most_{log_name}_day_sub_end_day": days.PEAK_DAY_FROM_END,
    }


def code_volume_features(codes: Iterable[str], infix: str = "daily") -> Expressions:
    """Return expressions for each code's daily count stats, as ``<code>_<infix>_<statistic>``."""
    return {
        column: expr
        for code in codes
        for column, expr in apply_name_template(
            f"{code}_{infix}_{{}}", days.volume_stats(code)
        ).items()
    }


def _engagement_features(
    log_name: str, windows: Sequence[Lookback], gap_stats: Expressions
) -> Expressions:
    return (
        volume_features(log_name, windows)
        | apply_name_template(f"{log_name}_day_diff_{{}}", gap_stats)
        | apply_name_template(f"{log_name}_{{}}", days.recency_features())
        | apply_name_template(f"{log_name}_count_{{}}", days.volume_stats())
        | peak_features(log_name)
    )


def build_launch_features(launch: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Build 34 features for the frequency, recency and regularity of a user's app launches."""
    features = _engagement_features("launch", SEVEN_WINDOWS, days.event_gap_stats())
    return summarize_log(
        launch, slices, features | {"launch_day_mode": days.MEAN_OF_MODES}
    )


def build_video_features(video: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Build 41 video creation features: the same as for launches, plus gaps between active days."""
    features = (
        _engagement_features("video", SEVEN_WINDOWS, days.event_gap_stats())
        | {"video_day_mode": days.MEAN_OF_MODES}
        | apply_name_template("video_day_unique_diff_{}", days.pause_stats())
    )
    return summarize_log(video, slices, features)


def build_repeat_features(
    activity: DataFrame,
    entity: str,
    slices: Sequence[Slice],
    partitions: int | None = None,
) -> DataFrame:
    """Build 20 features for a user's repeat interactions with the same ``video`` or ``author``."""
    features = repeat_features(f"repeat_{entity}", FOUR_WINDOWS, REPEAT_STATS)
    return summarize_repeats(
        activity, f"{entity}_id", slices, FOUR_WINDOWS, features, partitions
    )


def count_watched_videos(
    activity: DataFrame,
    slices: Sequence[Slice],
    windows: Sequence[Lookback] = FOUR_WINDOWS,
    partitions: int | None = None,
) -> DataFrame:
    """Count the distinct videos that received any action, per snapshot, author and window."""
    received_actions = key_by_author(activity)
    return count_distinct(
        received_actions, "video_id", slices, windows, "author_video_count", partitions
    )


def build_received_features(
    activity: DataFrame, slices: Sequence[Slice], partitions: int | None = None
) -> DataFrame:
    """Build 76 features per snapshot and author for received actions, by action type and page."""
    name_template = "author_get_{code}_{measure}_{window}"
    features = (
        apply_name_template(
            "author_get_activity_count_{}", days.trailing_counts(FOUR_WINDOWS)
        )
        | days.code_distributions(COMMON_ACTION_CODES, FOUR_WINDOWS, name_template)
        | days.code_distributions(PAGE_CODES, FOUR_WINDOWS, name_template)
    )
    return summarize_log(
        key_by_author(activity), slices, features, COMMON_CODES, partitions
    )


def build_activity_features(
    activity: DataFrame,
    user_days: DataFrame,
    slices: Sequence[Slice],
    partitions: int | None = None,
) -> PackedFeatures:
    """Build 289 features for a user's own actions and the actions their videos receive.

    ``user_days`` is the same log aggregated to daily counts with ``COMMON_CODES``. Authors with no
    actions of their own have no row, so the actions they receive are not counted.
    """
    user_exprs = (
        _engagement_features("activity", FOUR_WINDOWS, days.pause_stats())
        | apply_name_template("activity_count_diff_{}", days.trend_stats())
        | days.code_distributions(PAGE_CODES, FOUR_WINDOWS)
        | days.code_distributions(COMMON_ACTION_CODES, FOUR_WINDOWS)
        | code_volume_features(COMMON_CODES)
    )
    # Count the log itself: the slices' row counts may come from the much smaller user_days.
    partitions = partitions or estimate_partitions(
        activity.sparkSession, within(activity, slices).count()
    )
    user_features = PackedFeatures.of(
        summarize_user_days(user_days, slices, user_exprs)
    )
    user_features = user_features.divided(joining_partitions(partitions)).join(
        build_repeat_features(activity, "video", slices, partitions),
        build_repeat_features(activity, "author", slices, partitions),
    )
    video_counts = count_watched_videos(activity, slices, partitions=partitions)
    return join_received(
        user_features,
        video_counts,
        build_received_features(activity, slices, partitions),
    )
