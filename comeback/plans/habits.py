"""Frequency, recency and regularity features for app launches, video creation and video activity.

Unless noted otherwise, each job returns one row per snapshot, ``log_name`` and user with events in
that log and snapshot. Ages and windows are relative to the log's last day in the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.functions import day_features as days
from comeback.functions.expressions import Expressions, apply_name_template
from comeback.functions.lookback import SEVEN_WINDOWS, Lookback
from comeback.functions.statistics import RANGE_AND_SHAPE_STATS, SHAPE_STATS
from comeback.operators.daily import ALL_CODES, count_logs_by_day, summarize_logs
from comeback.operators.families import build_launch_features, build_video_features
from comeback.plans.inputs import read_log_with_slices, read_logs_with_slices
from comeback.sources.schemas import EVENT_LOGS
from comeback.sources.tables import read_logs
from comeback.timeline import DEFAULT_TIMELINE, Timeline


def _summarize_event_logs(
    spark: SparkSession, data_dir: str, timeline: Timeline, features: Expressions
) -> DataFrame:
    return summarize_logs(
        *read_logs_with_slices(spark, data_dir, timeline, EVENT_LOGS), features
    )


def _summarize_event_logs_without_age(
    spark: SparkSession, data_dir: str, timeline: Timeline, features: Expressions
) -> DataFrame:
    """Aggregate features that do not depend on the log's last day.

    This saves a scan compared with ``_summarize_event_logs``.
    """
    logs = read_logs(spark, data_dir, EVENT_LOGS)
    return summarize_logs(logs, dict.fromkeys(logs, timeline.feature_slices), features)


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by log, page and action per user and day, including days outside the timeline."""
    return count_logs_by_day(read_logs(spark, data_dir, EVENT_LOGS), ALL_CODES)


def trailing_counts(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    windows: Sequence[Lookback] = SEVEN_WINDOWS,
) -> DataFrame:
    """Count events in each lookback window."""
    features = apply_name_template("total_count_{}", days.trailing_counts(windows))
    return _summarize_event_logs(spark, data_dir, timeline, features)


def decayed_counts(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = DEFAULT_TIMELINE,
    windows: Sequence[Lookback] = SEVEN_WINDOWS,
) -> DataFrame:
    """Count events with time decay: 1/age over the full snapshot, 1/age^2 in N-day windows."""
    return _summarize_event_logs(
        spark,
        data_dir,
        timeline,
        apply_name_template("decay_{}", days.decayed_counts(windows)),
    )


def event_gap_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute statistics of the days between consecutive events; same-day events have a gap of 0."""
    features = {"gap_count": "sum(events) - 1"} | apply_name_template(
        "day_diff_{}", days.event_gap_stats()
    )
    return _summarize_event_logs_without_age(spark, data_dir, timeline, features)


def active_day_gap_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute statistics of the gaps between consecutive active days."""
    features = {"gap_count": "count(gap)"} | apply_name_template(
        "day_diff_{}", days.pause_stats()
    )
    return _summarize_event_logs_without_age(spark, data_dir, timeline, features)


def recency_span(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the first and last active day, the log's last day, and the days since last activity."""
    features = {
        "first_day": days.FIRST_ACTIVE_DAY,
        "last_day": days.LAST_ACTIVE_DAY,
        "end_day": "max(end_day)",
        "rest_day": days.DAYS_SINCE_LAST_ACTIVE,
    }
    return _summarize_event_logs(spark, data_dir, timeline, features)


def daily_count_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute statistics of the event count per active day."""
    features = {"active_days": days.ACTIVE_DAYS} | apply_name_template(
        "count_{}", days.volume_stats()
    )
    return _summarize_event_logs_without_age(spark, data_dir, timeline, features)


def daily_count_mode(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Find the modes of the daily event count; return their mean, count and frequency in days."""
    features = {
        "day_mode": days.MEAN_OF_MODES,
        "mode_count": days.MODE_COUNT,
        "mode_days": days.MODE_DAYS,
    }
    return _summarize_event_logs_without_age(spark, data_dir, timeline, features)


def peak_day(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return the peak day (latest on ties), its event count and its offset from the log's end."""
    features = {
        "most_day": days.PEAK_DAY,
        "most_day_count": "max(events)",
        "most_day_sub_end_day": days.PEAK_DAY_FROM_END,
    }
    return _summarize_event_logs(spark, data_dir, timeline, features)


def active_day_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute day-number statistics in each snapshot, over events and over distinct active days."""
    per_event_stats = apply_name_template(
        "day_{}", days.event_day_stats(), RANGE_AND_SHAPE_STATS
    )
    per_day_stats = apply_name_template(
        "day_unique_{}", days.active_day_stats(), SHAPE_STATS
    )
    return _summarize_event_logs_without_age(
        spark, data_dir, timeline, per_event_stats | per_day_stats
    )


def launch_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build all launch features, with one row per snapshot and user who launched the app."""
    return build_launch_features(
        *read_log_with_slices(spark, data_dir, timeline, "launch")
    )


def video_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build all video creation features, with one row per snapshot and user who created a video."""
    return build_video_features(
        *read_log_with_slices(spark, data_dir, timeline, "video")
    )
