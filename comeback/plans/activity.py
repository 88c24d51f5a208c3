"""Feature jobs for user actions, video and author interactions, and actions authors receive.

Unless noted otherwise, each job returns one row per snapshot and user with activity in it.
Lookback windows are measured from the activity log's last observed day in the snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.functions import day_features as days
from comeback.functions.expressions import Expressions, columns, apply_name_template
from comeback.functions.lookback import FOUR_WINDOWS, SEVEN_WINDOWS, FULL_WINDOW
from comeback.functions.statistics import RANGE_AND_SHAPE_STATS
from comeback.operators import families
from comeback.operators.daily import (
    ACTION_CODES,
    ALL_CODES,
    COMMON_ACTION_CODES,
    COMMON_CODES,
    PAGE_CODES,
    get_active_users,
    key_by_author,
    count_by_day,
    checkpoint_user_days,
    summarize_log,
)
from comeback.operators.entities import (
    count_distinct,
    repeat_stats,
    summarize_repeats_by_window,
)
from comeback.operators.joining import attach
from comeback.operators.skew import repartition_by_key
from comeback.operators.slicing import (
    get_day_counts,
    estimate_slice_partitions,
    explode_slices,
    union_all,
    within,
)
from comeback.plans.inputs import read_log_with_slices
from comeback.sources.tables import read_log, read_stored_day_counts
from comeback.timeline import DEFAULT_TIMELINE, SNAPSHOT_USER, Timeline

ENTITIES = ("video", "author")


def _summarize_activity(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline,
    features: Expressions,
    codes: Mapping[str, str],
) -> DataFrame:
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    return summarize_log(activity, slices, features, codes)


def activity_trend_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute statistics of the change in action count between consecutive active days."""
    features = apply_name_template("activity_count_diff_{}", days.trend_stats())
    return summarize_log(
        read_log(spark, data_dir, "activity"), timeline.feature_slices, features
    )


def activity_page_mix(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the count and share of a user's actions on each page, per window."""
    features = days.code_distributions(PAGE_CODES, FOUR_WINDOWS)
    return _summarize_activity(spark, data_dir, timeline, features, PAGE_CODES)


def activity_action_mix(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute the count and share of a user's plays, likes, follows and shares, per window."""
    features = days.code_distributions(COMMON_ACTION_CODES, FOUR_WINDOWS)
    return _summarize_activity(spark, data_dir, timeline, features, COMMON_ACTION_CODES)


def page_daily_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute daily count statistics per page, over the days the user was active on that page."""
    features = families.code_volume_features(PAGE_CODES)
    activity = read_log(spark, data_dir, "activity")
    return summarize_log(activity, timeline.feature_slices, features, PAGE_CODES)


def action_daily_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute daily count statistics per action type, over the days the user took that action."""
    features = families.code_volume_features(ACTION_CODES)
    activity = read_log(spark, data_dir, "activity")
    return summarize_log(activity, timeline.feature_slices, features, ACTION_CODES)


def repeat_video_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Summarize a user's action counts per video in each window; ``last`` uses the highest ID."""
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    return families.build_repeat_features(activity, "video", slices)


def repeat_author_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Summarize a user's action counts per author in each window; ``last`` uses the highest ID."""
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    return families.build_repeat_features(activity, "author", slices)


def repeat_shape_stats(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Summarize a user's repeat count distribution, one row per entity type and non-empty window."""
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    stats = repeat_stats()
    features = {"entity_count": stats["count"]} | apply_name_template(
        "repeat_{}", stats, RANGE_AND_SHAPE_STATS
    )

    def summarize_entity(entity: str) -> DataFrame:
        id_col = f"{entity}_id"
        summary = summarize_repeats_by_window(
            activity, id_col, slices, SEVEN_WINDOWS, features
        )
        return summary.select(
            *SNAPSHOT_USER, F.lit(entity).alias("entity"), "window_name", *features
        )

    return union_all(map(summarize_entity, ENTITIES))


def distinct_watch_counts(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute exact distinct counts of videos and authors a user interacted with, per window."""
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    video_counts, author_counts = (
        count_distinct(
            activity, f"{entity}_id", slices, SEVEN_WINDOWS, f"watch_{entity}_count"
        )
        for entity in ENTITIES
    )
    return attach(video_counts, author_counts)


def author_video_count(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count videos that received any action per snapshot and author, including inactive authors."""
    return families.count_watched_videos(
        *read_log_with_slices(spark, data_dir, timeline, "activity")
    )


def author_received_mix(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute counts and shares of the actions on an active user's videos, by action type and page.

    Counts are 0 and shares are null for windows in which the user received no actions.
    """
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    received_features = families.build_received_features(activity, slices)
    count_cols = [column for column in received_features.columns if "_count_" in column]
    return attach(get_active_users(activity, slices), received_features).fillna(
        0, count_cols
    )


def category_mix_extended(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute page and action distributions for active users.

    Returns one row per snapshot, user, side (``own`` or ``received``) and non-empty window.
    """
    activity, slices = read_log_with_slices(spark, data_dir, timeline, "activity")
    actions_by_side = {"own": activity, "received": key_by_author(activity)}
    user_days = union_all(
        count_by_day(within(actions, slices), ALL_CODES).withColumn("side", F.lit(side))
        for side, actions in actions_by_side.items()
    )
    user_days = repartition_by_key(
        user_days, ["user_id"], estimate_slice_partitions(activity, slices)
    ).selectExpr(
        "*",
        "min(if(side = 'own', day, NULL)) OVER (PARTITION BY user_id) AS acts_since",
    )
    window_lengths = {
        w: timeline.last_day if w == FULL_WINDOW else w for w in SEVEN_WINDOWS
    }
    window_structs = ", ".join(
        f"('{w}' AS window_name, {n} AS length)" for w, n in window_lengths.items()
    )
    features = days.code_distribution(PAGE_CODES, FULL_WINDOW) | days.code_distribution(
        ACTION_CODES, FULL_WINDOW
    )
    return (
        explode_slices(user_days, slices)
        .filter("acts_since <= end_day")
        .selectExpr("*", f"inline(array({window_structs}))")
        .filter("end_day - day < length")
        .groupBy(*SNAPSHOT_USER, "side", "window_name")
        .agg(*columns({"total_count": "sum(events)"} | features))
    )


def activity_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Build the full activity feature family. Unlike in the matrix, nulls are not zero-filled."""
    activity = read_log(spark, data_dir, "activity")
    user_days = checkpoint_user_days(activity, timeline, COMMON_CODES)
    slices = get_day_counts(
        {"activity": user_days}, timeline, read_stored_day_counts(spark, data_dir)
    )
    return families.build_activity_features(
        activity, user_days, slices["activity"]
    ).unpack()
