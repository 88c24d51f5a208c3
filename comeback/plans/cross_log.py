"""Cross-log features, with one row per snapshot and registered user.

A feature defaults to 0 if the user has no rows for one of its operands. Received actions are
counted only for authors who also have activity of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.functions import cross_features as cross
from comeback.functions import day_features as days
from comeback.functions.expressions import (
    Expressions,
    apply_name_template,
    to_select_exprs,
)
from comeback.functions.lookback import (
    FOUR_WINDOWS,
    SEVEN_WINDOWS,
    FULL_WINDOW,
    Lookback,
)
from comeback.operators.daily import ALL_CODES, key_by_author, summarize_log
from comeback.operators.families import volume_features, count_watched_videos
from comeback.operators.joining import (
    PackedFeatures,
    join_families,
    join_received,
    zero_filled,
)
from comeback.operators.signups import account_profile
from comeback.plans.inputs import read_log_with_slices, read_logs_with_slices
from comeback.sources.schemas import EVENT_LOGS
from comeback.sources.tables import read_log
from comeback.timeline import DEFAULT_TIMELINE, SNAPSHOT_USER, Timeline


def _join_account_features(
    features: Expressions, accounts: DataFrame, *families: DataFrame | PackedFeatures
) -> DataFrame:
    joined_df = join_families(accounts, *families)
    return joined_df.selectExpr(*SNAPSHOT_USER, *to_select_exprs(zero_filled(features)))


def _build_cross_log_features(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline,
    watched_windows: Sequence[Lookback],
    features: Expressions,
) -> DataFrame:
    logs, slices = read_logs_with_slices(spark, data_dir, timeline)
    launch_df, video_df, activity_df = (
        summarize_log(
            logs[name],
            slices[name],
            volume_features(name, SEVEN_WINDOWS)
            | apply_name_template(f"{name}_{{}}", days.recency_features()),
        )
        for name in EVENT_LOGS
    )
    watched_df = count_watched_videos(
        logs["activity"], slices["activity"], watched_windows
    )
    accounts_df = account_profile(logs["register"], slices["register"])
    return _join_account_features(
        features,
        accounts_df,
        launch_df,
        video_df,
        join_received(activity_df, watched_df),
    )


def _load_accounts(spark: SparkSession, data_dir: str, timeline: Timeline) -> DataFrame:
    return account_profile(*read_log_with_slices(spark, data_dir, timeline, "register"))


def cross_table_features(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute videos per launch, days since sign-up, watched-to-created ratios and daily rates."""
    return _build_cross_log_features(
        spark, data_dir, timeline, FOUR_WINDOWS, cross.cross_features()
    )


def cross_ratios_extended(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute activity per launch, recent and older launch shares, and watched-to-created ratios.

    The watched-to-created ratios cover the windows that ``cross_table_features`` omits.
    """
    windows = [window for window in SEVEN_WINDOWS if window not in FOUR_WINDOWS]
    features = cross.launch_ratios() | cross.watched_per_created(windows)
    return _build_cross_log_features(spark, data_dir, timeline, windows, features)


def launch_once_rule(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Flag users who signed up over a week ago and launched the app exactly once."""
    count_exprs = apply_name_template(
        "launch_total_count_{}", days.trailing_counts([FULL_WINDOW])
    )
    launch_counts_df = summarize_log(
        read_log(spark, data_dir, "launch"), timeline.feature_slices, count_exprs
    )
    passthrough_exprs = {
        name: name for name in ("launch_total_count_all", "register_rest_day")
    }
    features = passthrough_exprs | cross.launched_only_once("launch_total_count_all")
    return _join_account_features(
        features, _load_accounts(spark, data_dir, timeline), launch_counts_df
    )


def per_day_means(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute performed and received actions of each type per day of account age."""
    activity_df = read_log(spark, data_dir, "activity")
    slices = timeline.feature_slices
    performed_aggs = {code: f"sum({code})" for code in ALL_CODES}
    received_aggs = {"get_activity": "sum(events)"} | apply_name_template(
        "get_{}", performed_aggs
    )
    action_counts = join_received(
        summarize_log(activity_df, slices, performed_aggs, ALL_CODES),
        summarize_log(key_by_author(activity_df), slices, received_aggs, ALL_CODES),
    )
    mean_exprs = {
        f"mean_{name}_count": cross.per_day(name)
        for name in performed_aggs | received_aggs
    }
    features = {"divisor_day": "divisor_day"} | mean_exprs
    return _join_account_features(
        features, _load_accounts(spark, data_dir, timeline), action_counts
    )
