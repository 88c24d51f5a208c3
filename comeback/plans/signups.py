"""Features derived from the sign-up log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.signups import (
    one_hot_signups,
    signup_profile,
    with_device_popularity,
)
from comeback.operators.slicing import explode_slices
from comeback.plans.inputs import read_log_with_slices
from comeback.sources.tables import read_log
from comeback.timeline import DEFAULT_TIMELINE, SNAPSHOT_USER, Timeline


def register_profile(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Compute account age, channel indicators and device frequency per snapshot and user."""
    return signup_profile(*read_log_with_slices(spark, data_dir, timeline, "register"))


def device_popularity(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Return each snapshot's sign-ups with their device type's count and share in that snapshot.

    Frequency encoding turns the device code, which has thousands of categories, into a numeric feature.
    """
    register_df, slices = read_log_with_slices(spark, data_dir, timeline, "register")
    return with_device_popularity(
        explode_slices(register_df, slices), register_df, slices
    ).selectExpr(
        *SNAPSHOT_USER,
        "day AS register_day",
        "device_type",
        "device_type_count",
        "device_type_count_rate",
    )


def register_onehot(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """One-hot encode sign-up channel and device count in sparse form, using the observed values."""
    return one_hot_signups(
        read_log(spark, data_dir, "register"), timeline.feature_slices
    )
