"""Approximate distinct counts using HyperLogLog sketches, for when exact counts are too costly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.functions.expressions import columns, to_select_exprs, stack
from comeback.functions.sketches import estimate_cardinality, hll_sketch
from comeback.operators.quality import aggregate_with_empty_groups
from comeback.operators.slicing import union_all
from comeback.sources.files import output_folder
from comeback.sources.schemas import EVENT_LOGS
from comeback.sources.tables import get_log_paths, read_log, read_logs
from comeback.sources.versions import fingerprint, publish_table
from comeback.timeline import DEFAULT_TIMELINE, FIRST_DAY, SNAPSHOT_USER, Timeline

# Standard error is 1.6% for a per-user sketch (at most 4 kB) and 0.8% for a daily sketch (16 kB).
USER_PRECISION = 12
DAY_PRECISION = 14


def approx_watch_counts(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count actions exactly and estimate distinct videos and authors, per snapshot and user.

    This needs a single shuffle of one row per user; an exact count shuffles every user-video pair.
    """
    agg_exprs, snapshot_rows = {}, []
    for snapshot in timeline.feature_slices:
        snapshot_id = snapshot.snapshot_id
        agg_exprs[f"rows_{snapshot_id}"] = f"count_if({snapshot.holds()})"
        row_exprs = {
            "snapshot_id": f"{snapshot_id}L",
            "activity_count": f"rows_{snapshot_id}",
        }
        for entity in ("video", "author"):
            id_expr = f"if({snapshot.holds()}, {entity}_id, NULL)"
            agg_exprs[f"{entity}_{snapshot_id}"] = hll_sketch(id_expr, USER_PRECISION)
            row_exprs[f"watch_{entity}_count"] = estimate_cardinality(
                f"{entity}_{snapshot_id}"
            )
        snapshot_rows.append(row_exprs)
    return (
        read_log(spark, data_dir, "activity")
        .filter(timeline.holds())
        .groupBy("user_id")
        .agg(*columns(agg_exprs))
        .selectExpr("user_id", stack(snapshot_rows))
        .filter("activity_count > 0")
        .select(
            *SNAPSHOT_USER, "activity_count", "watch_video_count", "watch_author_count"
        )
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Estimate daily, weekly and cumulative active users from one stored sketch per day."""
    logs = read_logs(spark, data_dir, EVENT_LOGS)
    daily_sketches_df = (
        union_all(log_df.select("user_id", "day") for log_df in logs.values())
        .filter(timeline.holds())
        .groupBy("day")
        .agg(*columns({"users": hll_sketch("user_id", DAY_PRECISION)}))
    )
    stored_sketches_df = publish_table(
        daily_sketches_df,
        f"{output_folder(spark, output_dir, 'active-users')}/daily_sketches",
        fingerprint(spark, get_log_paths(spark, data_dir, EVENT_LOGS), timeline),
    )
    windows = {"users_1": 1, "users_7": 7, "users_all": timeline.last_day}
    merged_df = aggregate_with_empty_groups(
        stored_sketches_df.selectExpr(
            "day AS seen_on",
            "users",
            f"explode(sequence(day, {timeline.last_day})) AS day",
        ),
        [{"day": day} for day in range(FIRST_DAY, timeline.last_day + 1)],
        {
            name: f"hll_union_agg(if(day - seen_on < {window_days}, users, NULL), true)"
            for name, window_days in windows.items()
        },
    )
    return merged_df.selectExpr(
        "day", *to_select_exprs({name: estimate_cardinality(name) for name in windows})
    )
