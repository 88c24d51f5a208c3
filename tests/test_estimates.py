"""Tests that approximate distinct counts are close to exact counts and unaffected by duplicates."""

import random

import pytest

from comeback.plans import estimates, estimates_sql
from tests.support import collect_by_key, run_sql, write_tables


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "sql", "exact_columns"),
    [
        (
            estimates.approx_watch_counts,
            estimates_sql.EXACT_WATCH_COUNTS_SQL,
            ["snapshot_id", "user_id", "activity_count"],
        ),
        (estimates.approx_active_users, estimates_sql.EXACT_ACTIVE_USERS_SQL, ["day"]),
    ],
    ids=["watch counts", "active users"],
)
def test_estimates_are_within_five_percent(
    spark, request, job, sql, exact_columns, tables
):
    data_dir = request.getfixturevalue(tables)
    estimated = (
        job(spark, data_dir).toArrow().to_pandas().set_index(exact_columns).sort_index()
    )
    exact = run_sql(sql, data_dir).to_pandas().set_index(exact_columns).sort_index()
    assert list(estimated.index) == list(exact.index)
    assert (abs(estimated.values - exact.values) <= (0.05 * exact.values).clip(2)).all()
    assert ((estimated.values == 0) == (exact.values == 0)).all()


def test_estimates_are_independent_of_duplicates_and_row_order(spark, tmp_path):
    rows = [(1, 5, 0, video, video // 2, 0) for video in range(20_000)]
    rows += [(user, 6, 0, 1, 1, 0) for user in range(2, 6_000)]
    empty_logs = {"launch_log": [], "video_log": []}
    baseline_dir = write_tables(tmp_path / "once", activity_log=rows, **empty_logs)
    duplicated_dir = write_tables(tmp_path / "twice", **empty_logs)
    shuffled_dir = write_tables(
        tmp_path, activity_log=random.Random(1).sample(rows * 2, len(rows) * 2)
    )
    repartitioned_df = spark.read.parquet(
        f"{shuffled_dir}/activity_log.parquet"
    ).repartition(4)
    repartitioned_df.write.parquet(f"{duplicated_dir}/activity_log.parquet")

    def collect_estimates(data_dir):
        watch_counts_df = estimates.approx_watch_counts(spark, data_dir).where(
            "user_id = 1"
        )
        active_users_df = estimates.approx_active_users(spark, data_dir)
        return collect_by_key(
            watch_counts_df.drop("activity_count"), "snapshot_id"
        ), collect_by_key(active_users_df, "day")

    watch_counts, active_users = collect_estimates(baseline_dir)
    assert (watch_counts, active_users) == collect_estimates(duplicated_dir)
    assert watch_counts[1].watch_video_count == pytest.approx(20_000, rel=0.05)
    assert active_users[6].users_1 == pytest.approx(6_000, rel=0.03)
