"""DuckDB reference queries for the streaming jobs' expected output once all rows have arrived."""

from comeback.plans.common_sql import COMMON_ACTIONS, PAGES, comma_join, statement


def _conditional_counts_sql(filters: dict[str, str]) -> str:
    return comma_join(
        f"count(*) FILTER ({expr}) AS {name}_count" for name, expr in filters.items()
    )


LINES_PER_FILE_SQL = statement("""
    SELECT file_name, log_name, count(*) FILTER (status = 'ok') AS good_lines,
        count(*) FILTER (status <> 'ok') AS bad_lines, count(DISTINCT user_id) AS user_count,
        min(day) AS first_day, max(day) AS last_day
    FROM parsed_lines GROUP BY 1, 2""")

SLICE_DAYS_SQL = statement("""
    SELECT snapshot_id, role, activity_day, count(*) AS row_count,
        count(DISTINCT user_id) AS user_count
    FROM activity_log JOIN slices ON activity_day BETWEEN first_day AND last_day
    GROUP BY 1, 2, 3""")

DAILY_ACTIVITY_SQL = f"""
    SELECT user_id, activity_day, count(*) AS activity_count, {_conditional_counts_sql(PAGES | COMMON_ACTIONS)}
    FROM activity_log WHERE activity_day IS NOT NULL GROUP BY 1, 2"""

LAUNCH_RECENCY_SQL = statement("""
    SELECT user_id, sum(n)::BIGINT AS launch_count, count(*) AS active_days, min(day) AS first_day,
        max(day) AS last_day, max(gap) AS max_gap, last(gap ORDER BY day) AS last_gap,
        last(day ORDER BY n, day) AS most_launch_day
    FROM snapshot_days WHERE snapshot_id = 4 AND log_name = 'launch' GROUP BY 1""")

CURRENT_LABELS_SQL = statement("""
    SELECT snapshot_id, user_id, first_active_day, label
    FROM labelled_accounts WHERE snapshot_id < 4""")

AUTHOR_TOTALS_SQL = f"""
    SELECT author_id, count(*) AS received_count, count(DISTINCT video_id) AS video_count,
        {_conditional_counts_sql(COMMON_ACTIONS | PAGES)}
    FROM activity_log WHERE author_id IS NOT NULL AND activity_day BETWEEN 1 AND 30 GROUP BY 1"""
