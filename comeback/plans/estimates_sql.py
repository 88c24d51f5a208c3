"""DuckDB reference queries for the exact counts that the HyperLogLog sketches approximate."""

from comeback.plans.common_sql import statement

EXACT_WATCH_COUNTS_SQL = statement("""
    SELECT snapshot_id, user_id, count(*) AS activity_count,
        count(DISTINCT video_id) AS watch_video_count,
        count(DISTINCT author_id) AS watch_author_count
    FROM snapshot_actions GROUP BY 1, 2""")

EXACT_ACTIVE_USERS_SQL = statement("""
    SELECT today::INT AS day, count(DISTINCT user_id) FILTER (e.day = today) AS users_1,
        count(DISTINCT user_id) FILTER (e.day > today - 7) AS users_7,
        count(DISTINCT user_id) AS users_all
    FROM range(1, 31) days(today) LEFT JOIN event_rows e ON e.day BETWEEN 1 AND today
    GROUP BY 1""")
