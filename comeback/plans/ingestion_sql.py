"""DuckDB queries for the ingestion and log validation jobs."""

from comeback.plans.common_sql import statement

PARSED_LINES_SQL = statement("SELECT * FROM parsed_lines")

DAY_MANIFEST_SQL = statement("""
    SELECT log_name, coalesce(day::VARCHAR, 'none') AS day_name, count(*) AS row_count,
        count(*) FILTER (late) AS late_rows,
        CASE WHEN day >= 1 THEN (SELECT count(*) FROM delivered_rows earlier
            WHERE earlier.log_name = own.log_name AND earlier.day BETWEEN 1 AND own.day)
        END AS rows_to_day
    FROM delivered_rows own GROUP BY log_name, day""")

_LOG_COLUMNS = {
    "register": ("user_id", "register_day", "register_type", "device_type"),
    "launch": ("user_id", "launch_day"),
    "video": ("user_id", "video_day"),
    "activity": (
        "user_id",
        "activity_day",
        "page",
        "video_id",
        "author_id",
        "action_type",
    ),
}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{log}' AS log_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({column})::BIGINT AS min_value, max({column})::BIGINT AS max_value
        FROM {log}_log""" for log, columns in _LOG_COLUMNS.items() for column in columns
)

LOG_QUALITY_SQL = statement("""
    WITH signups AS (SELECT user_id, min(register_day) AS signed_up FROM register_log GROUP BY 1),
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY log_name, user_id, day, register_type,
            device_type, page, video_id, author_id, action_type) AS copy_no
        FROM log_rows)
    SELECT log_name, count(r.user_id) AS row_count, count(DISTINCT r.user_id) AS user_count,
        count(r.user_id) FILTER (day IS NULL) AS null_day_rows,
        count(*) FILTER (day < 1 OR day > 30) AS outside_day_rows,
        count(r.user_id) FILTER (day IS NULL
            OR log_name = 'register' AND (register_type IS NULL OR device_type IS NULL)
            OR log_name = 'activity' AND (page IS NULL OR video_id IS NULL OR author_id IS NULL
                                          OR action_type IS NULL)) AS incomplete_rows,
        count(*) FILTER (register_type NOT BETWEEN 0 AND 11 OR page NOT BETWEEN 0 AND 4
                         OR action_type NOT BETWEEN 0 AND 5) AS unknown_code_rows,
        count(*) FILTER (copy_no > 1) AS repeated_rows,
        count(r.user_id) FILTER (s.user_id IS NULL) AS unregistered_rows,
        count(*) FILTER (day < signed_up) AS early_rows
    FROM log_names LEFT JOIN numbered r USING (log_name)
    LEFT JOIN signups s ON s.user_id = r.user_id
    GROUP BY 1""")

SEEN_USERS_SQL = statement("""
    SELECT user_id, user_id IN (SELECT user_id FROM launch_log) AS in_launch,
        user_id IN (SELECT user_id FROM video_log) AS in_video,
        user_id IN (SELECT user_id FROM activity_log) AS in_activity,
        user_id IN (SELECT user_id FROM register_log) AS registered
    FROM (SELECT DISTINCT user_id FROM event_rows)""")
