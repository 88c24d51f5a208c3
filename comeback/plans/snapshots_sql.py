"""DuckDB queries for the snapshot and label jobs."""

from comeback.plans.common_sql import (
    SHORT_WINDOWS,
    decayed_count_sql,
    comma_join,
    window_count_sql,
    statement,
)

SLICE_SIZES_SQL = statement("""
    SELECT snapshot_id, role, s.log_name, count(user_id) AS row_count,
        count(DISTINCT user_id) AS user_count, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, unnest((SELECT list(log_name) FROM log_names)) AS log_name FROM slices) s
    LEFT JOIN log_rows r ON r.log_name = s.log_name
        AND day BETWEEN if(s.log_name = 'register', 1, s.first_day) AND s.last_day
    GROUP BY 1, 2, 3""")

DAY_RANGE_SQL = statement("""
    SELECT log_name, user_id, day, register_type, device_type,
        page, video_id, author_id, action_type
    FROM log_rows WHERE day BETWEEN if(log_name = 'register', 1, 10) AND 16""")

SNAPSHOT_BOUNDS_SQL = statement("""
    SELECT snapshot_id, log_name, count(day) AS row_count, min(day) AS first_day,
        max(day) AS last_day, any_value(s.last_day) - count(DISTINCT day) AS missing_days
    FROM (SELECT *, unnest((SELECT list(log_name) FROM log_names)) AS log_name FROM snapshots) s
    LEFT JOIN snapshot_rows USING (snapshot_id, log_name)
    GROUP BY 1, 2""")

SLICE_TOTALS_SQL = statement("""
    SELECT snapshot_id, role, user_id, count(*) FILTER (log_name = 'launch') AS launch_count,
        count(*) FILTER (log_name = 'video') AS video_count,
        count(*) FILTER (log_name = 'activity') AS activity_count,
        count(DISTINCT day) AS active_days
    FROM event_rows JOIN slices ON day BETWEEN first_day AND last_day
    GROUP BY 1, 2, 3""")

LABELS_SQL = statement("SELECT snapshot_id, user_id, label FROM labelled_accounts")

LABEL_BALANCE_SQL = statement("""
    SELECT snapshot_id, day AS register_day, count(*) AS user_count,
        sum(label)::BIGINT AS active_count, avg(label) AS active_rate,
        any_value(snapshot_rate) AS snapshot_active_rate
    FROM (SELECT *, avg(label) OVER (PARTITION BY snapshot_id) AS snapshot_rate
          FROM labelled_accounts WHERE snapshot_id < 4)
    GROUP BY 1, 2""")

_POOLED_INDICATORS = comma_join(
    f"""CASE WHEN snapshot_id IN (
            SELECT snapshot_id FROM snapshot_signups WHERE register_type = {v})
        THEN (register_type IS NOT DISTINCT FROM {v})::INT END AS register_type_{v}"""
    for v in range(12)
)
TRAINING_POOL_SQL = statement(f"""
    SELECT snapshot_id, user_id, day AS register_day, register_type, {_POOLED_INDICATORS}, label
    FROM labelled_accounts WHERE snapshot_id < 4""")

TIMESTAMPED_FEATURES_SQL = statement(f"""
    WITH dated AS (
        SELECT user_id, (ts::DATE - DATE '2024-01-01' + 1)::INT AS day
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
    aged AS (
        SELECT *, max(day) OVER (PARTITION BY snapshot_id) + 1 - day AS age,
            nullif(day - lag(day) OVER (PARTITION BY snapshot_id, user_id ORDER BY day), 0) AS gap
        FROM dated JOIN snapshots ON day BETWEEN 1 AND last_day)
    SELECT snapshot_id, user_id,
        {comma_join(f"{window_count_sql(w)} AS total_count_{w}" for w in SHORT_WINDOWS)},
        {decayed_count_sql("all")} AS decay_all, count(DISTINCT day) AS active_days,
        min(age) - 1 AS rest_day, max(gap) AS max_gap,
        CASE WHEN snapshot_id < 4 THEN (EXISTS (FROM dated d WHERE d.user_id = aged.user_id
            AND d.day BETWEEN last_day + 1 AND last_day + 7))::INT END AS label
    FROM aged GROUP BY snapshot_id, user_id, last_day""")
