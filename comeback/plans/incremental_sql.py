"""DuckDB reference queries that fully recompute the expected results of the incremental jobs."""

from comeback.plans.common_sql import statement

MERGED_COUNTS_SQL = statement("""
    SELECT log_name, user_id, day, count(*) AS event_count, count(*) FILTER (late) AS late_count
    FROM delivered_rows WHERE log_name <> 'register' AND day IS NOT NULL
    GROUP BY 1, 2, 3""")

UPSERTED_USERS_SQL = statement("""
    SELECT user_id, day AS register_day, register_type, device_type,
        CASE WHEN bool_and(late) OVER (PARTITION BY user_id) THEN 'inserted'
             WHEN late THEN 'updated' ELSE 'kept' END AS outcome
    FROM delivered_rows WHERE log_name = 'register' AND day BETWEEN 1 AND 30
    QUALIFY row_number() OVER (PARTITION BY user_id
        ORDER BY day, register_type NULLS LAST, device_type NULLS LAST, late) = 1""")

CORRECTED_LABELS_SQL = statement("""
    SELECT snapshot_id, user_id,
        CASE WHEN bool_or(signup AND NOT late) THEN bool_or(active AND NOT late)::INT
        END AS old_label,
        bool_or(active)::INT AS label
    FROM (SELECT snapshot_id, user_id, late, log_name = 'register' AND day <= last_day AS signup,
              log_name <> 'register' AND day > last_day AS active
          FROM delivered_rows JOIN snapshots ON snapshot_id < 4 AND day BETWEEN 1 AND last_day + 7)
    GROUP BY 1, 2 HAVING bool_or(signup)""")

LATEST_FEATURES_SQL = statement("""
    SELECT log_name, user_id, sum(n)::BIGINT AS total_count_all,
        coalesce(sum(n) FILTER (day > end_day - 7), 0)::BIGINT AS total_count_7,
        sum(n / (end_day + 1 - day)) AS decay_all, min(day) AS first_day,
        max(end_day) - max(day) AS rest_day, max(gap) AS max_gap,
        avg(n) AS count_mean, stddev_samp(n) AS count_std
    FROM snapshot_days WHERE snapshot_id = 4 GROUP BY 1, 2""")
