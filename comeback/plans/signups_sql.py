"""DuckDB queries for the sign-up features."""

from comeback.plans.common_sql import comma_join, statement

_INDICATORS = comma_join(
    f"(register_type IS NOT DISTINCT FROM {v})::INT AS register_type_{v}"
    for v in range(12)
)
SIGNUP_PROFILE_SQL = statement(f"""
    SELECT snapshot_id, user_id, day AS register_day, day - begin_day AS register_day_sub_begin_day,
        register_type, device_type, device_type_count,
        device_type_count / signup_count AS device_type_count_rate, {_INDICATORS},
        age AS register_rest_day, divisor_day
    FROM accounts""")

DEVICE_POPULARITY_SQL = statement("""
    SELECT snapshot_id, user_id, day AS register_day, device_type, device_type_count,
        device_type_count / signup_count AS device_type_count_rate
    FROM snapshot_signups""")

SIGNUP_ONE_HOT_SQL = statement(
    " UNION ALL ".join(
        f"""SELECT snapshot_id, user_id, '{name}' AS attribute, {name}::BIGINT AS category,
                (list_position(found, {name}) - 1)::INT AS hot_index, len(found)::INT AS width
            FROM accounts JOIN (SELECT snapshot_id, list_sort(list_distinct(list({name}))) AS found
                                FROM snapshot_signups GROUP BY 1) USING (snapshot_id)"""
        for name in ("register_type", "device_type_count")
    )
)
