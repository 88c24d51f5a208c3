"""DuckDB reference queries for the day-level event log features."""

from comeback.plans.common_sql import (
    ACTIONS,
    EVENT_LOGS,
    LONG_WINDOWS,
    PAGES,
    SHAPE,
    decayed_count_sql,
    comma_join,
    per_user_select,
    window_count_sql,
    left_join_selects,
    statement,
    stat_columns,
)

_MODES = """(
    SELECT snapshot_id, log_name, user_id, n, count(*) AS days
    FROM snapshot_days GROUP BY 1, 2, 3, 4
    QUALIFY rank() OVER (PARTITION BY snapshot_id, log_name, user_id ORDER BY count(*) DESC) = 1)"""
_PEAK_DAY = "first(day ORDER BY n DESC, day DESC)"


def _per_log_sql(select_list: str, source: str) -> str:
    return statement(
        f"SELECT snapshot_id, log_name, user_id, {select_list} FROM {source} GROUP BY 1, 2, 3"
    )


def peak_columns(log: str) -> str:
    col_name = f"most_{log}_day"
    return f"{_PEAK_DAY} AS {col_name}, {_PEAK_DAY} - max(end_day) AS {col_name}_sub_end_day"


def mode_select(log: str) -> str:
    return per_user_select(f"avg(n) AS {log}_day_mode", _MODES, log)


def engagement_selects(
    log: str, windows: tuple[int | str, ...], gap_source: str
) -> list[str]:
    """Build one log's queries for counts, decayed counts, gaps, recency, daily volume and peak day."""
    count_cols = comma_join(
        f"{window_count_sql(w)} AS {log}_total_count_{w}" for w in windows
    )
    decay_cols = comma_join(
        f"{decayed_count_sql(w)} AS {log}_decay_{w}" for w in windows
    )
    gap_order = "position" if gap_source == "snapshot_events" else "day"
    daily_cols = f"""max(day) AS {log}_last_day, min(day) AS {log}_first_day,
        max(end_day) - max(day) AS {log}_rest_day, {stat_columns(log + "_count_{}", "n", "day")},
        {peak_columns(log)}"""
    return [
        per_user_select(f"{count_cols}, {decay_cols}", "snapshot_rows", log),
        per_user_select(
            stat_columns(log + "_day_diff_{}", "gap", gap_order), gap_source, log
        ),
        per_user_select(daily_cols, "snapshot_days", log),
    ]


_COUNT_CONDITIONS = {log: f"log_name = '{log}'" for log in EVENT_LOGS} | PAGES | ACTIONS
USER_DAILY_COUNTS_SQL = statement(f"""
    SELECT user_id, day, {comma_join(f"count(*) FILTER ({c}) AS {k}_count" for k, c in _COUNT_CONDITIONS.items())}
    FROM event_rows WHERE day IS NOT NULL GROUP BY 1, 2""")

TRAILING_COUNTS_SQL = _per_log_sql(
    comma_join(f"{window_count_sql(w)} AS total_count_{w}" for w in LONG_WINDOWS),
    "snapshot_events",
)

DECAYED_COUNTS_SQL = _per_log_sql(
    comma_join(f"{decayed_count_sql(w)} AS decay_{w}" for w in LONG_WINDOWS),
    "snapshot_events",
)

EVENT_GAPS_SQL = _per_log_sql(
    "count(gap) AS gap_count, " + stat_columns("day_diff_{}", "gap", "position"),
    "snapshot_events",
)

ACTIVE_DAY_GAPS_SQL = _per_log_sql(
    "count(gap) AS gap_count, " + stat_columns("day_diff_{}", "gap", "day"),
    "snapshot_days",
)

RECENCY_SQL = _per_log_sql(
    """min(day) AS first_day, max(day) AS last_day, max(end_day) AS end_day,
       max(end_day) - max(day) AS rest_day""",
    "snapshot_days",
)

DAILY_COUNT_STATS_SQL = _per_log_sql(
    "count(*) AS active_days, " + stat_columns("count_{}", "n", "day"), "snapshot_days"
)

DAILY_COUNT_MODE_SQL = _per_log_sql(
    "avg(n) AS day_mode, count(*) AS mode_count, max(days) AS mode_days", _MODES
)

PEAK_DAY_SQL = _per_log_sql(
    f"""{_PEAK_DAY} AS most_day, max(n) AS most_day_count,
        {_PEAK_DAY} - max(end_day) AS most_day_sub_end_day""",
    "snapshot_days",
)

DAY_NUMBER_STATS_SQL = _per_log_sql(
    comma_join(
        [
            stat_columns("day_{}", "day", "day", ("max", "min", *SHAPE)),
            stat_columns("day_unique_{}", "if(gap = 0, NULL, day)", "day", SHAPE),
        ]
    ),
    "snapshot_events",
)

LAUNCH_FEATURES_SQL = statement(
    left_join_selects(
        *engagement_selects("launch", LONG_WINDOWS, "snapshot_events"),
        mode_select("launch"),
    )
)

VIDEO_FEATURES_SQL = statement(
    left_join_selects(
        *engagement_selects("video", LONG_WINDOWS, "snapshot_events"),
        mode_select("video"),
        per_user_select(
            stat_columns("video_day_unique_diff_{}", "gap", "day"),
            "snapshot_days",
            "video",
        ),
    )
)
