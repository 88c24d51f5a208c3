"""DuckDB queries for the feature matrices."""

from comeback.plans import activity_sql, cross_log_sql, habits_sql
from comeback.plans.common_sql import (
    ACTIONS,
    EVENT_LOGS,
    LONG_WINDOWS,
    PAGES,
    SHAPE,
    comma_join,
    mix_columns,
    per_user_select,
    window_count_sql,
    left_join_selects,
    statement,
    stat_columns,
)
from comeback.plans.signups_sql import SIGNUP_PROFILE_SQL
from comeback.plans.snapshots_sql import LABELS_SQL

_SINGLE_LAUNCH_RULE_SQL = f"SELECT snapshot_id, user_id, launch_only_once FROM ({cross_log_sql.SINGLE_LAUNCH_SQL})"


def _labelled_matrix_sql(*selects: str) -> str:
    zero_filled_sql = (
        f"SELECT coalesce(COLUMNS(*), 0) FROM ({left_join_selects(*selects)})"
    )
    return left_join_selects(zero_filled_sql, LABELS_SQL)


def _sliding_count_columns(prefix: str) -> str:
    return comma_join(
        f"{window_count_sql(w)} AS {prefix}_slide_count_{w}" for w in LONG_WINDOWS
    )


def _sliding_mix_columns(prefix: str) -> str:
    return comma_join(
        mix_columns(prefix + "{}_slide_{}_{}", codes, LONG_WINDOWS)
        for codes in (PAGES, ACTIONS)
    )


def _timing_select(log: str) -> str:
    select_exprs = [
        _sliding_count_columns(log),
        stat_columns(log + "_day_{}", "day", "day", ("max", "min", *SHAPE)),
        f"min(age) - 1 AS {log}_rest_day",
        stat_columns(log + "_day_diff_{}", "gap", "position"),
    ]
    return per_user_select(comma_join(select_exprs), "snapshot_events", log)


def _daily_stats_select(log: str) -> str:
    select_exprs = [
        habits_sql.peak_columns(log),
        stat_columns(log + "_day_unique_{}", "day", "day", SHAPE),
        stat_columns(log + "_day_unique_diff_{}", "gap", "day"),
        stat_columns(log + "_everyday_count_{}", "n", "day"),
    ]
    return left_join_selects(
        habits_sql.mode_select(log),
        per_user_select(comma_join(select_exprs), "snapshot_days", log),
    )


def _repeat_stats_select(entity: str) -> str:
    prefix = f"repeat_{entity}_count"
    id_column = f"{entity}_id"
    distinct_count_exprs = activity_sql.distinct_columns(
        f"watch_{entity}_count", id_column, LONG_WINDOWS
    )
    return left_join_selects(
        activity_sql.repeat_select(
            prefix, id_column, LONG_WINDOWS, ("max", "min", *SHAPE)
        ),
        per_user_select(distinct_count_exprs, "snapshot_actions"),
    )


STANDARD_MATRIX_SQL = _labelled_matrix_sql(
    SIGNUP_PROFILE_SQL,
    habits_sql.LAUNCH_FEATURES_SQL,
    habits_sql.VIDEO_FEATURES_SQL,
    activity_sql.ACTIVITY_FEATURES_SQL,
    cross_log_sql.CROSS_LOG_FEATURES_SQL,
    _SINGLE_LAUNCH_RULE_SQL,
)

_EXTENDED_FAMILIES = left_join_selects(
    """SELECT snapshot_id, user_id, day AS register_day,
           day - begin_day AS register_day_sub_begin_day, register_type, device_type,
           age AS register_rest_day, divisor_day
       FROM accounts""",
    _timing_select("launch"),
    _timing_select("video"),
    _daily_stats_select("video"),
    _timing_select("activity"),
    _daily_stats_select("activity"),
    per_user_select(_sliding_mix_columns(""), "snapshot_actions"),
    activity_sql.daily_code_select("everyday_count", PAGES | ACTIONS),
    _repeat_stats_select("video"),
    _repeat_stats_select("author"),
    per_user_select(
        comma_join(
            [_sliding_count_columns("get_activity"), _sliding_mix_columns("get_")]
        ),
        "received_actions",
    ),
)
_COUNT_PREFIXES = [
    *EVENT_LOGS,
    *PAGES,
    *ACTIONS,
    *(f"get_{c}" for c in ("activity", *PAGES, *ACTIONS)),
]
_EXTENDED_RATIOS = comma_join(
    [f"{log}_day_max - register_day AS last_{log}_sub_register" for log in EVENT_LOGS]
    + [
        f"{c}_slide_count_all / divisor_day AS mean_{c}_slide_count_all"
        for c in _COUNT_PREFIXES
    ]
)
EXTENDED_MATRIX_SQL = _labelled_matrix_sql(
    statement(f"SELECT *, {_EXTENDED_RATIOS} FROM ({_EXTENDED_FAMILIES})"),
    _SINGLE_LAUNCH_RULE_SQL,
)
