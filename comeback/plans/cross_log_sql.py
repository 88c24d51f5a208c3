"""DuckDB reference queries for the cross-log features."""

from comeback.plans.common_sql import (
    ACTIONS,
    EVENT_LOGS,
    PAGES,
    SHORT_WINDOWS,
    comma_join,
    statement,
    within,
)


def _user_aggregate_sql(agg_expr: str, source: str, condition: str) -> str:
    """Build a correlated aggregate subquery per snapshot and user; sums over no rows are null."""
    return f"""(SELECT {agg_expr} FROM {source} r
        WHERE r.snapshot_id = a.snapshot_id AND r.user_id = a.user_id AND {condition})"""


def _log_aggregate_sql(agg_expr: str, log: str, window: int | str = "all") -> str:
    return _user_aggregate_sql(
        agg_expr, "snapshot_rows", f"log_name = '{log}' AND {within(window)}"
    )


def _decayed_weight_sql(log: str, window: int) -> str:
    return _log_aggregate_sql("sum(1 / (age * age))", log, window)


def _per_launch_ratio_sql(numerator: str) -> str:
    return f"({numerator}) / ({_decayed_weight_sql('launch', 10)} + 0.00001)"


def _watched_per_created(windows: tuple[int | str, ...]) -> dict[str, str]:
    return {
        f"author_video_pct_{w}": _user_aggregate_sql(
            "count(DISTINCT video_id)", "received_actions", within(w)
        )
        + f" / {_log_aggregate_sql('sum(1)', 'video', w)}"
        for w in windows
    }


def _per_account_sql(features: dict[str, str]) -> str:
    select_list = comma_join(
        f"coalesce({sql}, 0) AS {name}" for name, sql in features.items()
    )
    return statement(f"SELECT snapshot_id, user_id, {select_list} FROM accounts a")


CROSS_LOG_FEATURES_SQL = _per_account_sql(
    {"bayes_f1": _per_launch_ratio_sql(_decayed_weight_sql("video", 10))}
    | {
        f"last_{log}_sub_register": f"{_log_aggregate_sql('max(day)', log)} - day"
        for log in EVENT_LOGS
    }
    | {
        f"first_{log}_sub_register": f"{_log_aggregate_sql('min(day)', log)} - day"
        for log in EVENT_LOGS
    }
    | _watched_per_created(SHORT_WINDOWS)
    | {
        f"mean_{log}_total_count_all": f"{_log_aggregate_sql('count(*)', log)} / divisor_day"
        for log in EVENT_LOGS
    }
)

_OLDER_SHARE = _per_launch_ratio_sql(
    f"{_decayed_weight_sql('launch', 10)} - {_decayed_weight_sql('launch', 5)}"
)
LAUNCH_RATIOS_SQL = _per_account_sql(
    {
        "bayes_f2": _per_launch_ratio_sql(_decayed_weight_sql("activity", 10)),
        "bayes_f3": _per_launch_ratio_sql(_decayed_weight_sql("launch", 5)),
        "bayes_f4": f"if(abs({_OLDER_SHARE}) < 1e-9, 0, {_OLDER_SHARE})",
    }
    | _watched_per_created((2, 5, 10))
)

_LAUNCHES = _log_aggregate_sql("count(*)", "launch")
SINGLE_LAUNCH_SQL = _per_account_sql(
    {
        "launch_total_count_all": _LAUNCHES,
        "register_rest_day": "age",
        "launch_only_once": f"({_LAUNCHES} = 1 AND age > 7)::INT",
    }
)

_CODES = PAGES | ACTIONS
PER_DAY_MEANS_SQL = _per_account_sql(
    {"divisor_day": "divisor_day"}
    | {
        f"mean_{prefix}{code}_count": f"{_user_aggregate_sql('count(*)', source, condition)} / a.divisor_day"
        for prefix, source, codes in (
            ("", "snapshot_actions", _CODES),
            ("get_", "received_actions", {"activity": "true"} | _CODES),
        )
        for code, condition in codes.items()
    }
)
