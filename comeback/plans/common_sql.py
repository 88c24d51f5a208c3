"""Shared CTEs and SQL builders for the DuckDB reference queries.

The queries use brute force over the raw rows and hard-code the default settings. They share no
code with the Spark jobs, so the two implementations can be checked against each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

LONG_WINDOWS = ("all", 1, 2, 3, 5, 7, 10)
SHORT_WINDOWS = ("all", 1, 3, 7)
EVENT_LOGS = ("launch", "video", "activity")
PAGES = {f"page{k}": f"page = {k}" for k in range(5)}
ACTIONS = {f"action{k}": f"action_type = {k}" for k in range(6)}
COMMON_ACTIONS = {f"action{k}": f"action_type = {k}" for k in range(4)}
SHAPE = ("mean", "std", "skew", "kurt")
ALL_STATS = ("max", "min", "mean", "std", "kurt", "skew", "last")

# CTEs in dependency order: each may only reference those above it.
_VIEWS = {
    "snapshots": """
        SELECT snapshot_id::BIGINT AS snapshot_id, last_day
        FROM (VALUES (1, 9), (2, 16), (3, 23), (4, 30)) t(snapshot_id, last_day)""",
    "slices": """
        SELECT snapshot_id, 'feature' AS role, 1 AS first_day, last_day FROM snapshots
        UNION ALL
        SELECT snapshot_id, 'label', last_day + 1, last_day + 7
        FROM snapshots WHERE snapshot_id < 4""",
    "log_names": "SELECT unnest(['register', 'launch', 'video', 'activity']) AS log_name",
    "log_rows": " UNION ALL BY NAME ".join(
        f"SELECT '{log}' AS log_name, * EXCLUDE ({log}_day), {log}_day AS day FROM {log}_log"
        for log in ("register", *EVENT_LOGS)
    ),
    "event_rows": "SELECT * FROM log_rows WHERE log_name <> 'register'",
    "snapshot_rows": """
        SELECT snapshot_id, r.*, min(day) OVER log AS begin_day, max(day) OVER log AS end_day,
               max(day) OVER log + 1 - day AS age
        FROM log_rows r JOIN snapshots ON day BETWEEN 1 AND last_day
        WINDOW log AS (PARTITION BY snapshot_id, log_name)""",
    "snapshot_events": """
        SELECT *, day - lag(day) OVER series AS gap, row_number() OVER series AS position
        FROM snapshot_rows WHERE log_name <> 'register'
        WINDOW series AS (PARTITION BY snapshot_id, log_name, user_id ORDER BY day)""",
    "snapshot_days": """
        SELECT snapshot_id, log_name, user_id, day, end_day, count(*) AS n,
               day - lag(day) OVER series AS gap, count(*) - lag(count(*)) OVER series AS change
        FROM snapshot_rows WHERE log_name <> 'register'
        GROUP BY snapshot_id, log_name, user_id, day, end_day
        WINDOW series AS (PARTITION BY snapshot_id, log_name, user_id ORDER BY day)""",
    "snapshot_actions": "SELECT * FROM snapshot_rows WHERE log_name = 'activity'",
    "actors": "SELECT DISTINCT snapshot_id, user_id FROM snapshot_actions",
    "received_actions": """
        SELECT a.* REPLACE (author_id AS user_id) FROM snapshot_actions a
        WHERE (snapshot_id, author_id) IN (SELECT (snapshot_id, user_id) FROM actors)""",
    "snapshot_signups": """
        SELECT *, count(*) OVER (PARTITION BY snapshot_id) AS signup_count,
               CASE WHEN device_type IS NOT NULL
                    THEN count(*) OVER (PARTITION BY snapshot_id, device_type)
               END AS device_type_count
        FROM snapshot_rows WHERE log_name = 'register'""",
    "accounts": """
        SELECT *, least(age, 16) AS divisor_day FROM snapshot_signups
        QUALIFY row_number() OVER (PARTITION BY snapshot_id, user_id
            ORDER BY day, register_type NULLS LAST, device_type NULLS LAST) = 1""",
    "labelled_accounts": """
        SELECT *, CASE WHEN snapshot_id < 4 THEN (first_active_day IS NOT NULL)::INT END AS label
        FROM (SELECT a.*, (SELECT min(e.day) FROM event_rows e WHERE e.user_id = a.user_id
                           AND e.day BETWEEN s.last_day + 1 AND s.last_day + 7) AS first_active_day
              FROM accounts a JOIN snapshots s USING (snapshot_id))""",
    "line_checks": """
        SELECT *, CASE WHEN limits IS NULL THEN 'unknown_log'
            WHEN len(fields) <> len(limits) THEN 'field_count'
            WHEN NOT list_bool_and([regexp_full_match(f, '[0-9]+') FOR f IN fields])
                THEN 'not_a_number'
            WHEN list_bool_or([coalesce(try_cast(p[1] AS HUGEINT) > p[2], true)
                               FOR p IN list_zip(fields, limits)]) THEN 'out_of_range'
            ELSE 'ok' END AS status
        FROM (SELECT DISTINCT file_name, line_no, log_name,
                string_split(regexp_replace(coalesce(line_text, ''), '\\r\\z', ''), chr(9))
                    AS fields,
                CASE WHEN log_name = 'register' THEN [4294967295, 255, 255, 65535]
                     WHEN log_name IN ('launch', 'video') THEN [4294967295, 255]
                     WHEN log_name = 'activity'
                         THEN [4294967295, 255, 255, 4294967295, 4294967295, 255]
                END AS limits
              FROM raw_lines)""",
    "parsed_lines": """
        SELECT file_name, line_no, log_name, status, f[1]::BIGINT AS user_id, f[2]::INT AS day,
               if(log_name = 'register', f[3], NULL)::INT AS register_type,
               if(log_name = 'register', f[4], NULL)::INT AS device_type,
               if(log_name = 'activity', f[3], NULL)::INT AS page,
               if(log_name = 'activity', f[4], NULL)::BIGINT AS video_id,
               f[5]::BIGINT AS author_id, f[6]::INT AS action_type
        FROM (SELECT *, if(status = 'ok', fields, NULL) AS f FROM line_checks)""",
    "delivered_rows": """
        SELECT *, false AS late FROM log_rows
        UNION ALL BY NAME SELECT *, true AS late FROM parsed_lines WHERE status = 'ok'""",
    "scored_examples": """
        SELECT DISTINCT snapshot_id, user_id, fold, probability, label
        FROM prior_scores JOIN model_examples USING (snapshot_id, user_id)
        WHERE probability BETWEEN 0 AND 1 AND label IN (0, 1)""",
}


def statement(select: str) -> str:
    """Prefix ``select`` with the shared CTEs it references, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b{name}\b", " ".join([select, *ctes])):
            ctes.insert(0, f"{name} AS ({_VIEWS[name]})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({select})" if ctes else select


def comma_join(items: Iterable[str]) -> str:
    return ",\n".join(items)


def within(window: int | str) -> str:
    return "true" if window == "all" else f"age <= {window}"


def window_count_sql(window: int | str, condition: str = "true") -> str:
    return f"count(age) FILTER ({within(window)} AND {condition})"


def decayed_count_sql(window: int | str) -> str:
    weight = "1 / age" if window == "all" else "1 / (age * age)"
    return f"coalesce(sum({weight}) FILTER ({within(window)}), 0)"


def stat_columns(
    name_template: str, value: str, order_by: str, stats: Iterable[str] = ALL_STATS
) -> str:
    """Build a select list of ``stats`` over ``value``; ``name_template`` has a ``{}`` for the stat."""

    def shape_stat_sql(function: str, min_count: int) -> str:
        return f"""CASE WHEN count({value}) < {min_count} THEN NULL
            WHEN min({value}) = max({value}) OR abs({function}({value})) < 1e-9 THEN 0
            ELSE {function}({value}) END"""

    stat_exprs = {
        "max": f"max({value})",
        "min": f"min({value})",
        "mean": f"avg({value})",
        "std": f"stddev_samp({value})",
        "kurt": shape_stat_sql("kurtosis", 4),
        "skew": shape_stat_sql("skewness", 3),
        "last": f"arg_max({value}, {order_by}) FILTER ({value} IS NOT NULL)",
    }
    return comma_join(
        f"{stat_exprs[stat]} AS {name_template.format(stat)}" for stat in stats
    )


def mix_columns(
    name_template: str, codes: dict[str, str], windows: Iterable[int | str]
) -> str:
    """Build a select list of counts and shares for each code and window.

    ``name_template`` has one ``{}`` each for the code, measure and window.
    """
    return comma_join(
        f"{window_count_sql(window, condition)} {divisor} AS {name_template.format(code, measure, window)}"
        for window in windows
        for measure, divisor in (
            ("count", ""),
            ("pct", f"/ nullif({window_count_sql(window)}, 0)"),
        )
        for code, condition in codes.items()
    )


def per_user_select(select_list: str, source: str, log_name: str | None = None) -> str:
    """Build a query aggregating ``source`` by snapshot and user, optionally filtered to one log."""
    where_clause = f"WHERE log_name = '{log_name}'" if log_name else ""
    return f"SELECT snapshot_id, user_id, {select_list} FROM {source} {where_clause} GROUP BY 1, 2"


def left_join_selects(base_query: str, *queries: str) -> str:
    """Left-join queries that each return one row per snapshot and user."""
    joins = " ".join(
        f"LEFT JOIN ({query}) USING (snapshot_id, user_id)" for query in queries
    )
    return f"SELECT * FROM ({base_query}) {joins}"
