"""DuckDB reference queries for the activity features."""

from comeback.plans.common_sql import (
    ACTIONS,
    COMMON_ACTIONS,
    LONG_WINDOWS,
    PAGES,
    SHORT_WINDOWS,
    comma_join,
    mix_columns,
    per_user_select,
    window_count_sql,
    left_join_selects,
    statement,
    stat_columns,
    within,
)
from comeback.plans.habits_sql import engagement_selects

_SHAPE = ("max", "min", "mean", "std", "skew", "kurt")


def daily_code_select(infix: str, codes: dict[str, str]) -> str:
    """Build a query for each code's daily count statistics, as ``<code>_<infix>_<statistic>``."""
    count_exprs = comma_join(
        f"nullif(count(*) FILTER ({condition}), 0) AS {code}"
        for code, condition in codes.items()
    )
    return per_user_select(
        comma_join(stat_columns(f"{code}_{infix}_{{}}", code, "day") for code in codes),
        f"(SELECT snapshot_id, user_id, day, {count_exprs} FROM snapshot_actions GROUP BY 1, 2, 3)",
    )


def repeat_select(
    prefix: str, id_col: str, windows: tuple[int | str, ...], stats: tuple[str, ...]
) -> str:
    """Build a query for per-entity row count statistics, as ``<prefix>_<statistic>_<window>``."""
    count_exprs = comma_join(
        f"nullif({window_count_sql(w, f'{id_col} IS NOT NULL')}, 0) AS n_{w}"
        for w in windows
    )
    return per_user_select(
        comma_join(
            stat_columns(f"{prefix}_{{}}_{w}", f"n_{w}", id_col, stats) for w in windows
        ),
        f"(SELECT snapshot_id, user_id, {id_col}, {count_exprs} FROM snapshot_actions GROUP BY 1, 2, 3)",
    )


def distinct_columns(prefix: str, id_col: str, windows: tuple[int | str, ...]) -> str:
    return comma_join(
        f"count(DISTINCT {id_col}) FILTER ({within(w)}) AS {prefix}_{w}"
        for w in windows
    )


def _repeat_stats_sql(entity: str) -> str:
    stats = ("max", "min", "mean", "std", "last")
    return statement(
        repeat_select(f"repeat_{entity}", f"{entity}_id", SHORT_WINDOWS, stats)
    )


ACTIVITY_TREND_SQL = statement(
    per_user_select(
        stat_columns("activity_count_diff_{}", "change", "day"),
        "snapshot_days",
        "activity",
    )
)

PAGE_MIX_SQL = statement(
    per_user_select(mix_columns("{}_{}_{}", PAGES, SHORT_WINDOWS), "snapshot_actions")
)

ACTION_MIX_SQL = statement(
    per_user_select(
        mix_columns("{}_{}_{}", COMMON_ACTIONS, SHORT_WINDOWS), "snapshot_actions"
    )
)

PAGE_DAILY_STATS_SQL = statement(daily_code_select("daily", PAGES))

ACTION_DAILY_STATS_SQL = statement(daily_code_select("daily", ACTIONS))

VIDEO_REPEATS_SQL = _repeat_stats_sql("video")

AUTHOR_REPEATS_SQL = _repeat_stats_sql("author")

REPEAT_SHAPES_SQL = statement(
    " UNION ALL ".join(
        f"""SELECT snapshot_id, user_id, '{entity}' AS entity, '{w}' AS window_name,
                count(*) AS entity_count, {stat_columns("repeat_{}", "n", "n", _SHAPE)}
            FROM (SELECT snapshot_id, user_id, count(*) AS n FROM snapshot_actions
                  WHERE {entity}_id IS NOT NULL AND {within(w)} GROUP BY 1, 2, {entity}_id)
            GROUP BY 1, 2""" for entity in ("video", "author") for w in LONG_WINDOWS
    )
)

DISTINCT_WATCH_COUNTS_SQL = statement(
    per_user_select(
        comma_join(
            distinct_columns(f"watch_{entity}_count", f"{entity}_id", LONG_WINDOWS)
            for entity in ("video", "author")
        ),
        "snapshot_actions",
    )
)

_WATCHED_VIDEOS = distinct_columns("author_video_count", "video_id", SHORT_WINDOWS)
AUTHOR_VIDEO_COUNTS_SQL = statement(f"""
    SELECT snapshot_id, author_id AS user_id, {_WATCHED_VIDEOS}
    FROM snapshot_actions WHERE author_id IS NOT NULL GROUP BY 1, 2""")

_ACTORS_RECEIVING = "actors LEFT JOIN received_actions USING (snapshot_id, user_id)"
RECEIVED_MIX_SQL = statement(
    per_user_select(
        comma_join(
            [
                *(
                    f"{window_count_sql(w)} AS author_get_activity_count_{w}"
                    for w in SHORT_WINDOWS
                ),
                mix_columns("author_get_{}_{}_{}", COMMON_ACTIONS, SHORT_WINDOWS),
                mix_columns("author_get_{}_{}_{}", PAGES, SHORT_WINDOWS),
            ]
        ),
        _ACTORS_RECEIVING,
    )
)

OWN_AND_RECEIVED_MIX_SQL = statement(
    " UNION ALL ".join(
        f"""SELECT snapshot_id, user_id, '{side}' AS side, '{w}' AS window_name,
                count(*) AS total_count, {mix_columns("{}_{}", PAGES, [w])}, {mix_columns("{}_{}", ACTIONS, [w])}
            FROM {source} WHERE {within(w)} GROUP BY 1, 2"""
        for side, source in (
            ("own", "snapshot_actions"),
            ("received", "received_actions"),
        )
        for w in LONG_WINDOWS
    )
)

ACTIVITY_FEATURES_SQL = left_join_selects(
    *map(statement, engagement_selects("activity", SHORT_WINDOWS, "snapshot_days")),
    ACTIVITY_TREND_SQL,
    PAGE_MIX_SQL,
    ACTION_MIX_SQL,
    statement(daily_code_select("daily", PAGES | COMMON_ACTIONS)),
    VIDEO_REPEATS_SQL,
    AUTHOR_REPEATS_SQL,
    statement(per_user_select(_WATCHED_VIDEOS, _ACTORS_RECEIVING)),
    RECEIVED_MIX_SQL,
)
