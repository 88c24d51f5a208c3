"""Data profiling and quality checks for validating the logs before a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from comeback.concurrency import map_concurrently
from comeback.functions.expressions import Expressions, columns, to_select_exprs, stack
from comeback.operators.skew import estimate_partitions, repartition_by_key
from comeback.operators.slicing import union_all, union_logs
from comeback.sources.schemas import ACTIONS, PAGES, REGISTER, REGISTER_TYPES
from comeback.timeline import Timeline

KNOWN_CODES = {"register_type": REGISTER_TYPES, "page": PAGES, "action_type": ACTIONS}


def aggregate_with_empty_groups(
    df: DataFrame, groups: Sequence[Mapping[str, object]], aggregates: Expressions
) -> DataFrame:
    """Aggregate by group, returning a row for each of ``groups`` even if it is empty.

    Each group maps column names to SQL literals. It is added to the input as a placeholder row
    with nulls in all other columns.
    """
    placeholders = df.sparkSession.sql(f"SELECT {stack(groups)}")
    return union_all([df, placeholders]).groupBy(*groups[0]).agg(*columns(aggregates))


def profile_columns(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and distinct counts, min and max for each log and integer column."""
    log_columns = [
        (log_name, column) for log_name, log in logs.items() for column in log.columns
    ]
    unpivoted = union_all(
        log.selectExpr(
            stack(
                [
                    {
                        "position": log_columns.index((log_name, column)),
                        "value": f"bigint({column})",
                    }
                    for column in log.columns
                ]
            )
        )
        for log_name, log in logs.items()
    )
    profile_exprs = {
        "row_count": "coalesce(sum(count), 0)",
        "null_count": "coalesce(sum(if(value IS NULL, count, 0)), 0)",
        "distinct_count": "count(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
    }
    log_names, column_names = (
        ", ".join(f"'{name}'" for name in names) for names in zip(*log_columns)
    )
    return aggregate_with_empty_groups(
        unpivoted.groupBy("position", "value").count(),
        [{"position": position} for position in range(len(log_columns))],
        profile_exprs,
    ).selectExpr(
        f"array({log_names})[position] AS log_name",
        f"array({column_names})[position] AS column_name",
        *profile_exprs,
    )


def quality_report(logs: Mapping[str, DataFrame], timeline: Timeline) -> DataFrame:
    """Return each log's row count, user count and number of rows failing each quality check.

    Rows are pre-aggregated by user and day to keep the join with sign-ups small and avoid skew.
    """
    spark = logs[REGISTER.name].sparkSession
    partition_counts = map_concurrently(
        spark, lambda log: estimate_partitions(spark, log.count()), logs.values()
    )
    partitions_by_log = dict(zip(logs, partition_counts))
    signups = repartition_by_key(
        logs[REGISTER.name], ["user_id"], max(partition_counts)
    ).groupBy("user_id")
    signups = signups.agg(*columns({"signed_up": "min(day)", "signups": "count(*)"}))
    metric_exprs = {
        "row_count": "row_count",
        "null_day_rows": "if(day IS NULL, row_count, 0)",
        "outside_day_rows": f"if(NOT {timeline.holds()}, row_count, 0)",
        "incomplete_rows": "incomplete_rows",
        "unknown_code_rows": "unknown_code_rows",
        "repeated_rows": "0L",  # Duplicates are counted separately.
        "unregistered_rows": "if(signups IS NULL, row_count, 0)",
        "early_rows": "if(day < signed_up, row_count, 0)",
    }
    user_days = union_logs(
        {
            name: _count_row_defects(logs[name], n)
            for name, n in partitions_by_log.items()
        }
    )
    duplicate_counts = union_logs(
        {
            name: _count_duplicate_rows(logs[name], n)
            for name, n in partitions_by_log.items()
        }
    )
    user_metrics = (
        repartition_by_key(user_days, ["user_id"], max(partition_counts))
        .join(signups.hint("merge"), "user_id", "left")
        .groupBy("log_name", "user_id")
        .agg(*columns({name: f"sum({expr})" for name, expr in metric_exprs.items()}))
    )
    total_exprs = {name: f"coalesce(sum({name}), 0)" for name in metric_exprs}
    return aggregate_with_empty_groups(
        union_all([user_metrics, duplicate_counts]),
        [{"log_name": f"'{name}'"} for name in logs],
        {"row_count": total_exprs["row_count"], "user_count": "count(user_id)"}
        | total_exprs,
    )


def _count_duplicate_rows(log: DataFrame, partitions: int) -> DataFrame:
    """Return one row with total minus distinct rows. Partitions on all columns to avoid user skew."""
    row_counts = (
        repartition_by_key(log, log.columns, partitions).groupBy(*log.columns).count()
    )
    return row_counts.selectExpr("sum(count - 1) AS repeated_rows")


def _count_row_defects(log: DataFrame, partitions: int) -> DataFrame:
    """Count total, incomplete and unknown-code rows per user and day. These need the raw rows."""
    unknown_code_checks = [
        f"{c} NOT IN {codes}" for c, codes in KNOWN_CODES.items() if c in log.columns
    ]
    null_checks = [f"{column} IS NULL" for column in log.columns]
    count_exprs = {
        "row_count": "count(*)",
        "incomplete_rows": "count_if(incomplete)",
        "unknown_code_rows": "count_if(unknown_code)",
    }
    flag_exprs = {
        "incomplete": " OR ".join(null_checks),
        "unknown_code": " OR ".join(unknown_code_checks) or "false",
    }
    group_keys = ["user_id", "day"]
    flagged_rows = repartition_by_key(
        log.selectExpr(*group_keys, *to_select_exprs(flag_exprs)),
        group_keys,
        partitions,
    )
    return flagged_rows.groupBy(*group_keys).agg(*columns(count_exprs))


def flag_user_presence(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per user in any log, with an ``in_<log>`` flag per log. Reads only ``user_id``."""
    user_log_bits = union_all(
        log.selectExpr("user_id", f"{1 << bit} AS logs")
        for bit, log in enumerate(logs.values())
    )
    flag_exprs = {
        f"in_{name}": f"bit_get(logs, {bit}) = 1" for bit, name in enumerate(logs)
    }
    user_bitmasks = user_log_bits.groupBy("user_id").agg(
        *columns({"logs": "bit_or(logs)"})
    )
    return user_bitmasks.selectExpr("user_id", *to_select_exprs(flag_exprs))
