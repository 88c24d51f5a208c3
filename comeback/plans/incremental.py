"""Incrementally update stored tables with late-arriving deliveries and new days.

The first run for an output folder builds its table from the typed logs. Each run then applies only
unprocessed deliveries or loads, so reruns and restarts are idempotent. Delivered lines are treated
as events in addition to those in the typed logs. The user and label tables are tied to a single
timeline, so using a different timeline with the same folder raises an error.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.concurrency import map_concurrently
from comeback.functions import day_features as days
from comeback.functions.expressions import apply_name_template
from comeback.functions.lookback import FULL_WINDOW
from comeback.operators.daily import (
    count_by_day,
    day_histogram,
    explode_histograms,
    summarize_days,
    with_history,
)
from comeback.operators.labels import label_evidence, label_of
from comeback.operators.signups import SIGNUP_ORDER, first_signups
from comeback.operators.slicing import DayCounts, count_days, union_logs
from comeback.plans.ingestion import ingest_delivery
from comeback.sources.files import output_folder, read_json, write_json
from comeback.sources.keyed_table import KeyedTable
from comeback.sources.schemas import EVENT_LOGS, LOGS
from comeback.sources.tables import read_logs_with_counts, read_logs, read_parquet
from comeback.sources.versions import VersionStore, pin_settings
from comeback.timeline import (
    DEFAULT_TIMELINE,
    FIRST_DAY,
    SNAPSHOT_USER,
    Slice,
    Timeline,
)

Logs = Mapping[str, DataFrame]

LOG_USER = ["log_name", "user_id"]
LOG_USER_DAY = [*LOG_USER, "day"]
STATE_SCHEMA = "log_name string, user_id bigint, events_by_day array<bigint>"

# Sidecar file for each state version, recording the number of rows loaded per log and day.
_LOADED_ROWS_FILE = "_loaded_rows.json"


def _upsert_deliveries(
    data_dir: str,
    output_dir: str,
    table_name: str,
    keys: list[str],
    start: DataFrame,
    build_updates: Callable[[KeyedTable, Logs], DataFrame],
) -> DataFrame:
    """Upsert ``build_updates(table, late_logs)`` for each delivery not yet applied to the table.

    The line store deduplicates overlapping deliveries, so each line appears in only one of them.
    """
    spark = start.sparkSession
    table = KeyedTable(spark, f"{output_dir}/{table_name}", keys, start.schema)
    steps = [
        lambda: ingest_delivery(spark, data_dir, output_dir),
        lambda: table.upsert("start", start),
    ]
    line_store, _ = map_concurrently(spark, lambda step: step(), steps)
    for delivery in line_store.deliveries:
        if not table.has(delivery.label):
            late_logs = {log: line_store.log(log, [delivery]) for log in LOGS}
            table.upsert(delivery.label, build_updates(table, late_logs))
    return table.read()


def merge_late_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving events into the stored counts per log, user and day.

    ``late_count`` is the number of late events included in ``event_count``.
    """

    def count_daily_events(logs: Logs) -> DataFrame:
        return union_logs({name: count_by_day(logs[name]) for name in EVENT_LOGS})

    def build_updates(table: KeyedTable, late_logs: Logs) -> DataFrame:
        return table.with_stored(count_daily_events(late_logs)).selectExpr(
            *LOG_USER_DAY,
            "coalesce(event_count, 0) + events AS event_count",
            "coalesce(late_count, 0) + events AS late_count",
        )

    initial_df = count_daily_events(read_logs(spark, data_dir, EVENT_LOGS)).selectExpr(
        *LOG_USER_DAY, "events AS event_count", "0L AS late_count"
    )
    output_dir = output_folder(spark, output_dir, "late-counts")
    return _upsert_deliveries(
        data_dir, output_dir, "daily_counts", LOG_USER_DAY, initial_df, build_updates
    )


def upsert_registrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Upsert late-arriving sign-ups into the users table, keeping each user's earliest sign-up.

    ``outcome`` compares each row with the initial table: ``inserted``, ``updated`` or ``kept``.
    """
    update_cols = ("user_id", "late.day", "late.register_type", "late.device_type")

    def get_first_signups(logs: Logs) -> DataFrame:
        return first_signups(logs["register"], timeline.feature_slices[-1])

    def build_updates(table: KeyedTable, late_logs: Logs) -> DataFrame:
        outcome_expr = (
            "if(coalesce(outcome, 'inserted') = 'inserted', 'inserted', 'updated')"
        )
        return (
            table.with_stored(
                get_first_signups(late_logs).selectExpr(
                    "user_id", f"{SIGNUP_ORDER} AS late"
                )
            )
            .filter(f"outcome IS NULL OR late < {SIGNUP_ORDER}")
            .selectExpr(*update_cols, f"{outcome_expr} AS outcome")
        )

    initial_df = get_first_signups(read_logs(spark, data_dir, ["register"])).withColumn(
        "outcome", F.lit("kept")
    )
    output_dir = output_folder(spark, output_dir, "registrations")
    pin_settings(spark, f"{output_dir}/users", timeline)
    users_df = _upsert_deliveries(
        data_dir, output_dir, "users", ["user_id"], initial_df, build_updates
    )
    return users_df.withColumnRenamed("day", "register_day")


def relabel_after_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Update the stored labels: insert new users and relabel those with late-arriving activity.

    The table also keeps unlabelled activity for users with no sign-up record yet, so a late
    sign-up can be labelled without rescanning the logs.
    """
    keys = list(SNAPSHOT_USER)
    evidence_cols = ("register_day", "first_active_day")
    label_expr = label_of(timeline)

    def build_evidence(logs: Logs) -> DataFrame:
        return label_evidence(logs, timeline).filter(
            f"snapshot_id <= {len(timeline.label_slices)}"
        )

    def build_updates(table: KeyedTable, late_logs: Logs) -> DataFrame:
        merge_exprs = {name: f"least({name}, late_{name})" for name in evidence_cols}
        late_df = build_evidence(late_logs).withColumnsRenamed(
            {name: f"late_{name}" for name in evidence_cols}
        )
        return (
            table.with_stored(late_df)
            .filter(
                " OR ".join(
                    f"{name} IS DISTINCT FROM {expr}"
                    for name, expr in merge_exprs.items()
                )
            )
            .withColumns({name: F.expr(expr) for name, expr in merge_exprs.items()})
            .selectExpr(*keys, *evidence_cols, "old_label", f"{label_expr} AS label")
        )

    initial_df = build_evidence(read_logs(spark, data_dir))
    initial_df = initial_df.selectExpr(
        "*", f"{label_expr} AS old_label", f"{label_expr} AS label"
    )
    output_dir = output_folder(spark, output_dir, "labels")
    pin_settings(spark, f"{output_dir}/labels", timeline)
    labels_df = _upsert_deliveries(
        data_dir, output_dir, "labels", keys, initial_df, build_updates
    )
    return labels_df.filter("label IS NOT NULL").select(*keys, "old_label", "label")


def apply_load(
    state_df: DataFrame,
    logs: Logs,
    log_days: Sequence[tuple[str, int]],
    snapshot: Slice,
) -> DataFrame:
    """Overwrite each user's ``events_by_day`` entries for the (log, day) pairs in ``log_days``."""
    log_days_sql = ", ".join(f"('{name}', {day})" for name, day in log_days)
    day_filters = {
        name: F.col("day").isin([day for log, day in log_days if log == name])
        for name in logs
    }
    histograms = {
        name: day_histogram(logs[name].filter(day_filters[name]), snapshot)
        for name in logs
    }
    updates_df = union_logs(histograms).withColumnRenamed("events_by_day", "added")
    retained_expr = f"transform(events_by_day, (n, i) -> if((log_name, i + {FIRST_DAY}) IN ({log_days_sql}), 0, n))"
    merge_expr = f"zip_with(nvl({retained_expr}, array()), nvl(added, array()), (a, b) -> nvl(a, 0) + nvl(b, 0))"
    return state_df.join(updates_df, LOG_USER, "full").selectExpr(
        *LOG_USER, f"{merge_expr} AS events_by_day"
    )


def _advance_state(
    spark: SparkSession, folder: str, logs: Logs, present: DayCounts, timeline: Timeline
) -> DataFrame:
    """Write a state version for each snapshot that has days to load, and return the latest state."""
    state_store = VersionStore(spark, folder)
    paths = [version.path for version in state_store.committed[-1:]]
    manifests = (read_json(spark, f"{path}/{_LOADED_ROWS_FILE}") for path in paths)
    loaded_counts = {
        (name, day): count for manifest in manifests for name, day, count in manifest
    }
    if incomplete_days := sorted(
        key for key, count in present.items() if count < loaded_counts.get(key, 0)
    ):
        raise ValueError(
            f"the logs hold only a part of days that were loaded before: {incomplete_days}"
        )
    for snapshot in timeline.feature_slices:
        pending_counts = {
            (name, day): count
            for (name, day), count in present.items()
            if day <= snapshot.last_day and count > loaded_counts.get((name, day), 0)
        }
        if not pending_counts:
            continue
        loaded_counts |= pending_counts
        next_state_df = apply_load(
            read_parquet(spark, paths, STATE_SCHEMA),
            logs,
            list(pending_counts),
            snapshot,
        )

        def write_state(path: str, state_df: DataFrame = next_state_df) -> None:
            state_df.write.parquet(path)
            write_json(
                spark,
                f"{path}/{_LOADED_ROWS_FILE}",
                [(*key, n) for key, n in loaded_counts.items()],
            )

        paths = [state_store.add(f"day-{snapshot.last_day}", write_state).path]
    return read_parquet(spark, paths, STATE_SCHEMA)


def roll_features_forward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
) -> DataFrame:
    """Update stored per-user state with each snapshot's new days, and return the latest features.

    The state holds each user's daily event counts. It cannot be aggregated further because the
    recency weights change with the end day. To add a week, append its end day to the timeline and
    rerun.

    Only days present in a log are marked as loaded. Later runs load new days and reload any day
    whose row count has increased. A previously loaded day may be absent from the logs, but raises
    an error if it is present with fewer rows.
    """
    folder = f"{output_folder(spark, output_dir, 'rolling')}/user_state"
    logs, known_counts = read_logs_with_counts(spark, data_dir, EVENT_LOGS)
    state_df = _advance_state(
        spark, folder, logs, count_days(logs, timeline, known_counts), timeline
    )
    user_days_df = explode_histograms(state_df, LOG_USER)
    end_days_df = user_days_df.groupBy("log_name").agg(F.max("day").alias("end_day"))
    features = (
        apply_name_template("total_count_{}", days.trailing_counts([FULL_WINDOW, 7]))
        | apply_name_template("decay_{}", days.decayed_counts([FULL_WINDOW]))
        | apply_name_template("{}", days.recency_features(), ("first_day", "rest_day"))
        | {"max_gap": days.pause_stats()["max"]}
        | apply_name_template("count_{}", days.volume_stats(), ("mean", "std"))
    )
    history_df = with_history(user_days_df, LOG_USER).join(
        F.broadcast(end_days_df), "log_name"
    )
    return summarize_days(history_df, features, LOG_USER)
