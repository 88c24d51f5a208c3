"""Jobs that ingest log files and validate the logs before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.concurrency import map_concurrently
from comeback.operators.quality import (
    flag_user_presence,
    profile_columns,
    quality_report,
)
from comeback.operators.slicing import union_all, union_logs
from comeback.sources import tables
from comeback.sources.files import exists, output_folder
from comeback.sources.inbox import delivery_path, read_delivery
from comeback.sources.lines import LINE_KEY, LineStore
from comeback.sources.log_store import LogStore
from comeback.sources.schemas import COMMON_COLUMNS, EVENT_LOGS, LOGS, LogSchema
from comeback.sources.versions import fingerprint, publish
from comeback.timeline import DEFAULT_TIMELINE, FIRST_DAY, Timeline


def ingest_delivery(spark: SparkSession, data_dir: str, output_dir: str) -> LineStore:
    """Ingest raw lines from ``data_dir`` into the day-partitioned store at ``output_dir``."""
    store = LineStore(spark, output_dir)
    delivery_id = f"lines-{fingerprint(spark, [delivery_path(spark, data_dir)])}"
    if not store.has(delivery_id):
        store.ingest(delivery_id, read_delivery(spark, data_dir))
    return store


def stored_lines(store: LineStore) -> DataFrame:
    """Return all valid and quarantined lines with their status and parsed fields."""
    valid_df = union_logs({name: store.log(name) for name in LOGS}).withColumn(
        "status", F.lit("ok")
    )
    lines_df = union_all([valid_df, store.quarantine()])
    return lines_df.select(*LINE_KEY, "log_name", "status", *COMMON_COLUMNS)


def ingest_raw_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into four typed tables and a quarantine, and return the stored lines.

    Redelivered lines are deduplicated within and across runs. The tables are partitioned by day,
    and row counts are recorded on write. Any job that reads the logs can use ``output_dir`` as
    its input.
    """
    return stored_lines(
        ingest_delivery(spark, data_dir, output_folder(spark, output_dir, "ingest"))
    )


def store_logs_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load logs and late-arriving deliveries into a day-partitioned store and return its manifest.

    The first run into ``output_dir`` does a full load of any typed logs in ``data_dir``. Every run
    appends the delivery's valid lines, deduplicated by file name and line number, and quarantines
    the invalid ones. Downstream jobs that use ``output_dir`` as input read only the day partitions
    they need and look up each log's bounds in the manifest.

    Returns one row per log and day, with null days reported as ``none``. ``late_rows`` counts rows
    from deliveries, and ``rows_to_day`` is the log's cumulative row count from day 1.
    """
    output_dir = output_folder(spark, output_dir, "store")
    if (store := LogStore(spark, output_dir)).has_only_deliveries:
        has_logs = tables.has_typed_logs(spark, data_dir)
        if not has_logs and not exists(spark, delivery_path(spark, data_dir)):
            raise FileNotFoundError(f"{data_dir} has neither logs nor a delivery")
        store.load("typed-logs", tables.read_logs(spark, data_dir) if has_logs else {})
    if exists(spark, delivery_path(spark, data_dir)):
        ingest_delivery(spark, data_dir, output_dir)

    schema = "log_name string, day int, row_count bigint, late_rows bigint"
    is_valid_day = F.col("day") >= FIRST_DAY
    running_total = F.sum(F.when(is_valid_day, F.col("row_count")))
    return tables.create_small_dataframe(
        spark, LogStore(spark, output_dir).entries, schema
    ).select(
        "log_name",
        F.coalesce(F.col("day").cast("string"), F.lit("none")).alias("day_name"),
        "row_count",
        "late_rows",
        running_total.over(Window.partitionBy("log_name").orderBy("day")).alias(
            "rows_to_day"
        ),
    )


def scan_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the logs as TSV, read them back with strict parsing and profile every column.

    If the round trip is lossless, the profile exactly matches that of the source tables.
    """

    def export_logs(folder: str) -> None:
        def export_log(log: LogSchema) -> None:
            df = tables.read_stored_log(spark, data_dir, log)
            tables.file_writer(df, "tsv").save(
                tables.table_path(folder, log.table, "tsv")
            )

        map_concurrently(spark, export_log, LOGS.values())

    version_label = fingerprint(spark, tables.get_log_paths(spark, data_dir))
    export_dir = publish(
        spark,
        f"{output_folder(spark, output_dir, 'scan')}/text",
        version_label,
        export_logs,
    )
    return profile_columns(
        {
            name: tables.read_stored_log(spark, export_dir, log)
            for name, log in LOGS.items()
        }
    )


def log_quality_report(
    spark: SparkSession, data_dir: str, timeline: Timeline = DEFAULT_TIMELINE
) -> DataFrame:
    """Count nulls, invalid days, unknown codes, duplicates and unregistered-user rows per log.

    Raises if a log's column names or types do not match its declared schema.
    """
    return quality_report(tables.read_logs(spark, data_dir), timeline)


def active_ids_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user in the event logs, with per-log presence flags and a registration flag."""
    presence_columns = [f"in_{name}" for name in EVENT_LOGS]
    return (
        flag_user_presence(tables.read_logs(spark, data_dir))
        .filter(" OR ".join(presence_columns))
        .selectExpr("user_id", *presence_columns, "in_register AS registered")
    )
