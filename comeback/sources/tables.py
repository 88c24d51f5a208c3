"""Read input tables from a data directory, using explicit schemas where the columns are fixed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.concurrency import map_concurrently
from comeback.sources import files
from comeback.sources.log_store import LogStore
from comeback.sources.schemas import FOLD_SCORES_SCHEMA, LOGS, LogSchema
from comeback.sources.versions import fingerprint

RAW_LINES = "raw_lines"
EXAMPLES = "model_examples"
FOLD_SCORES = "prior_scores"

# A reduced feature matrix is partitioned into example_set=train and example_set=score.
EXAMPLE_SET = "example_set"

# Spark data source and options for each file format. CSV files have a header and TSV files do not.
# Malformed records fail the read.
FILE_FORMATS = {
    "parquet": ("parquet", {}),
    "tsv": ("csv", {"sep": "\t", "header": "false", "mode": "FAILFAST"}),
    "csv": ("csv", {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}),
}


def table_path(data_dir: str, table: str, file_format: str = "parquet") -> str:
    return f"{data_dir}/{table}.{file_format}"


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    source, options = FILE_FORMATS[file_format]
    return spark.read.load(path, source, schema, **options)


def file_writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer compatible with ``read_files``. Text formats store nulls as empty fields."""
    source, options = FILE_FORMATS[file_format]
    return df.write.format(source).options(**options)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    return spark.read.schema(schema).parquet(*paths)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. a per-fold report, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def find_log_store(spark: SparkSession, data_dir: str) -> LogStore | None:
    """Return the store that holds the directory's logs, or None.

    Standalone log tables take precedence over a store that contains only late-arriving rows.
    """
    store = LogStore(spark, data_dir)
    if not store.loads or (
        store.has_only_deliveries and has_typed_logs(spark, data_dir)
    ):
        return None
    return store


def locate_log(spark: SparkSession, data_dir: str, log: LogSchema) -> tuple[str, str]:
    """Return the path and file format of a standalone log table."""
    for file_format in FILE_FORMATS:
        if files.exists(spark, path := table_path(data_dir, log.table, file_format)):
            return path, file_format
    raise FileNotFoundError(
        f"{data_dir} has no {log.table}.{{{','.join(FILE_FORMATS)}}}"
    )


def get_log_paths(
    spark: SparkSession, data_dir: str, log_names: Iterable[str] = LOGS
) -> list[str]:
    """Return the data paths of the given logs, for change detection."""
    if store := find_log_store(spark, data_dir):
        return [path for name in log_names for path in store.paths(LOGS[name])]
    return [locate_log(spark, data_dir, LOGS[name])[0] for name in log_names]


def fingerprint_logs(
    spark: SparkSession, data_dir: str, last_day: int, log_names: Iterable[str] = LOGS
) -> str:
    """Return a fingerprint for detecting changes to the given logs through ``last_day``.

    For standalone tables, any file change alters it. A log store tracks row counts per day, so
    rows for later days do not invalidate existing outputs.
    """
    if store := find_log_store(spark, data_dir):
        return store.label_through(last_day, log_names)
    return fingerprint(spark, get_log_paths(spark, data_dir, log_names))


def read_stored_log(spark: SparkSession, data_dir: str, log: LogSchema) -> DataFrame:
    """Read a log with its stored column names, from the store or else a schema-validated table."""
    if store := find_log_store(spark, data_dir):
        return store.read(log)
    check_log_schema(spark, data_dir, log)
    path, file_format = locate_log(spark, data_dir, log)
    return read_files(spark, path, log.schema, file_format)


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a log and rename its day column to ``day``, as the operators expect."""
    log = LOGS[name]
    return read_stored_log(spark, data_dir, log).withColumnRenamed(
        log.day_column, "day"
    )


def read_logs(
    spark: SparkSession, data_dir: str, log_names: Iterable[str] = LOGS
) -> dict[str, DataFrame]:
    return read_logs_with_counts(spark, data_dir, log_names)[0]


def read_logs_with_counts(
    spark: SparkSession, data_dir: str, log_names: Iterable[str] = LOGS
) -> tuple[dict[str, DataFrame], dict[tuple[str, int], int] | None]:
    """Return the logs and ``read_stored_day_counts``, consistent even during concurrent loads."""
    log_names = list(log_names)
    if store := find_log_store(spark, data_dir):
        logs = (
            store.read(LOGS[n]).withColumnRenamed(LOGS[n].day_column, "day")
            for n in log_names
        )
        return dict(zip(log_names, logs)), store.day_counts
    logs = map_concurrently(spark, partial(read_log, spark, data_dir), log_names)
    return dict(zip(log_names, logs)), None


def has_typed_logs(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the directory contains any of the four logs as a standalone table."""
    names = {
        f"{log.table}.{file_format}"
        for log in LOGS.values()
        for file_format in FILE_FORMATS
    }
    return not names.isdisjoint(files.children(spark, data_dir))


def read_stored_day_counts(
    spark: SparkSession, data_dir: str
) -> dict[tuple[str, int], int] | None:
    """Return row counts per log and day from the manifest, or None if there is no log store."""
    return store.day_counts if (store := find_log_store(spark, data_dir)) else None


def check_log_schema(spark: SparkSession, data_dir: str, log: LogSchema) -> None:
    """Raise if a Parquet log has a missing column or a type mismatch.

    Reading with an explicit schema would silently fill missing columns with nulls. Text files
    have no type metadata, so they are validated line by line on read.
    """
    path, file_format = locate_log(spark, data_dir, log)
    if file_format != "parquet":
        return
    dtypes = dict(spark.read.parquet(path).dtypes)
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in log.schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{log.table}: {'; '.join(mismatches)}")


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a feature matrix with ``snapshot_id``, ``user_id``, ``label`` and feature columns."""
    df = spark.read.parquet(table_path(data_dir, EXAMPLES)).drop(EXAMPLE_SET)
    return df.selectExpr("bigint(snapshot_id) AS snapshot_id", "* EXCEPT (snapshot_id)")


def write_examples(examples: DataFrame, data_dir: str) -> None:
    """Write a feature matrix for ``read_examples``, partitioned by ``snapshot_id``."""
    path = table_path(data_dir, EXAMPLES)
    examples.write.partitionBy("snapshot_id").parquet(path)
    if not any("=" in name for name in files.children(examples.sparkSession, path)):
        # An empty partitioned write creates no data files, so add one to preserve the schema.
        examples.limit(0).write.mode("append").parquet(path)


def read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a previous run's predictions for each fold model and example."""
    return read_files(spark, table_path(data_dir, FOLD_SCORES), FOLD_SCORES_SCHEMA)
