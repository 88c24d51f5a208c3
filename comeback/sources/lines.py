"""Deduplicate delivered log lines, parse them into typed rows and quarantine invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comeback.functions.expressions import to_select_exprs
from comeback.sources.log_store import LogStore
from comeback.sources.schemas import COMMON_COLUMNS, LOGS, RAW_LINES_SCHEMA, LogSchema
from comeback.sources.tables import read_parquet
from comeback.sources.versions import Version

LINE_KEY = ("file_name", "line_no")
QUARANTINE = "quarantine"
_LINE_KEY_SCHEMA = "file_name string, line_no bigint"

# Bitmap index of ingested lines, with one bit per line and 64 lines per row. It is sorted by a hash
# of the file name, so a delivery can skip index data unrelated to its files.
_INDEX = "index"
_INDEX_SCHEMA = "bucket bigint, file_name string, block bigint, bits bigint"
_INDEX_KEY = {
    "bucket": "pmod(xxhash64(file_name), 4096)",
    "file_name": "file_name",
    "block": "shiftright(line_no, 6)",
}
_LINE_BIT = "shiftleft(1L, int(line_no & 63))"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` according to ``log_name``, adding ``status`` and the columns of all logs.

    After stripping one trailing carriage return, a valid line has exactly its log's fields,
    tab-separated, in ASCII digits and within range. ``status`` is ``ok`` or the first failed check:
    ``unknown_log``, ``field_count``, ``not_a_number`` or ``out_of_range``. The parsed columns are
    null unless the status is ``ok``.
    """
    field_count_cases = " ".join(
        f"WHEN '{log.name}' THEN {len(log.columns)}" for log in LOGS.values()
    )
    range_check_cases = " ".join(
        f"WHEN '{log.name}' THEN {_range_check_sql(log)}" for log in LOGS.values()
    )
    status_sql = rf"""
        CASE WHEN _width IS NULL THEN 'unknown_log'
             WHEN size(_fields) != _width THEN 'field_count'
             WHEN array_contains(_fields, '') OR _text RLIKE r'[^0-9\t]' THEN 'not_a_number'
             WHEN CASE log_name {range_check_cases} END THEN 'ok'
             ELSE 'out_of_range' END"""
    field_exprs = {
        column: f"try_cast(if(status = 'ok', {_field_sql(column)}, NULL) AS {sql_type})"
        for column, sql_type in COMMON_COLUMNS.items()
    }
    text = F.coalesce("line_text", F.lit(""))
    # One field beyond the widest schema is enough to detect extra fields, however long the line is.
    split_limit = max(len(log.columns) for log in LOGS.values()) + 1
    return (
        lines_df.withColumn(
            "_text", F.left(text, F.length(text) - text.endswith("\r").cast("int"))
        )
        .withColumn("_fields", F.split("_text", "\t", split_limit))
        .withColumn("_width", F.expr(f"CASE log_name {field_count_cases} END"))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(*lines_df.columns, "status", *to_select_exprs(field_exprs))
    )


def _range_check_sql(log: LogSchema) -> str:
    return " AND ".join(
        f"try_cast(get(_fields, {position}) AS bigint) <= {limit}"
        for position, limit in enumerate(log.limits.values())
    )


def _field_sql(common_name: str) -> str:
    cases = " ".join(
        f"WHEN '{log.name}' THEN get(_fields, {position})"
        for log in LOGS.values()
        for position, column in enumerate(log.columns)
        if log.common_name(column) == common_name
    )
    return f"CASE log_name {cases} END"


class LineStore:
    """Deduplicated store of delivered lines, made up of four typed log tables and a quarantine.

    Lines are keyed by file name and line number, which are stored with each row. Each delivery is
    one load into the folder's ``LogStore``: new valid lines are written once, partitioned by day,
    and committed together with the quarantined lines and the index.

    Deduplication uses the index and never scans the tables. Delivery n writes a compacted index of
    the last k deliveries, where k is the largest power of two that divides n. The full index thus
    spans at most log2(n) + 1 folders, and each entry is rewritten at most that many times.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._logs = LogStore(spark, data_dir)

    @property
    def deliveries(self) -> list[Version]:
        return self._logs.deliveries

    def has(self, delivery_id: str) -> bool:
        return delivery_id in self._logs.loads

    def ingest(self, delivery_id: str, lines_df: DataFrame) -> None:
        """Store the new lines in ``lines_df``, unless ``delivery_id`` was already ingested."""
        if not self.has(delivery_id):
            parsed_df = parse_lines(self._unseen(lines_df)).persist()
            try:
                self._route(delivery_id, parsed_df)
            finally:
                parsed_df.unpersist()

    def log(self, name: str, deliveries: Sequence[Version] | None = None) -> DataFrame:
        """Read a log's valid rows from all or the given deliveries, naming the day column ``day``."""
        log = LOGS[name]
        df = self._logs.read(
            log,
            self.deliveries if deliveries is None else deliveries,
            extra=StructType.fromDDL(_LINE_KEY_SCHEMA),
        )
        return df.withColumnRenamed(log.day_column, "day")

    def quarantine(self) -> DataFrame:
        """Read the quarantined raw lines with their ``status``."""
        paths = [f"{version.path}/{QUARANTINE}" for version in self.deliveries]
        return read_parquet(self._spark, paths, f"{RAW_LINES_SCHEMA}, status string")

    def _index(self, after: int = 0) -> DataFrame:
        """Read the index entries, skipping the first ``after`` deliveries. Keys may be duplicated."""
        deliveries = self.deliveries
        paths, delivery_number = [], len(deliveries)
        while delivery_number > after:
            paths.append(f"{deliveries[delivery_number - 1].path}/{_INDEX}")
            delivery_number &= delivery_number - 1
        return read_parquet(self._spark, paths, _INDEX_SCHEMA)

    def _unseen(self, lines_df: DataFrame) -> DataFrame:
        distinct_df = lines_df.select(*LINE_KEY, "log_name", "line_text").distinct()
        if not self.deliveries:
            return distinct_df
        buckets = [
            row[0]
            for row in lines_df.selectExpr(_INDEX_KEY["bucket"]).distinct().collect()
        ]
        index_df = _merge_index_entries(
            self._index().filter(F.col("bucket").isin(buckets))
        )
        return (
            distinct_df.selectExpr(*to_select_exprs(_INDEX_KEY), "* EXCEPT (file_name)")
            .join(index_df, list(_INDEX_KEY), "left")
            .filter(f"coalesce(bits, 0) & {_LINE_BIT} = 0")
            .select(distinct_df.columns)
        )

    def _route(self, delivery_id: str, parsed_df: DataFrame) -> None:
        logs = {
            name: parsed_df.filter(f"status = 'ok' AND log_name = '{name}'")
            for name in LOGS
        }
        invalid_df = parsed_df.filter("status != 'ok'").select(
            *LINE_KEY, "log_name", "line_text", "status"
        )
        delivery_count = len(self.deliveries)
        index_df = parsed_df.selectExpr(
            *to_select_exprs(_INDEX_KEY | {"bits": _LINE_BIT})
        )
        index_df = _merge_index_entries(
            index_df.unionByName(
                self._index(after=delivery_count & (delivery_count + 1))
            )
        )
        side_tables = {
            QUARANTINE: invalid_df.hint("rebalance"),
            _INDEX: index_df.sortWithinPartitions(*_INDEX_KEY),
        }
        self._logs.load(
            delivery_id, logs, late=True, extra=LINE_KEY, beside=side_tables
        )


def _merge_index_entries(index_df: DataFrame) -> DataFrame:
    return index_df.groupBy(*_INDEX_KEY).agg(F.bit_or("bits").alias("bits"))
