"""Day-partitioned storage for the four logs, with a manifest of row counts to avoid scans.

::

    <log>_log/load=<version>/<log>_day=<day>/    data partitioned by load and day
    manifests/<version>/manifest.json            cumulative row counts per log and day
    manifests/<version>/<table>/                 side tables committed with the load, e.g. bad lines

A load becomes visible when its manifest is committed. Readers only use the paths of committed
loads, so an interrupted load is never read and is retried under a new version.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from comeback.concurrency import map_concurrently
from comeback.sources import files
from comeback.sources.schemas import LOGS, LogSchema
from comeback.sources.versions import Version, VersionStore, fingerprint

# Subdirectory of the data directory that contains the log store.
LOGS_BY_DAY = "logs_by_day"

# Maximum distinct days per load that can be counted with observed metrics during the write.
OBSERVED_DAYS = 1024

_MANIFEST = "manifest.json"


class DayEntry(NamedTuple):
    """Manifest row counts for one log and day. ``day`` is None for rows with a null day."""

    log_name: str
    day: int | None
    row_count: int
    late_rows: int


class LogStore:
    """Append-only log store for a data directory. Each load is applied exactly once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = f"{data_dir}/{LOGS_BY_DAY}"
        self._versions = VersionStore(spark, f"{self._folder}/manifests")
        initial_folders = {name: [] for name in LOGS}
        self._manifest = {
            "loads": [],
            "late_loads": [],
            "folders": initial_folders,
            "days": [],
        }
        if current := self._versions.current:
            self._manifest = files.read_json(spark, f"{current.path}/{_MANIFEST}")

    @property
    def loads(self) -> list[str]:
        """Labels of the committed loads, oldest first. Empty if the store does not exist yet."""
        return self._manifest["loads"]

    @property
    def has_only_deliveries(self) -> bool:
        return self._manifest["late_loads"] == self.loads

    @property
    def deliveries(self) -> list[Version]:
        """Committed loads of late-arriving rows, oldest first."""
        late_labels = set(self._manifest["late_loads"])
        return [
            version
            for version in self._versions.committed
            if version.label in late_labels
        ]

    @property
    def entries(self) -> list[DayEntry]:
        return [DayEntry(**entry) for entry in self._manifest["days"]]

    @property
    def day_counts(self) -> dict[tuple[str, int], int]:
        return {
            entry[:2]: entry.row_count
            for entry in self.entries
            if entry.day is not None
        }

    def label_through(self, last_day: int, log_names: Iterable[str] = LOGS) -> str:
        """Return a fingerprint of the given logs through ``last_day``, ignoring later days.

        Loads are append-only, so within one store equal row counts imply identical data.
        """
        selected = set(log_names)
        entries = [
            e
            for e in self.entries
            if e.log_name in selected and (e.day or 0) <= last_day
        ]
        first_manifest = (
            f"{self._folder}/manifests/{self._manifest['first_version']}/{_MANIFEST}"
        )
        return fingerprint(self._spark, [first_manifest], entries)

    def table_folder(self, log: LogSchema) -> str:
        """Return the base directory for all of a log's loads, committed or not."""
        return f"{self._folder}/{log.table}"

    def paths(
        self, log: LogSchema, loads: Sequence[Version] | None = None
    ) -> list[str]:
        """Return paths of the log's non-empty committed loads, optionally limited to ``loads``."""
        load_dirs = self._manifest["folders"][log.name]
        if loads is not None:
            load_dirs = sorted(
                set(load_dirs) & {_load_folder(version.path) for version in loads}
            )
        return [f"{self.table_folder(log)}/{load_dir}" for load_dir in load_dirs]

    def pattern(self, log: LogSchema) -> str | None:
        """Return ``paths`` as a single glob for Spark readers, or None if the log is empty."""
        load_dirs = ",".join(self._manifest["folders"][log.name])
        return f"{self.table_folder(log)}/{{{load_dirs}}}" if load_dirs else None

    def read(
        self,
        log: LogSchema,
        loads: Sequence[Version] | None = None,
        extra: Iterable[StructField] = (),
    ) -> DataFrame:
        """Read a log with its stored column names. Filters on the day column prune partitions.

        The ``extra`` columns come first and are null for loads written without them.
        """
        schema = StructType([*extra, *log.schema])
        reader = self._spark.read.schema(schema)
        if paths := self.paths(log, loads):
            reader = reader.option("basePath", self.table_folder(log))
        return reader.parquet(*paths).select(schema.names)

    def load(
        self,
        label: str,
        logs: Mapping[str, DataFrame],
        late: bool = False,
        extra: Sequence[str] = (),
        beside: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Append ``logs``, each with a ``day`` column, unless ``label`` is already loaded.

        The ``extra`` columns are stored too. Side tables in ``beside`` are written to the manifest
        directory, so they are committed atomically with the log rows.
        """
        if label in self.loads:
            return

        def write_version(version_path: str) -> None:
            load_dir = _load_folder(version_path)
            new_counts = dict.fromkeys(logs)

            def write_log(log: LogSchema) -> None:
                df = logs[log.name].withColumnRenamed("day", log.day_column)
                df = df.select(*extra, *log.columns)
                path = f"{self.table_folder(log)}/{load_dir}"
                new_counts[log.name] = _write_by_day(df, log.day_column, path)

            write_tasks = [partial(write_log, LOGS[name]) for name in logs]
            for name, side_df in (beside or {}).items():
                write_tasks.append(
                    partial(side_df.write.parquet, f"{version_path}/{name}")
                )
            map_concurrently(self._spark, lambda task: task(), write_tasks)
            first_version = self._manifest.get(
                "first_version", version_path.rpartition("/")[2]
            )
            manifest = {
                "first_version": first_version,
                "loads": [*self.loads, label],
                "late_loads": self._manifest["late_loads"] + ([label] if late else []),
                "folders": {
                    name: (
                        [*existing_dirs, load_dir]
                        if new_counts.get(name)
                        else existing_dirs
                    )
                    for name, existing_dirs in self._manifest["folders"].items()
                },
                "days": [
                    entry._asdict()
                    for entry in _merge_manifest_counts(self.entries, new_counts, late)
                ],
            }
            files.write_json(self._spark, f"{version_path}/{_MANIFEST}", manifest)

        version = self._versions.add(label, write_version)
        self._manifest = files.read_json(self._spark, f"{version.path}/{_MANIFEST}")


def _load_folder(version_path: str) -> str:
    return f"load={version_path.rpartition('/')[2]}"


def _merge_manifest_counts(
    entries: list[DayEntry], new_counts: Mapping[str, Counter[int | None]], late: bool
) -> list[DayEntry]:
    totals = {entry[:2]: entry for entry in entries}
    for name, day_counts in new_counts.items():
        for day, count in day_counts.items():
            _, _, row_count, late_rows = totals.get((name, day), (name, day, 0, 0))
            totals[name, day] = DayEntry(
                name, day, row_count + count, late_rows + count * late
            )
    return list(totals.values())


def _write_by_day(df: DataFrame, day: str, path: str) -> Counter[int | None]:
    """Write Parquet partitioned by ``day`` and return the number of rows written per day.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    observation = Observation()
    # The histogram is exact if there is a bin for every distinct day. A day may span several bins.
    histogram = F.histogram_numeric(F.col(day).cast("double"), F.lit(OBSERVED_DAYS + 1))
    metrics = (histogram.alias("bins"), F.count_if(F.isnull(day)).alias("undated"))
    df.hint("rebalance", day).observe(observation, *metrics).write.partitionBy(
        day
    ).parquet(path)

    counts = Counter({None: observation.get.get("undated", 0)})
    for bin_center, bin_count in observation.get.get("bins") or ():
        counts[round(bin_center)] += round(bin_count)
    if len(counts.keys() - {None}) > OBSERVED_DAYS:
        stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
        counts = Counter(dict(stored_df.groupBy(day).count().collect()))
    return +counts
