"""Assign log rows to timeline slices and determine the observed day range of each log."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from comeback.operators.skew import estimate_partitions
from comeback.sources.schemas import REGISTER
from comeback.timeline import FIRST_DAY, Slice, Timeline

# Row counts keyed by (log name, day).
DayCounts = Mapping[tuple[str, int], int]

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class ObservedSlice(Slice):
    """A snapshot trimmed to the first and last day on which a log has rows."""

    row_count: int


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs, adding a leading ``log_name`` column that identifies the source."""
    return union_all(
        log.select(F.lit(name).alias("log_name"), "*") for name, log in logs.items()
    )


def within(df: DataFrame, slices: Sequence[Slice], day: str = "day") -> DataFrame:
    """Filter to the overall day range of the slices, with a predicate that can be pushed down."""
    first_day = min(s.first_day for s in slices)
    last_day = max(s.last_day for s in slices)
    return df.filter(f"{day} BETWEEN {first_day} AND {last_day}")


def estimate_slice_partitions(
    log: DataFrame, slices: Sequence[Slice], weight: int = 1
) -> int:
    """Estimate partitions for the slices' rows times ``weight``. Observed slices avoid a scan."""
    observed_counts = [s.row_count for s in slices if isinstance(s, ObservedSlice)]
    row_count = max(observed_counts) if observed_counts else within(log, slices).count()
    return estimate_partitions(log.sparkSession, row_count * weight)


def explode_slices(
    df: DataFrame, slices: Sequence[Slice], day: str = "day"
) -> DataFrame:
    """Explode each row into one row per slice containing its day, without a join or a shuffle.

    Adds the slice's ``snapshot_id``, ``role``, ``begin_day`` and ``end_day``.
    """
    return _explode_slice_array(within(df, slices, day), _slice_array(slices), day)


def explode_slices_by_log(
    df: DataFrame, slices: Mapping[str, Sequence[Slice]]
) -> DataFrame:
    """Explode rows like ``explode_slices``, using the slices for each row's ``log_name``."""
    cases = " ".join(
        f"WHEN '{name}' THEN {_slice_array(log_slices)}"
        for name, log_slices in slices.items()
    )
    return _explode_slice_array(df, f"CASE log_name {cases} END", "day")


def _slice_array(slices: Sequence[Slice]) -> str:
    structs = ", ".join(
        f"({s.snapshot_id}L AS snapshot_id, '{s.role}' AS role,"
        f" {s.first_day} AS begin_day, {s.last_day} AS end_day)"
        for s in slices
    )
    return f"array({structs})"


def _explode_slice_array(df: DataFrame, slice_array: str, day: str) -> DataFrame:
    exploded = df.selectExpr(f"inline({slice_array})", "*")
    return exploded.filter(f"{day} BETWEEN begin_day AND end_day")


def slice_of_log(log_name: str, days: Slice) -> Slice:
    """Return a slice's day range for a log. Sign-ups start at day 1, as users stay registered."""
    return replace(days, first_day=FIRST_DAY) if log_name == REGISTER.name else days


def rows_by_day(
    logs: Mapping[str, DataFrame], timeline: Timeline
) -> dict[tuple[str, int], int]:
    """Count rows per log and timeline day, in a single job that reads only the day columns."""
    days = union_all(
        log.filter(timeline.holds()).selectExpr(f"{index} AS log", "day")
        for index, log in enumerate(logs.values())
    )
    log_names = list(logs)
    return {
        (log_names[index], day): n
        for index, day, n in days.groupBy("log", "day").count().collect()
    }


def count_days(
    logs: Mapping[str, DataFrame],
    timeline: Timeline,
    day_counts: DayCounts | None = None,
) -> DayCounts:
    """Return row counts per log and day, using precomputed ``day_counts`` if given to skip a scan."""
    if day_counts is None:
        return rows_by_day(logs, timeline)
    days = range(FIRST_DAY, timeline.last_day + 1)
    return {
        (name, day): n
        for (name, day), n in day_counts.items()
        if name in logs and day in days
    }


def get_day_counts(
    logs: Mapping[str, DataFrame],
    timeline: Timeline,
    day_counts: DayCounts | None = None,
) -> dict[str, list[ObservedSlice]]:
    """Return each log's snapshots trimmed to its observed days. Empty snapshots keep their range.

    Ages and lookback windows are measured from the log's last observed day, not the snapshot's end,
    so late-arriving data does not make every user appear inactive. The logs are scanned only if
    ``day_counts`` is not provided.
    """
    log_day_counts = count_days(logs, timeline, day_counts).items()

    def trim_snapshot(name: str, snapshot: Slice) -> ObservedSlice:
        days = range(snapshot.first_day, snapshot.last_day + 1)
        counts = {
            day: n
            for (log_name, day), n in log_day_counts
            if log_name == name and day in days
        }
        first_day = min(counts, default=snapshot.first_day)
        last_day = max(counts, default=snapshot.last_day)
        return ObservedSlice(
            snapshot.snapshot_id,
            snapshot.role,
            first_day,
            last_day,
            sum(counts.values()),
        )

    return {
        name: [trim_snapshot(name, snapshot) for snapshot in timeline.feature_slices]
        for name in logs
    }


def observe_log(log: DataFrame, timeline: Timeline) -> list[ObservedSlice]:
    """Return the observed slices of a single log. See ``get_day_counts``."""
    return get_day_counts({"log": log}, timeline)["log"]


def with_day_number(
    events: DataFrame, timestamp_col: str, first_date: date, last_day: int
) -> DataFrame:
    """Add a ``day`` column with ``first_date`` as day 1, keeping days 1 through ``last_day``.

    The result is independent of the session time zone: instants use their UTC date. The filter
    bounds use the column's own type to allow predicate pushdown.
    """
    data_type = events.schema[timestamp_col].dataType
    dates = [F.lit(first_date), F.lit(first_date + timedelta(last_day))]
    if isinstance(data_type, TimestampType):
        epoch_day = F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast(
            "int"
        )
        epoch_seconds = (F.unix_date(d).cast("long") * _SECONDS_PER_DAY for d in dates)
        bounds = list(map(F.timestamp_seconds, epoch_seconds))
    else:
        epoch_day = F.unix_date(F.col(timestamp_col).cast("date"))
        bounds = [
            d.cast(data_type if isinstance(data_type, TimestampNTZType) else DateType())
            for d in dates
        ]
    events = events.filter(
        (F.col(timestamp_col) >= bounds[0]) & (F.col(timestamp_col) < bounds[1])
    )
    return events.withColumn("day", epoch_day - F.unix_date(dates[0]) + FIRST_DAY)
