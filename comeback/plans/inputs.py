"""Read the inputs of the feature jobs: the logs and their observed day ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from comeback.operators.slicing import ObservedSlice, get_day_counts
from comeback.sources.schemas import LOGS
from comeback.sources.tables import read_logs_with_counts
from comeback.timeline import Timeline


def read_logs_with_slices(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline,
    log_names: Iterable[str] = LOGS,
) -> tuple[dict[str, DataFrame], dict[str, list[ObservedSlice]]]:
    """Return the logs and their observed slices, using the store manifest, if any, to avoid a scan."""
    logs, day_counts = read_logs_with_counts(spark, data_dir, log_names)
    return logs, get_day_counts(logs, timeline, day_counts)


def read_log_with_slices(
    spark: SparkSession, data_dir: str, timeline: Timeline, log_name: str
) -> tuple[DataFrame, list[ObservedSlice]]:
    """Return a single log and its observed slices. See ``read_logs_with_slices``."""
    logs, slices = read_logs_with_slices(spark, data_dir, timeline, [log_name])
    return logs[log_name], slices[log_name]
