"""Materialize one table per feature family, so a log change rebuilds only dependent families."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comeback.concurrency import map_concurrently
from comeback.operators.joining import joining_partitions
from comeback.operators.matrix import join_standard_families
from comeback.operators.skew import estimate_partitions
from comeback.operators.slicing import get_day_counts
from comeback.plans import activity, habits, signups, snapshots
from comeback.sources import files
from comeback.sources.bucketed import read_bucketed, write_bucketed
from comeback.sources.schemas import LOGS
from comeback.sources.tables import (
    fingerprint_logs,
    read_logs_with_counts,
    read_examples,
    write_examples,
)
from comeback.sources.versions import VersionStore, fingerprint, publish
from comeback.timeline import DEFAULT_TIMELINE, Timeline


class FeatureFamily(NamedTuple):
    build: Callable[[SparkSession, str, Timeline], DataFrame]
    logs: Sequence[str]


# Labels come first, followed by the feature families in matrix column order.
FEATURE_FAMILIES = {
    "labels": FeatureFamily(snapshots.label_active, tuple(LOGS)),
    "register": FeatureFamily(signups.register_profile, ["register"]),
    "launch": FeatureFamily(habits.launch_features, ["launch"]),
    "video": FeatureFamily(habits.video_features, ["video"]),
    "activity": FeatureFamily(activity.activity_features, ["activity"]),
}


def store_families(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    timeline: Timeline,
    buckets: int,
) -> dict[str, str]:
    """Rebuild the families whose source logs changed and return every family's current folder."""

    def publish_family(name: str) -> str:
        family = FEATURE_FAMILIES[name]

        def write_family(folder: str) -> None:
            write_bucketed(family.build(spark, data_dir, timeline), folder, buckets)

        source_fingerprint = fingerprint_logs(
            spark, data_dir, timeline.last_day, family.logs
        )
        version_label = fingerprint(spark, [], source_fingerprint, timeline, buckets)
        return publish(
            spark, f"{output_dir}/families/{name}", version_label, write_family
        )

    return dict(
        zip(FEATURE_FAMILIES, map_concurrently(spark, publish_family, FEATURE_FAMILIES))
    )


def join_stored_families(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Join the families into the standard matrix, one bucket per task, without a shuffle."""
    labels_df, *family_dfs = (
        read_bucketed(spark, folders[name]) for name in FEATURE_FAMILIES
    )
    return join_standard_families(labels_df, family_dfs)


def _initial_bucket_count(
    spark: SparkSession, data_dir: str, timeline: Timeline
) -> int:
    """Scale the bucket count with log size, since one task sorts a bucket of the widest family."""
    logs, day_counts = read_logs_with_counts(spark, data_dir)
    max_row_count = max(
        slices[-1].row_count
        for slices in get_day_counts(logs, timeline, day_counts).values()
    )
    required_partitions = joining_partitions(estimate_partitions(spark, max_row_count))
    return max(required_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def matrix_from_families(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeline: Timeline = DEFAULT_TIMELINE,
    buckets: int | None = None,
) -> DataFrame:
    """Build the standard matrix from stored families, rebuilding only those whose logs changed.

    The result matches ``feature_matrix``, but a late-arriving launch file does not recompute the
    289 activity features. All families are bucketed by user with the same bucket count. ``buckets``
    defaults to the count last used in ``output_dir``. On the first run it defaults to the session's
    shuffle partition count, increased if the largest log requires it.
    """
    output_dir = files.output_folder(spark, output_dir, "families")
    bucket_version = VersionStore(spark, f"{output_dir}/buckets").current
    if buckets is None:
        buckets = (
            int(bucket_version.label)
            if bucket_version
            else _initial_bucket_count(spark, data_dir, timeline)
        )
    publish(spark, f"{output_dir}/buckets", str(buckets), lambda folder: None)
    folders = store_families(spark, data_dir, output_dir, timeline, buckets)

    def write_matrix(folder: str) -> None:
        write_examples(join_stored_families(spark, folders), folder)

    version_label = fingerprint(spark, [], folders)
    return read_examples(
        spark, publish(spark, f"{output_dir}/matrix", version_label, write_matrix)
    )
