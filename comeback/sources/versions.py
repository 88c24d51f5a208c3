"""Versioned outputs with atomic commits, so any job can be safely interrupted and rerun.

An output is a directory of numbered versions: ``000001-<label>``, ``000002-<label>`` and so on. A
version becomes visible once its ``_COMMITTED`` marker, written last, exists. Nothing is renamed,
overwritten or deleted, so commits are atomic on object stores too and files never disappear during
a read. Each output supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from comeback.sources import files

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
_SETTINGS_PREFIX = "_settings-"
_VERSION_NAME = re.compile(r"(\d{6,})-([\w.-]+)")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionStore:
    """List and commit the versions of one output.

    Commit markers are checked lazily and cached, so finding the latest version takes one directory
    listing and usually one existence check, regardless of the number of versions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._started = sorted(
            Version(int(match[1]), match[2], f"{folder}/{name}")
            for name in files.children(spark, folder)
            if (match := _VERSION_NAME.fullmatch(name))
        )
        self._has_marker: dict[Version, bool] = {}

    def _is_committed(self, version: Version) -> bool:
        if version not in self._has_marker:
            self._has_marker[version] = files.exists(
                self._spark, f"{version.path}/{COMMIT_MARKER}"
            )
        return self._has_marker[version]

    @property
    def committed(self) -> list[Version]:
        """All committed versions, oldest first."""
        return list(filter(self._is_committed, self._started))

    @property
    def current(self) -> Version | None:
        """The latest committed version."""
        return next(filter(self._is_committed, reversed(self._started)), None)

    def is_current(self, label: str) -> bool:
        """Return whether the latest committed version has this label."""
        return self.current is not None and self.current.label == label

    @property
    def pattern(self) -> str:
        """A glob for Spark readers that matches only committed versions."""
        version_dirs = ",".join(
            version.path.rpartition("/")[2] for version in self.committed
        )
        return f"{self._folder}/{{{version_dirs}}}"

    def add(self, label: str, write_fn: Callable[[str], object]) -> Version:
        """Call ``write_fn`` with a new version path, then commit it as the latest version."""
        number = self._started[-1].number + 1 if self._started else 1
        name = f"{number:06d}-{label}"
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        version = Version(number, label, f"{self._folder}/{name}")
        self._started.append(version)
        write_fn(version.path)
        files.write_text(self._spark, f"{version.path}/{COMMIT_MARKER}", "")
        self._has_marker[version] = True
        logger.info("wrote %s", version.path)
        return version


def fingerprint(
    spark: SparkSession, input_paths: Iterable[str], *settings: object
) -> str:
    """Hash the settings and the inputs' file counts, sizes and modification times."""
    metadata = [files.get_path_metadata(spark, path) for path in input_paths]
    return hashlib.sha256(repr((metadata, settings)).encode()).hexdigest()[:16]


def pin_settings(spark: SparkSession, folder: str, *settings: object) -> None:
    """Record an incremental output's ``settings`` on first use, and raise if they later differ."""
    marker = _SETTINGS_PREFIX + fingerprint(spark, [], *settings)
    pinned = [
        name
        for name in files.children(spark, folder)
        if name.startswith(_SETTINGS_PREFIX)
    ]
    if not pinned:
        files.write_text(spark, f"{folder}/{marker}", f"{settings}\n")
    elif marker not in pinned:
        raise ValueError(
            f"{folder} was begun with other settings; see {pinned[0]} in it"
        )


def publish(
    spark: SparkSession, folder: str, label: str, write_fn: Callable[[str], object]
) -> str:
    """Publish ``label`` as the latest version in ``folder`` and return its path.

    Idempotent: ``write_fn`` is skipped if the latest committed version already has this label.
    """
    store = VersionStore(spark, folder)
    if store.is_current(label):
        logger.info("up to date: %s", store.current.path)
        return store.current.path
    return store.add(label, write_fn).path


def publish_table(df: DataFrame, folder: str, label: str) -> DataFrame:
    """Publish ``df`` as Parquet and read back the published version."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, folder, label, df.write.parquet)
    )


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version in ``folder``."""
    current = VersionStore(spark, folder).current
    if current is None:
        raise FileNotFoundError(f"no committed version in {folder}")
    return current.path
