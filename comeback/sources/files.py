"""File system utilities for HDFS, object stores and local disk."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class PathMetadata(NamedTuple):
    """File or folder metadata that is available without reading the contents."""

    path: str
    files: int
    size: int
    modified: int


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def get_path_metadata(spark: SparkSession, path: str) -> PathMetadata:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return PathMetadata(
        status.getPath().toString(),
        summary.getFileCount(),
        summary.getLength(),
        status.getModificationTime(),
    )


def list_data_files(
    spark: SparkSession, path: str, **options: str
) -> dict[str, list[int]]:
    """Map each non-empty file Spark would read from ``path`` to its size and modification time."""
    files_df = spark.read.format("binaryFile").load(path, **options)
    metadata_rows = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    return {file_path: [size, modified] for file_path, size, modified in metadata_rows}


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Raises if the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, json.dumps(value, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure a checkpoint directory shared by all executors is set, and return its path.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only a local-mode session without
    that setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="comeback-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if given, otherwise a unique job path under the checkpoint directory."""
    return (
        chosen.rstrip("/")
        if chosen
        else f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder path under the checkpoint directory and delete it on exit."""
    folder = output_folder(spark, None, "scratch")
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
