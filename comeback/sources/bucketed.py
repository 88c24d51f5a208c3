"""Read and write Parquet datasets bucketed by user, for shuffle-free joins on ``user_id``.

Spark only gets bucketing metadata from its catalog. Here the bucket count and schema are stored
alongside the data and registered in the catalog only while writing or opening a dataset. Any later
session can therefore read the buckets without a persistent metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from comeback.sources import files

_LAYOUT_FILE = "_layout.json"


def write_bucketed(df: DataFrame, folder: str, num_buckets: int) -> None:
    """Write ``df`` to a new folder, bucketed and sorted by ``user_id``, one file per bucket."""
    spark = df.sparkSession
    writer = df.repartition(num_buckets, "user_id").write.bucketBy(
        num_buckets, "user_id"
    )
    with _temporary_external_table(spark) as table:
        writer.sortBy("user_id").saveAsTable(
            table, "parquet", path=files.qualify_path(spark, folder)
        )
    layout = {"buckets": num_buckets, "columns": df.schema.toNullable().toDDL()}
    files.write_json(spark, f"{folder}/{_LAYOUT_FILE}", layout)


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    layout = files.read_json(spark, f"{folder}/{_LAYOUT_FILE}")
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_external_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({layout['columns']}) USING parquet CLUSTERED BY (user_id)"
            f" SORTED BY (user_id) INTO {layout['buckets']:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"comeback_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
