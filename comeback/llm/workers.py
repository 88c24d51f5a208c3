"""Utilities for running this package's Arrow code in Spark's Python workers."""

from __future__ import annotations

import io
import os
import string
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.llm.text import blocks
from comeback.sources import files

_ARCHIVE = "comeback-workers.zip"

# By default, Spark sends Arrow batches of up to 64 MB, and a worker holds two in memory at once.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Distribute the package so current and future executors can import it without installation."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive passed to spark-submit, which executors also receive.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{files.output_folder(spark, None, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.get_path_metadata(spark, path).path)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a limit.

    Spark reads this setting at execution time, so it must remain set on the session. For that
    reason, only entry points call this function. Operators, which can run in any session, do not.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unused_column_name(df: DataFrame, name: str = "working") -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text_columns(
    df: DataFrame,
    compute_fn: Callable[[pa.Array], Sequence],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each block of texts.

    Only the text column is sent to Python, with nulls replaced by empty strings and invalid UTF-8
    repaired. ``compute_fn`` must return one array per output column. It is broadcast, so the caller
    must limit its size. Anything it caches persists across tasks on the same worker.
    """
    spark = df.sparkSession
    ship_package(spark)
    broadcast_fn = spark.sparkContext.broadcast(compute_fn)
    struct = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(struct))

    @F.arrow_udf(struct)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in chain.from_iterable(map(blocks, batches)):
            yield pa.StructArray.from_arrays(
                broadcast_fn.value(block), struct.names
            ).cast(result_type)
        # Workers are reused, so return freed memory to the OS before the next operator runs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it in filters.
    result = compute_columns.asNondeterministic()(
        F.make_valid_utf8(text_or_empty(column))
    )
    temp_column = unused_column_name(df)
    fields = {field: F.col(temp_column)[field] for field in struct.names}
    return df.withColumn(temp_column, result).withColumns(fields).drop(temp_column)
