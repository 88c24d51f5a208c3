"""Read delivered log lines from a table or from raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.sources import files
from comeback.sources.schemas import RAW_LINES_SCHEMA
from comeback.sources.tables import RAW_LINES, read_files, table_path

INBOX = "inbox"


def delivery_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the raw lines table if it exists, otherwise the text file inbox."""
    raw_lines_path = table_path(data_dir, RAW_LINES)
    return (
        raw_lines_path if files.exists(spark, raw_lines_path) else f"{data_dir}/{INBOX}"
    )


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines as ``file_name``, ``line_no``, ``log_name`` and ``line_text``."""
    path = delivery_path(spark, data_dir)
    if path.endswith(INBOX):
        return files.checkpoint_to_shared_storage(read_numbered_lines(spark, path))
    return read_files(spark, path, RAW_LINES_SCHEMA)


def read_numbered_lines(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read the files at ``<inbox_dir>/<log name>/<file>`` with 1-based line numbers per file.

    Large files are split across tasks. Lines are numbered within each block, then offset by the
    total line count of the file's preceding blocks.
    """
    block_keys = ["file_name", "block"]
    lines_df = spark.read.text(f"{inbox_dir}/*", lineSep="\n").select(
        F.substring_index("_metadata.file_path", "/", -2).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        F.col("value").alias("line_text"),
    )
    running_total = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    line_no_in_block = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("order")
    )
    return lines_df.join(offsets_df, block_keys).select(
        "file_name",
        (F.col("before") + line_no_in_block).alias("line_no"),
        F.substring_index("file_name", "/", 1).alias("log_name"),
        "line_text",
    )
