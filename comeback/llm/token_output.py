"""Write a corpus as binary token files sorted by ``doc_id``, and read them back.

A corpus consists of a ``files`` directory in the ``token_file`` format and a Parquet ``manifest``
that lists the files in order. Each task attempt uses unique file names, and Spark commits the
manifest rows of only one attempt, so orphaned files from a lost executor are never read.

The directory must be on a file system that all executors share and that Arrow supports: a mount,
HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comeback.llm.byte_level import ByteLevelEncoder
from comeback.llm.frames import scratch
from comeback.llm.text import Ragged, blocks, sizes_to_bounds
from comeback.llm.token_file import TokenFile, TokenFileWriter, encode_documents
from comeback.llm.workers import read_tokenizer, ship_package, text_or_empty
from comeback.sources import files

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Roughly 130 MB per file at about two bytes per id.
TOKENS_PER_FILE = 1 << 26

DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_WRITTEN_SCHEMA = "file string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str = DEFAULT_TOKENIZER,
    end_id: int = 0,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Write the token ids of each full ``text``, followed by ``end_id``, by ascending ``doc_id``.

    Texts are range-partitioned and sorted, and each task tokenises its partition directly into its
    files. ``tokens_per_file`` is a soft limit because documents are never split across files.

    A null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows
    with duplicate ids are all written, ordered by a hash of their text, and may span many files.
    Other columns are ignored. Empty input produces no token files. ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    ship_package(spark)
    encoder = ByteLevelEncoder(read_tokenizer(tokenizer_path).decode())
    encode = partial(_encode, spark.sparkContext.broadcast(encoder), end_id)
    write = partial(_write_files, _files_uri(spark, path), tokens_per_file)

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), text)
    tiebreakers = {
        "content": F.xxhash64("text"),
        "row": F.monotonically_increasing_id(),
    }
    n_partitions = max(
        texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        n_partitions, "doc_id", *tiebreakers
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", *tiebreakers).drop(
        *tiebreakers
    )
    with scratch(spark) as store:
        manifest = store(
            sorted_docs.mapInArrow(
                lambda batches: write(encode(batches)), _WRITTEN_SCHEMA
            )
        )
        # There is one row per file, and file names sort in the same order as their contents.
        ends = F.sum("n_tokens").over(Window.orderBy("file"))
        manifest.withColumn("start", ends - F.col("n_tokens")).write.parquet(
            f"{path}/manifest"
        )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``file``: ``n_docs``, ``n_tokens`` and its global token offset ``start``."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a corpus into a DataFrame with ``DOCUMENTS_SCHEMA``. Each file is read by one task.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end id. A missing or corrupt file fails the read.
    """
    ship_package(spark)
    manifest = read_manifest(spark, path).select("file", "start")
    partitioned = manifest.repartition(max(1, manifest.count()))
    return partitioned.mapInArrow(
        partial(_read_files, _files_uri(spark, path)), DOCUMENTS_SCHEMA
    )


def _files_uri(spark: SparkSession, path: str) -> str:
    """Resolve the corpus's ``files`` directory as Spark does and return an Arrow-compatible URI."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, f"{path}/files")
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _encode(
    encoder: Broadcast[ByteLevelEncoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for block in blocks(batch["text"]):
            ids, bounds = encoder.value.encode(block)
            terminated = Ragged(
                np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            )
            yield encode_documents(doc_ids[: len(block)], terminated)
            doc_ids = doc_ids[len(block) :]


def _write_files(
    uri: str, tokens_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    for file_index, parts in groupby(
        _split_batches_by_file(batches, tokens_per_file), itemgetter(0)
    ):
        name = f"{TaskContext.get().partitionId():08d}-{file_index:010d}-{uuid.uuid4().hex}.s8b"
        n_docs = n_tokens = 0
        with fs.open_output_stream(f"{directory}/{name}") as sink:
            writer = TokenFileWriter(sink)
            for _, part in parts:
                writer.append(part)
                n_docs, n_tokens = (
                    n_docs + len(part),
                    n_tokens + part["n_tokens"].sum().as_py(),
                )
            writer.finish()
        yield pa.record_batch(
            {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], tokens_per_file: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield batch slices, each paired with the index of its output file within the task."""
    token_offset = 0
    for batch in batches:
        bounds = token_offset + sizes_to_bounds(batch["n_tokens"].to_numpy())
        file_indices, starts = np.unique(
            bounds[:-1] // tokens_per_file, return_index=True
        )
        for file_index, (start, end) in zip(
            file_indices, pairwise([*starts, len(batch)])
        ):
            yield int(file_index), batch[start:end]
        token_offset = bounds[-1]


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            with fs.open_input_file(f"{directory}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])
