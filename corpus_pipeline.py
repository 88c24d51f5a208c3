"""Corpus pipeline: language ID, exact and near deduplication, decontamination, sequence packing.

Each stage reads the previous stage's output. All but the last only filter rows, preserving any
extra columns. The first stage drops null and empty texts, the second drops duplicate rows, and
empty input produces empty output. Rows with a null ID are processed normally, but deduplication
prefers a non-null ID. Very long texts are processed in full and are split only for
packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comeback.llm.decontamination import drop_contaminated
from comeback.llm.exact_dedup import drop_exact_duplicates
from comeback.llm.jaccard_join import drop_near_duplicates
from comeback.llm.language_id import drop_unidentified, train_language_model
from comeback.llm.queries import build_packing_plan, read_benchmark, read_table
from comeback.llm.workers import use_small_batches
from comeback.sources import files, versions
from comeback.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or match no language learned from the ``lang`` labels."""
    use_small_batches(spark)
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (Jaccard threshold 0.8)."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its training sequence and offset within it."""
    use_small_batches(spark)
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed to Parquet. Given the same ``output_dir`` and unchanged inputs, an
    interrupted run resumes at its first incomplete stage.
    """
    output_root = files.output_folder(spark, output_dir, "corpus-pipeline")
    input_paths = [table_path(sf_dir, table) for table in ("documents", "benchmark")]
    label = versions.fingerprint(spark, input_paths, [name for name, _ in STAGES])
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store = versions.VersionStore(spark, f"{output_root}/{name}")
        if not store.is_current(label):
            store.add(label, stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(store.committed[-1].path)
    return docs
