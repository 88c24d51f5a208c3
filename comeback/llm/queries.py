"""Queries that run each corpus operator on a data directory's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import html_extraction, urls
from comeback.llm.decontamination import find_leaks, find_unsearchable_items
from comeback.llm.exact_dedup import find_exact_duplicates, text_digest
from comeback.llm.frames import stored
from comeback.llm.jaccard_join import find_near_duplicates
from comeback.llm.language_id import identify_languages, train_language_model
from comeback.llm.merkle_forest import sha256_concat
from comeback.llm.merkle_manifest import verify_proofs, write_manifest
from comeback.llm.packing import split_into_pieces, pack_pieces
from comeback.llm.periodic_runs import find_runs
from comeback.llm.quality import (
    classify_texts,
    train_ngram_weights,
    compute_text_statistics,
    train_classifier,
    apply_site_prior,
)
from comeback.llm.sharding import assign_shards
from comeback.llm.token_counts import count_tokens
from comeback.llm.token_output import read_token_files, write_token_files
from comeback.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from comeback.llm.url_lists import RULES_SCHEMA
from comeback.llm.workers import text_or_empty, use_small_batches
from comeback.operators.skew import skew_aware_left_join
from comeback.sources.files import exists, output_folder
from comeback.sources.tables import create_small_dataframe, table_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
CONTEXT_TOKENS = 4096
SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_for_workers(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table and configure the session to send text to Python workers in small batches."""
    use_small_batches(spark)
    return read_table(spark, data_dir, table)


def _read_table_if_exists(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame | None:
    table_exists = exists(spark, table_path(data_dir, table))
    return read_table(spark, data_dir, table) if table_exists else None


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, using each item's single text field as its question."""
    return read_table(spark, data_dir, "benchmark").select(
        "item_id", F.expr("text AS question")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation.

    A page's outcome is bad if its document is labelled low quality or toxic. Duplicate labels
    resolve to the worst one, and labels with a null id match no page.

    The data directory may also contain ``url_rules`` (extra rules) and ``public_suffixes`` tables.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    outcomes = skew_aware_left_join(
        _with_doc_id_from_path(pages), stored(labels), ["doc_id"]
    )
    rules = URL_RULES
    suffixes = _read_table_if_exists(spark, data_dir, "public_suffixes")
    if (extra_rules := _read_table_if_exists(spark, data_dir, "url_rules")) is not None:
        default_rules = create_small_dataframe(spark, URL_RULES, RULES_SCHEMA)
        rules = default_rules.unionByName(extra_rules, allowMissingColumns=True)
    return classify_urls(pages, outcomes, rules, suffixes=suffixes).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``CONTEXT_TOKENS``."""
    return count_tokens(read_for_workers(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-overlap item.

    ``items_left_out`` is the number of benchmark items that are too short to search for.
    """
    items = read_benchmark(spark, data_dir)
    docs = read_for_workers(spark, data_dir).select("doc_id", "text")
    max_overlap = F.array_max("leaks.question_overlap")
    top_leak = F.get(
        "leaks", F.array_position("leaks.question_overlap", max_overlap).cast("int") - 1
    )
    return find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *(
            top_leak[name].alias(name)
            for name in ("item_id", "score", "question_overlap")
        ),
        F.lit(find_unsearchable_items(items).count()).alias("items_left_out"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_for_workers(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Uses five-word shingles and a similarity threshold of 0.8.
    """
    return find_near_duplicates(read_for_workers(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into ``SHARDS`` shards of equal row count by language, source and size.

    ``law`` names the quantity balanced across shards. Changing the shard count recomputes all
    boundaries, so ``grown_shard`` is always null.
    """
    size = F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(stored(docs), ["lang", "source", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, site and combined quality scores, and whether to keep it.

    A document's site is the host and top-level directory of its lexicographically smallest URL.
    Documents without a page use their source as the host. Half of the labels train the n-gram
    weights and the other half train the classifier. Rows with the same id share its site and worst
    label; a null id matches no page or label.
    """
    docs = read_for_workers(spark, data_dir).select("doc_id", "source", "text")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = stored(labels.agg(F.min("quality").alias("good")))
    in_ngram_split = F.hash("doc_id") % 2 == 0
    ngram_weights = train_ngram_weights(docs, labels.filter(in_ngram_split))
    docs = stored(compute_text_statistics(docs, ngram_weights).drop("text"))
    classifier = train_classifier(
        skew_aware_left_join(docs, labels.filter(~in_ngram_split), ["doc_id"])
    )

    pages = _with_doc_id_from_path(read_table(spark, data_dir, "pages").select("url"))
    sites = stored(pages.groupBy("doc_id").agg(F.min("url").alias("url")))
    # URL length is unbounded, so row count alone cannot tell if the table is safe to broadcast.
    docs = skew_aware_left_join(
        classify_texts(docs, classifier), sites, ["doc_id"], max_broadcast_rows=0
    )
    host = F.when(docs.url.isNull(), docs.source).otherwise(
        urls.normalise_host(urls.extract_host(docs.url))
    )
    top_dir = F.regexp_extract(urls.extract_path(docs.url), "^/[^/]*/", 0)
    scored = apply_site_prior(
        docs.withColumns({"host": host, "path": top_dir}).drop("source", "url")
    )
    return scored.select(
        "doc_id", "keep", "score", "text_score", "site_score", "host", "path"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from markup.

    Training articles are augmented with other layouts that the crawl sample may not cover.
    """
    pages = read_for_workers(spark, data_dir, "pages")
    sample = html_extraction.sample_training_pages(pages.select("html"))
    labelled = html_extraction.augment_layouts(
        stored(html_extraction.label_by_markup(sample))
    )
    model = html_extraction.train_extractor(labelled)
    return html_extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the retained id and size of its duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", text_digest().alias("text_sha256"))
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence, offset and token id checksum of each document piece."""
    return build_packing_plan(read_for_workers(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign pieces to sequences, dropping token ids first so that only metadata is shuffled."""
    return pack_pieces(
        split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic run count, longest run and result digests."""
    return summarise_runs(
        find_runs(read_for_workers(spark, data_dir).select("doc_id", "text"))
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise each row from ``find_runs``, with digests for comparing results.

    Ties for the longest run go to the lowest start, then period. It is null if there are no runs.
    """
    longest_expr = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    lines = F.transform(
        "runs", lambda run: F.concat_ws(",", run.start, run.length, run.period)
    )
    return runs_df.withColumn("longest", F.expr(longest_expr)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("\n", lines, F.lit("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token id files, then read them back and summarise each document."""
    folder = output_folder(spark, folder, "corpus")
    write_token_files(read_for_workers(spark, data_dir), folder)
    docs = read_token_files(spark, folder)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_proofs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus's Merkle manifest and verify each document's proof against the root."""
    docs = read_table(spark, data_dir, "documents")
    manifest = write_manifest(docs, output_folder(spark, folder, "corpus"))
    return summarise_proofs(verify_proofs(manifest.proofs()))


def summarise_proofs(proofs_df: DataFrame) -> DataFrame:
    """Summarise each row from ``verify_proofs``, replacing the proof with a hash of its siblings."""
    siblings = F.flatten(
        F.transform("proof", lambda step: F.concat(step.before, step.after))
    )
    digest = sha256_concat(siblings).alias("proof_sha256")
    return proofs_df.select(
        "doc_id", "leaf", "subroot", "root", digest, "folded_root", "verified"
    )


def _with_doc_id_from_path(pages: DataFrame) -> DataFrame:
    """Parse ``doc_id`` from paths that end in a number (e.g. ``/en/17.html``); drop other pages."""
    raw_id = F.regexp_extract(
        urls.extract_path(pages.url), r"/([0-9]+)(?:\.html?|/)?$", 1
    )
    return pages.withColumn("doc_id", raw_id.try_cast("long")).filter(
        "doc_id IS NOT NULL"
    )
