"""Run a corpus query: ``python -m comeback.llm QUERY --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from comeback.llm import queries

QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.exact_copy_groups,
    queries.near_copy_classes,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.packed_pieces,
    queries.document_shards,
    queries.document_runs,
    queries.stored_token_ids,
    queries.document_proofs,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="comeback.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        doc = query.__doc__.replace("``", "")
        subparser = subparsers.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        if "folder" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--folder", required=True, help="new folder for what it writes"
            )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    extra_args = [args.folder] if "folder" in args else []
    args.query(spark, args.input, *extra_args).write.parquet(args.output)


if __name__ == "__main__":
    main()
