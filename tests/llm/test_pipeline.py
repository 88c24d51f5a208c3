from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from comeback.sources.versions import get_latest_version_path
from tests.llm.support import generate_text, mutate_words

COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "score": "int64",
    "key": "int64",
}
BENCHMARK_TEXT = generate_text(50, 30)


def write_folder(input_dir, rows):
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang} for doc_id, text, lang in rows
    ]
    documents = pa.Table.from_pylist(records, pa.schema(COLUMNS))
    pq.write_table(documents, input_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_drops_expected_rows_and_rerun_reuses_outputs(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 200), "xx") for n in range(10)] + [
        (10, generate_text(10, 100_000), None)
    ]
    clean_rows += [(None, generate_text(11, 200), "xx")]
    bad_rows = [
        (None, generate_text(4, 200), "xx"),
        (20, None, "xx"),
        (21, "123 !!", None),
        (22, "Совсем другой язык", None),
        (-1, generate_text(1, 200).upper(), "xx"),
        clean_rows[2],
        (30, mutate_words(generate_text(3, 200), 1, 2), "xx"),
        (40, f"{generate_text(40, 99)} {BENCHMARK_TEXT}", "xx"),
    ]
    input_dir = write_folder(tmp_path, clean_rows + bad_rows)
    output_dir = tmp_path / "out"
    pieces = corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()
    assert {piece.doc_id for piece in pieces} == {*range(11), None}
    remaining_bad_ids = [[None, -1, 2, 30, 40], [30, 40], [40], []]
    for (stage_name, _), bad_ids in zip(corpus_pipeline.STAGES, remaining_bad_ids):
        stage_df = spark.read.parquet(
            get_latest_version_path(spark, str(output_dir / stage_name))
        )
        assert stage_df.columns == list(COLUMNS)
        assert Counter(row[0] for row in stage_df.collect()) == Counter(
            [*range(11), None, *bad_ids]
        )

    output_paths = sorted(output_dir.rglob("*"))
    assert Counter(
        corpus_pipeline.run(spark, input_dir, str(output_dir)).collect()
    ) == Counter(pieces)
    assert sorted(output_dir.rglob("*")) == output_paths


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).collect() == []
