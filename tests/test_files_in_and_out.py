"""Tests for ingesting log files and exporting slices and score files."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comeback.plans import (
    habits,
    incremental,
    ingestion,
)
from comeback.sources.inbox import read_delivery
from comeback.sources.lines import LineStore, parse_lines
from comeback.sources.schemas import RAW_LINES_SCHEMA
from comeback.sources.tables import read_log, create_small_dataframe
from tests.awkward_tables import LINES
from tests.support import (
    committed,
    settings,
    write_tables,
)


def test_parse_lines_assigns_first_matching_status(spark):
    lines_df = create_small_dataframe(
        spark, LINES, "log_name string, line_text string, wanted string"
    )
    for row in parse_lines(lines_df).collect():
        assert row.status == row.wanted, row.line_text
        assert (row.user_id is not None) == (row.status == "ok")


def test_lines_are_deduplicated_across_deliveries(spark, tmp_path):
    # Synthetic lines; the second is intentionally malformed.
    all_lines = [
        ("a", 1, "launch", "7\t3"),
        ("a", 2, "launch", "7;3"),
        ("a", 3, "launch", "7\t3"),
    ]
    for name, lines in [
        ("broken-off", all_lines[:2]),
        ("whole", all_lines),
        ("whole", all_lines),
    ]:
        LineStore(spark, str(tmp_path)).ingest(
            name, create_small_dataframe(spark, lines, RAW_LINES_SCHEMA)
        )
    store = LineStore(spark, str(tmp_path))
    assert sorted(map(tuple, store.log("launch").collect())) == [
        ("a", 1, 7, 3),
        ("a", 3, 7, 3),
    ]
    assert list(map(tuple, store.quarantine().collect())) == [
        (*all_lines[1], "field_count")
    ]
    assert len(store.deliveries) == 2


def test_deduplication_scans_only_a_subset_of_index_directories(spark, tmp_path):
    def create_lines_df(line_numbers):
        rows = [(f"file{n % 3}", n, "launch", "7\t3") for n in line_numbers]
        return create_small_dataframe(spark, rows, RAW_LINES_SCHEMA)

    store = LineStore(spark, str(tmp_path))
    for delivery in range(1, 7):
        store.ingest(str(delivery), create_lines_df(range(-1, 40 * delivery)))
    assert sorted(row.line_no for row in store.log("launch").collect()) == list(
        range(-1, 240)
    )
    new_lines_df = store._unseen(create_lines_df([-2, 0, 63, 64, 239, 240, 2**40]))
    assert sorted(row.line_no for row in new_lines_df.collect()) == [-2, 240, 2**40]
    scanned_dirs = {Path(path).parent.parts[-2:] for path in new_lines_df.inputFiles()}
    assert scanned_dirs == {("000004-4", "index"), ("000006-6", "index")}


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    # Synthetic files; some lines are intentionally malformed.
    lines_by_file = {
        "launch/a.txt": [f"{user}\t3" for user in range(500)]
        + ["", "7\t4\r", "8\r\t4"],
        "launch/b.txt": ["1\t2", "1\t2"],
        "crash/a.txt": ["oops"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text("\n".join(lines) + "\n", newline="")
    expected = [
        (name, line_no, name.split("/")[0], line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert sorted(
            map(tuple, read_delivery(spark, str(tmp_path)).collect())
        ) == sorted(expected)
    status_counts_df = (
        ingestion.ingest_raw_logs(spark, str(tmp_path)).groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == dict(
        ok=503, field_count=1, not_a_number=1, unknown_log=1
    )


def test_logs_are_read_from_text_files(spark, tmp_path):
    (tmp_path / "launch_log.tsv").write_text("4294967295\t30\n7\t\n")
    (tmp_path / "video_log.csv").write_text("user_id,video_day\n8,2\n")
    assert dict(read_log(spark, str(tmp_path), "launch").collect()) == {
        4294967295: 30,
        7: None,
    }
    assert dict(read_log(spark, str(tmp_path), "video").collect()) == {8: 2}
    with pytest.raises(FileNotFoundError, match="activity_log"):
        read_log(spark, str(tmp_path), "activity")


# Synthetic lines that intentionally violate the schema.
@pytest.mark.parametrize(
    "line", ["7\tmonday", "7\t3\t1", "7", "7\t3.5", "7\t4294967296"]
)
def test_read_log_fails_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "launch_log.tsv").write_text(f"1\t2\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_log(spark, str(tmp_path), "launch").collect()


@pytest.mark.parametrize(
    "job",
    [
        ingestion.log_quality_report,
        habits.launch_features,
        incremental.roll_features_forward,
    ],
)
def test_job_fails_on_schema_mismatch(spark, tmp_path, job):
    write_tables(tmp_path, register_log=[], video_log=[], activity_log=[])
    pq.write_table(
        pa.table({"user_id": ["7"], "day": [3]}), tmp_path / "launch_log.parquet"
    )
    with pytest.raises(
        ValueError, match="user_id is string, not bigint; launch_day is missing"
    ):
        job(spark, str(tmp_path))


def test_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    ingestion.ingest_raw_logs(spark, awkward_dir, str(tmp_path))
    assert ingestion.ingest_raw_logs(spark, awkward_dir, str(tmp_path)).count() == len(
        LINES
    )
    assert len(committed(tmp_path)) == 1
