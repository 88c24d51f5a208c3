"""Efficiency and correctness tests for day-partitioned logs and user-bucketed feature families."""

import re
from collections import Counter
from unittest import mock

import pytest

from comeback.operators import slicing
from comeback.plans import (
    ingestion,
    ingestion_sql,
    matrices_sql,
    stored_families,
)
from comeback.sources import log_store, tables
from comeback.sources.log_store import LogStore
from comeback.sources.schemas import LAUNCH, LOGS
from comeback.sources.versions import get_latest_version_path
from tests.small_tables import SMALL_LOGS
from tests.support import (
    assert_matches_sql,
    committed,
    stopped_before_commit,
    write_tables,
)

LATE_LINES = [
    ("a", 1, "launch", "1\t30"),
    ("a", 1, "launch", "1\t30"),
    ("a", 2, "launch", "1\t30"),
    ("a", 3, "launch", "no launch"),
    ("b", 1, "video", "2\t16"),
]
LATE_ROWS = {"launch_log": [(1, 30), (1, 30)], "video_log": [(2, 16)]}
EDGE_CASE_DAY_ROWS = [(1, None), (1, None), (2, -3), (2, 0), (3, 12), (3, 2**31 - 1)]
TYPED_LOGS = SMALL_LOGS | {
    "launch_log": [*SMALL_LOGS["launch_log"], *EDGE_CASE_DAY_ROWS]
}
ALL_ROWS = {
    name: [*rows, *LATE_ROWS.get(name, [])] for name, rows in TYPED_LOGS.items()
}


def forbid_day_count_scan():
    return mock.patch.object(
        slicing, "rows_by_day", side_effect=AssertionError("a scan")
    )


def ingest_as_new_file(spark, input_dir, store_dir, **logs):
    """Ingest each table's rows as raw lines from a new source file."""
    lines = [
        (
            f"{input_dir.name}/{table}",
            line_no,
            table.removesuffix("_log"),
            "\t".join(map(str, row)),
        )
        for table, rows in logs.items()
        for line_no, row in enumerate(rows, start=1)
    ]
    return ingestion.ingest_raw_logs(
        spark, write_tables(input_dir, raw_lines=lines), store_dir
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "in", **TYPED_LOGS | {"raw_lines": LATE_LINES})


@pytest.fixture
def store_dir(spark, data_dir, tmp_path):
    ingestion.store_logs_by_day(spark, data_dir, f"{tmp_path}/store")
    return f"{tmp_path}/store"


def test_interrupted_and_repeated_loads_write_rows_exactly_once(
    spark, data_dir, tmp_path
):
    output_dir = f"{tmp_path}/store"
    for manifest_pattern in ("manifests/.*typed", "manifests/.*lines"):
        with stopped_before_commit(manifest_pattern):
            ingestion.store_logs_by_day(spark, data_dir, output_dir)
    ingestion.store_logs_by_day(spark, data_dir, output_dir)
    versions = committed(output_dir)
    manifest_df = ingestion.store_logs_by_day(spark, data_dir, output_dir)

    assert committed(output_dir) == versions
    assert_matches_sql(manifest_df, ingestion_sql.DAY_MANIFEST_SQL, data_dir)
    for log in LOGS.values():
        stored_df = tables.read_stored_log(spark, output_dir, log)
        assert stored_df.schema == log.schema
        assert Counter(stored_df.collect()) == Counter(ALL_ROWS[log.table])


def test_incremental_load_appends_only_new_lines(spark, store_dir, tmp_path):
    late_dir = write_tables(
        tmp_path / "later", raw_lines=[*LATE_LINES, ("a", 4, "launch", "5\t30")]
    )
    ingestion.ingest_raw_logs(spark, late_dir, store_dir)
    store = LogStore(spark, store_dir)
    late_counts = {
        entry[:2]: entry.late_rows for entry in store.entries if entry.late_rows
    }
    assert late_counts == {("launch", 30): 3, ("video", 16): 1}
    assert store.read(LAUNCH).count() == len(ALL_ROWS["launch_log"]) + 1


@pytest.mark.parametrize("observed_days", [3, 7])
def test_day_counts_are_exact_with_and_without_histogram_overflow(
    spark, tmp_path, monkeypatch, observed_days
):
    monkeypatch.setattr(log_store, "OBSERVED_DAYS", observed_days)
    launch_df = spark.range(1000).selectExpr(
        "id AS user_id", "int(id * id % 13) AS day"
    )
    store = LogStore(spark, str(tmp_path))
    store.load("first", {"launch": launch_df})
    assert {e.day: e.row_count for e in store.entries} == Counter(
        n * n % 13 for n in range(1000)
    )


def test_families_join_without_shuffle_and_rebuild_only_when_changed(
    spark, store_dir, tmp_path, capsys
):
    output_dir = f"{tmp_path}/it's out"
    stored_families.matrix_from_families(spark, store_dir, output_dir, buckets=3)
    late_dir = write_tables(tmp_path / "later", raw_lines=[("c", 1, "launch", "2\t12")])
    ingestion.store_logs_by_day(spark, late_dir, store_dir)
    matrix_df = stored_families.matrix_from_families(spark, store_dir, output_dir)

    rows = ALL_ROWS | {"launch_log": [*ALL_ROWS["launch_log"], (2, 12)]}
    full_data_dir = write_tables(tmp_path / "all", **rows)
    assert_matches_sql(matrix_df, matrices_sql.STANDARD_MATRIX_SQL, full_data_dir)
    build_counts = Counter(
        version.split("/")[0] for version in committed(f"{output_dir}/families")
    )
    assert build_counts == {
        "labels": 2,
        "launch": 2,
        "register": 1,
        "video": 1,
        "activity": 1,
    }
    paths = {
        name: get_latest_version_path(spark, f"{output_dir}/families/{name}")
        for name in build_counts
    }
    stored_families.join_stored_families(spark, paths).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 5
    assert not any(
        table.name.startswith("comeback") for table in spark.catalog.listTables()
    )


def test_uncommitted_batch_rows_quarantine_and_index_are_ignored(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    with stopped_before_commit("manifests/.*lines"):
        ingestion.ingest_raw_logs(
            spark, write_tables(tmp_path / "a", raw_lines=LATE_LINES), output_dir
        )
    overlapping_dir = write_tables(tmp_path / "b", raw_lines=LATE_LINES[2:])
    stored_df = ingestion.ingest_raw_logs(spark, overlapping_dir, output_dir)
    assert_matches_sql(stored_df, ingestion_sql.PARSED_LINES_SQL, overlapping_dir)
    assert LogStore(spark, output_dir).day_counts == {
        ("launch", 30): 1,
        ("video", 16): 1,
    }


def test_read_log_uses_store_only_after_typed_logs_are_loaded(spark, data_dir):
    ingestion.ingest_raw_logs(spark, data_dir, data_dir)
    assert tables.read_log(spark, data_dir, "launch").count() == len(
        TYPED_LOGS["launch_log"]
    )
    manifest_df = ingestion.store_logs_by_day(spark, data_dir, data_dir)
    assert_matches_sql(manifest_df, ingestion_sql.DAY_MANIFEST_SQL, data_dir)
    assert tables.read_log(spark, data_dir, "launch").count() == len(
        ALL_ROWS["launch_log"]
    )
