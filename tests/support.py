"""Test helpers for writing small input tables, comparing results and injecting job failures."""

import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from comeback.modeling.boosting import BoostingSettings
from comeback.modeling.trees import TreeLearner
from comeback.sources import files
from comeback.sources.versions import COMMIT_MARKER

FEATURES = [f"f{number:02d}" for number in range(1, 41)]

# A minimal model for tests that only check job wiring.
SMALL_MODEL_SETTINGS = BoostingSettings(max_depth=2, min_leaf_rows=2, max_rounds=3)

# Uses early stopping like the defaults, but converges in fewer rounds with shallower trees.
HIGH_LEARNING_RATE_SETTINGS = BoostingSettings(
    learning_rate=0.3, max_depth=3, patience=3
)

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
SCHEMAS = {
    "register_log": dict(
        user_id=_LONG, register_day=_INT, register_type=_INT, device_type=_INT
    ),
    "launch_log": dict(user_id=_LONG, launch_day=_INT),
    "video_log": dict(user_id=_LONG, video_day=_INT),
    "activity_log": dict(
        user_id=_LONG,
        activity_day=_INT,
        page=_INT,
        video_id=_LONG,
        author_id=_LONG,
        action_type=_INT,
    ),
    "raw_lines": dict(file_name=_TEXT, line_no=_LONG, log_name=_TEXT, line_text=_TEXT),
    "model_examples": dict(
        user_id=_LONG, snapshot_id=_LONG, **dict.fromkeys(FEATURES, _DOUBLE), label=_INT
    ),
    "prior_scores": dict(
        user_id=_LONG, snapshot_id=_LONG, fold=_INT, probability=_DOUBLE
    ),
    "feature_catalog": dict(
        feature_name=_TEXT, importance=_INT, r_value=_DOUBLE, p_value=_DOUBLE
    ),
    "events": dict(event_id=_LONG, ts=pa.timestamp("us"), user_id=_LONG),
}


def write_tables(folder, **tables):
    """Write each list of row tuples to ``<folder>/<name>.parquet`` and return the folder path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def add_file(folder, file_name, **tables):
    """Append each list of row tuples to the named table as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = Path(write_tables(f"{folder}/{name}.parquet", **{name: rows}))
        (table_dir / f"{name}.parquet").rename(table_dir / f"{file_name}.parquet")
    return str(folder)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            # Materialize the table: a view would rely on Parquet statistics, which exclude NaN.
            connection.read_parquet(str(path)).to_table(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df, sql, data_dir):
    assert_same_rows(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [field.type for field in actual.schema] == [
        field.type for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null() == expected_col.is_null(), f"nulls differ in {name}"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-8, err_msg=name
            )
        elif pa.types.is_list(actual_col.type):
            np.testing.assert_array_equal(
                list(actual_col.to_numpy()), list(expected_col.to_numpy()), name
            )
        else:
            assert actual_col == expected_col, f"values differ in {name}"


def approx_or_missing(value, **tolerance):
    """Return ``pytest.approx(value)``, or ``None`` if the value is ``None``."""
    return None if value is None else pytest.approx(value, **tolerance)


def pairwise_auc(labels, scores):
    """Compute AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def read_labelled_examples(data_dir):
    """Read the labelled rows of ``model_examples``, replacing null and non-finite values with 0."""
    examples = pd.read_parquet(f"{data_dir}/model_examples.parquet")
    return examples[examples.label.isin([0, 1])].replace([np.inf, -np.inf], 0).fillna(0)


def copy_with_flipped_labels(data_dir, folder, keys):
    """Copy the examples in reverse order, flipping labels for the given (snapshot, user) keys."""
    rows = pq.read_table(f"{data_dir}/model_examples.parquet").to_pylist()
    for row in rows:
        if (row["snapshot_id"], row["user_id"]) in keys:
            row["label"] = 1 - row["label"]
    return write_tables(
        folder, model_examples=[tuple(row.values()) for row in reversed(rows)]
    )


def best_single_feature_auc(data_dir, features=FEATURES):
    examples = read_labelled_examples(data_dir)
    return (
        max(
            abs(pairwise_auc(examples.label, examples[name]) - 0.5) for name in features
        )
        + 0.5
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_commit(pattern):
    """Inject a failure between writing and committing a version whose path matches ``pattern``."""
    original_write_text = files.write_text

    def fail_on_commit(spark, path, text):
        if path.endswith(COMMIT_MARKER) and re.search(pattern, path):
            raise OSError("stopped by the test")
        original_write_text(spark, path, text)

    with mock.patch.object(files, "write_text", fail_on_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def spy_on_tree_fits():
    """Patch ``TreeLearner.fit`` with a spy whose ``call_count`` is the number of trees fitted."""
    return mock.patch.object(
        TreeLearner, "fit", autospec=True, side_effect=TreeLearner.fit
    )


def committed(folder):
    """Return the sorted relative paths of all committed versions under ``folder``."""
    return sorted(
        str(p.parent.relative_to(folder)) for p in Path(folder).rglob(COMMIT_MARKER)
    )


def collect_by_key(df, *key_cols):
    """Collect rows into a dict keyed by ``key_cols``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key
