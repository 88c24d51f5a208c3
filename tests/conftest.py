"""Shared Spark session and data directory fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from comeback.operators import skew
from tests.awkward_tables import build_edge_case_tables
from tests.small_tables import SMALL_LOGS
from tests.support import SCHEMAS, write_tables

# The tests run many different plans on few rows, so start-up cost matters more than throughput.
SESSION_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.broadcast.blockSize": "256k",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("comeback-tests")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), **SMALL_LOGS)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch):
    """Skewed logs with nulls and duplicates. Activity needs seven tasks; user 99 has half of it."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    activity = [
        (
            99 if n % 2 else n % 23,
            n % 31 or None,
            n % 6,
            n % 17 or None,
            n % 5 or None,
            n % 7,
        )
        for n in range(1, 621)
    ]
    return write_tables(
        tmp_path / "crowded",
        register_log=[
            (user, user % 9 or None, user % 13, user % 4) for user in (*range(20), 99)
        ],
        launch_log=[(n % 19, n % 8 * 4 or None) for n in range(200)],
        video_log=[(n % 5, n % 32) for n in range(40)],
        activity_log=activity + activity[1:40:2],
    )
