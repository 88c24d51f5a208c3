import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions to limit Python task overhead in small, multi-stage tests."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
