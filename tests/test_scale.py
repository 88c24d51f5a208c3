"""Tests for physical plan shape and fallback correctness on large and skewed data."""

import re
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from comeback.modeling.fold_scores import labelled_scores
from comeback.operators import skew
from comeback.operators.slicing import with_day_number
from comeback.plans import activity, habits, ingestion
from comeback.sources.tables import read_examples, read_logs, create_small_dataframe
from tests.support import assert_same_rows, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_date_range_filter_is_pushed_down_for_timestamp_columns(
    spark, tiny_dir, plan_of
):
    for ts_type in ("timestamp", "timestamp_ntz"):
        df = spark.read.schema(f"ts {ts_type}").parquet(f"{tiny_dir}/events.parquet")
        plan_parts = plan_of(with_day_number(df, "ts", date(2024, 1, 1), 30)).split(
            "PushedFilters"
        )
        assert (
            "GreaterThanOrEqual(ts," in plan_parts[1]
            and "LessThan(ts," in plan_parts[1]
        )


def test_feature_family_scans_once_and_partially_aggregates_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(habits.launch_features(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert "partial_count" in plan.rsplit("Exchange", 1)[1]
    assert "Generate" not in plan.split("Exchange", 1)[1]


def test_unused_history_window_is_pruned(spark, tiny_dir, plan_of):
    assert "Window" not in plan_of(habits.trailing_counts(spark, tiny_dir))


def test_scans_prune_columns_and_push_down_day_filter(spark, tiny_dir, plan_of):
    plan = plan_of(activity.activity_page_mix(spark, tiny_dir))
    assert "ReadSchema: struct<user_id:bigint,activity_day:int,page:int>" in plan
    assert "LessThanOrEqual(activity_day,30)" in plan
    schemas = re.findall(
        r"ReadSchema: (\S+)", plan_of(ingestion.active_ids_union(spark, tiny_dir))
    )
    assert schemas == ["struct<user_id:bigint>"] * 4


def test_score_label_join_shuffles_each_side_once(spark, tiny_dir, plan_of):
    scores_df = spark.read.parquet(f"{tiny_dir}/prior_scores.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(labelled_scores(scores_df, read_examples(spark, tiny_dir)))
    assert (plan.count("Exchange"), plan.count("SortMergeJoin")) == (2, 1)


def test_salting_splits_hot_key_and_keeps_other_keys_colocated(spark):
    df = spark.range(0, 300_000, 1, 20).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    high_parallelism_conf = {
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, high_parallelism_conf):
        salted_df = skew.repartition_with_salting(df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        result_df = salted_df.groupBy("key").agg(
            F.sum("id"), F.collect_set("task").alias("tasks")
        )
        tasks_per_key = {row.key: len(row.tasks) for row in result_df.collect()}
    assert tasks_per_key.pop(-1) >= 5
    assert statistics.median(tasks_per_key.values()) == 1


def test_skew_aware_join_matches_left_join_when_lookup_exceeds_broadcast_limit(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    left_df = spark.range(60_000).selectExpr("id", "id % 2 AS part", key_expr)
    lookup_df = spark.range(0, 50_000).selectExpr(
        "id % 2 AS part", "id AS key", "id * 10 AS value"
    )
    join_keys = ["part", "key"]
    joined_df = skew.skew_aware_left_join(
        left_df, lookup_df, join_keys, max_broadcast_rows=100
    )
    assert_same_rows(
        joined_df.toArrow(), left_df.join(lookup_df, join_keys, "left").toArrow()
    )


def test_distinct_values_are_ranked_across_blocks(spark):
    values = [-(2**40), -65537, -1, 0, 5, 65535, 65536, 2**40]
    rows = [("a", value) for value in values] + [("b", 65536)]
    ranked_df = skew.rank_distinct_values(
        create_small_dataframe(spark, rows, "kind string, v long"), ["kind"], "v"
    )
    expected = [("a", value, rank, 8) for rank, value in enumerate(values)] + [
        ("b", 65536, 0, 1)
    ]
    assert sorted(map(tuple, ranked_df.collect())) == expected
