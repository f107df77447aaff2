"""Tests for the operators that handle data skew, and for scan pushdown and pruning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from registerflow.jobs.load import rebuild
from registerflow.operators.joins import join_details, salted_join, anti_join
from registerflow.operators.ordering import with_preceding_aggregates
from registerflow.operators.search import lookup_listings
from registerflow.plans import reporting, searching
from registerflow.session import temporary_settings
from registerflow.sources.scratch import materialize
from tests.support import count_scanned_rows, sort_rows

NUM_ROWS = 30_000
LARGE_JOB_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key, most of them with a null timestamp."""
    df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 0 THEN string(id % 997) END AS key",
        "if(id % 7 = 0, TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, hash(id) % 50 / 1e6), NULL) AS moment",
        "md5(string(id)) AS payload",
    )
    return materialize(df)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key", [["key"], []])
def test_preceding_aggregates_match_native_window_without_skew(spark, skewed, key):
    aggregations = {
        "total": (F.sum, col("id")),
        "least": (F.min, col("payload")),
        "latest": (F.max, col("moment")),
    }
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("moment", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            name: agg_fn(column).over(preceding_window)
            for name, (agg_fn, column) in aggregations.items()
        }
    )
    with temporary_settings(spark, LARGE_JOB_SETTINGS):
        result = with_preceding_aggregates(
            skewed, key, ["moment", "id"], **aggregations
        ).withColumn("task", spark_partition_id())
        result = result.toArrow()
    assert sort_rows(result.drop_columns("task")) == sort_rows(expected_df)
    assert max(result["task"].value_counts().field("counts").to_pylist()) < NUM_ROWS / 6


def test_join_with_own_aggregate_uses_skew_join_optimization(spark, skewed):
    first_ids_df = skewed.groupBy("key").agg(F.min("id").alias("first_id"))
    with temporary_settings(spark, LARGE_JOB_SETTINGS):
        assert "skew=true" not in get_executed_plan(skewed.join(first_ids_df, "key"))
        assert "skew=true" in get_executed_plan(
            join_details(skewed, first_ids_df, ["key"])
        )
        assert "skew=true" in get_executed_plan(
            anti_join(skewed, skewed.filter("id % 3 = 1"), ["key"])
        )


def test_salted_join_distributes_hot_key_without_adaptive_execution(spark, skewed):
    details_df = skewed.filter("id < 9").selectExpr("key", "id AS detail")
    with temporary_settings(
        spark, LARGE_JOB_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        result = (
            salted_join(skewed, details_df, "key")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert sort_rows(result.drop_columns("task")) == sort_rows(
        join_details(skewed, details_df, ["key"], "left")
    )
    assert (
        max(result["task"].value_counts().field("counts").to_pylist())
        < result.num_rows / 6
    )


def test_salted_join_distributes_every_hot_key_with_shards_capped_by_row_count(spark):
    df = spark.range(300 * 40 + 1).selectExpr("id", "id DIV 40 AS key")
    details_df = spark.range(301).selectExpr("id AS key", "5000 AS size")
    joined_df = salted_join(df, details_df, "key", weight=col("size")).withColumn(
        "task", spark_partition_id()
    )
    tasks_per_key = dict(joined_df.groupBy("key").agg(count_distinct("task")).collect())
    assert (
        tasks_per_key.pop(300) == 1
        and len(tasks_per_key) == 300
        and min(tasks_per_key.values()) > 3
    )


def test_lookup_in_rebuilt_register_skips_non_matching_files(spark, warehouse):
    extracted_df = spark.range(20_000).selectExpr(
        "concat(id % 20 + 1, '_to_28_May_2024.pdf') AS file_name",
        "1 AS page_no",
        "1 AS table_no",
        "int(id) AS row_no",
        "array(string(id), 'Approved') AS cells",
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = lookup_listings(rebuild(warehouse, extracted_df), 10_000)
    assert result_df.count() == 1 and count_scanned_rows(result_df) <= 20_000 / 3


def test_table_read_does_not_modify_session_config(spark, data_root):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    original_conf = session.conf.getAll
    reporting.weekly_stats(session, str(data_root / "sf0.001"))
    assert session.conf.getAll == original_conf


def test_lookup_pushes_down_filter_and_weekly_stats_prunes_columns(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert "EqualTo(application_number,42)" in get_executed_plan(
        searching.lookup_one(spark, data_dir, 42)
    )
    expected_read_schema = (
        "ReadSchema: struct<decision:string,date_range_start:date,date_range_end:date>"
    )
    assert expected_read_schema in get_executed_plan(
        reporting.weekly_stats(spark, data_dir)
    )


def test_top_n_queries_apply_partial_limit_before_shuffle(spark, data_root):
    assert "row_number(), 20, Partial" in get_executed_plan(
        searching.most_wanted_numbers(spark, str(data_root / "sf0.001"))
    )
    assert "row_number(), 10, Partial" in get_executed_plan(
        searching.lookup_partial(spark, str(data_root / "sf0.001"))
    )
