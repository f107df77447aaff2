"""Tests for using Parquet footer statistics to avoid scanning data."""

from registerflow.sources.pruning import read_max_from_footers


def test_max_is_read_from_parquet_footers(spark, tmp_path, monkeypatch):
    populated_path = str(tmp_path / "full")
    empty_path = str(tmp_path / "empty")
    source_df = spark.range(-5, 1000, numPartitions=3).selectExpr(
        "id * 7 AS other", "id"
    )
    source_df.write.parquet(populated_path)
    source_df.limit(0).write.parquet(empty_path)
    dataframe_class, plans = type(spark.range(0)), []
    original_collect = dataframe_class.collect

    def collect_and_record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_class, "collect", collect_and_record_plan)
    assert read_max_from_footers(spark, [populated_path, empty_path], "id") == 999
    assert read_max_from_footers(spark, [empty_path], "id") is None
    assert all("PushedAggregation: [MAX(id)]" in plan for plan in plans)
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")
