"""Tests that each named query matches its reference SQL, where one exists."""

import pytest

from registerflow.plans import sql
from registerflow.plans.catalog import discover_queries
from registerflow.session import temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.support import DataFolder, assert_matches_sql

QUERIES_WITH_SQL = [name for name in discover_queries() if name in sql.names()]


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> str:
    folder = DataFolder(spark, tmp_path_factory.mktemp("awkward"))
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        folder.add(table_name, rows)
    return folder.path


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    result_df = discover_queries()[name](spark, data_dir)
    assert_matches_sql(result_df, data_dir, name)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        slow_operator
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if slow_operator in plan
    ]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if not name.startswith("stream_")]
)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward, name):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(discover_queries()[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name",
    ["dashboard_payload", "kpi_summary", "list_documents", "lookup_as_of"],
)
def test_matches_sql_on_empty_tables(spark, data, name):
    assert_matches_sql(discover_queries()[name](spark, data.path), data.path, name)
