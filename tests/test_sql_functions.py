"""Test that the SQL functions match the library's column expressions and produce native Spark plans."""

import pytest
from pyspark.sql.functions import col

from registerflow import sql_functions
from registerflow.functions import dates, display
from registerflow.operators import periods, rows, search, statistics
from registerflow.plans.analysing import search_page_lines
from registerflow.session import temporary_settings
from tests.awkward import FILES, HOT_NUMBER, generate_edge_case_tables
from tests.support import DataFolder, get_executed_plan, create_df, sort_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = DataFolder(spark, tmp_path_factory.mktemp("awkward"))
    for name, table_rows in generate_edge_case_tables(seed=4).items():
        folder.add(name, table_rows)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        sql_functions.install_functions(spark, folder.read("decision_register"))
        yield folder


def test_search_functions_match_column_expressions(tables):
    requests = search.classify_requests(tables.read("search_requests"))
    sql_exprs = [
        f"{name}(app_number)"
        for name in ("stripped", "typed_number", "request_status", "failure_message")
    ]
    message = display.failure_message(col("status"), col("typed"))
    week = dates.week_key(col("requested_at"))
    expected = requests.select(
        "request_id", "typed", "application_number", "status", message, week
    )
    assert sort_rows(
        requests.selectExpr("request_id", *sql_exprs, "week_key(requested_at)")
    ) == sort_rows(expected)


def test_row_parsing_functions_match_get_valid_rows(tables):
    extracted = tables.read("extracted_rows")
    actual = extracted.selectExpr(
        "* EXCEPT (cells)", "listed_number(cells) AS number", "listed_decision(cells)"
    )
    assert sort_rows(actual.filter("number IS NOT NULL")) == sort_rows(
        rows.get_valid_rows(extracted)
    )


def test_display_functions_match_column_expressions(tables):
    register = tables.read("decision_register")
    sql_exprs = [
        "period_label(date_range_start, date_range_end)",
        "long_date(date_range_end)",
        "decision_text(decision)",
    ]
    column_exprs = [
        display.format_period_label(),
        display.format_long_date("date_range_end"),
        display.decision_text(col("decision")),
    ]
    assert sort_rows(register.selectExpr("id", *sql_exprs)) == sort_rows(
        register.select("id", *column_exprs)
    )


def test_name_period_matches_dataframe_operator(spark, tables):
    edge_cases = [
        None,
        "",
        "31_to_1_June_2024.pdf",
        "1_to_7_Jun_2024.pdf",
        "0_to_7_May_2024",
        "9_to_1_May_9999.pdf",
    ]
    edge_cases += [
        "1_to_7_May_0000.pdf",
        "1_March_to_29_February_2024.pdf",
        "a.1_to_7_May_2024",
    ]
    names = create_df(
        spark, [(name,) for name in FILES + edge_cases], "file_name STRING"
    )
    actual = spark.sql(
        "SELECT * FROM {names}, LATERAL name_period(file_name)", names=names
    )
    assert sort_rows(actual) == sort_rows(periods.with_filename_period(names))


def test_table_function_arguments_are_pushed_down_to_scan(spark, tables):
    register = tables.read("decision_register")
    matches = spark.sql(f"SELECT * FROM lookup({HOT_NUMBER})")
    assert sort_rows(matches) == sort_rows(search.lookup_listings(register, HOT_NUMBER))
    assert f"EqualTo(application_number,{HOT_NUMBER})" in get_executed_plan(matches)

    period_stats = spark.sql(
        "SELECT * FROM period_figures(DATE '2024-01-01', DATE '2024-03-04')"
    )
    expected = statistics.compute_period_statistics(
        register.filter("date_range_start BETWEEN '2024-01-01' AND '2024-03-04'")
    )
    assert sort_rows(period_stats) == sort_rows(expected.select(*period_stats.columns))
    assert "GreaterThanOrEqual(date_range_start,2024-01-01)" in get_executed_plan(
        period_stats
    )


def test_scalar_and_table_functions_work_together(spark, tables):
    requests = tables.read("search_requests")
    query = """WITH asked AS (SELECT request_id, typed_number(app_number) AS number FROM {requests})
        SELECT request_id, week, decision_text(decision) FROM asked JOIN LATERAL lookup(number)"""
    joined = search.classify_requests(requests).join(
        tables.read("decision_register"), "application_number"
    )
    expected = joined.select(
        "request_id",
        display.format_period_label(),
        display.decision_text(col("decision")),
    )
    assert sort_rows(spark.sql(query, requests=requests)) == sort_rows(expected)


def test_lateral_lookup_uses_single_equi_join_without_python_udfs(spark, tables):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(search_page_lines(spark, tables.path)).partition(
            "== Initial Plan =="
        )[0]
    assert (
        plan.count("Join") == plan.count("SortMergeJoin") == 1 and "Python" not in plan
    )
