"""Pure Spark SQL reports built on the library's SQL functions, for analysts to copy and adapt."""

from pyspark.sql import DataFrame, SparkSession

from registerflow import sql_functions
from registerflow.plans.inputs import read_requests_and_register
from registerflow.sources.tables import read_table

SEARCH_PAGE_LINES_SQL = """
    WITH asked AS (SELECT DISTINCT request_id, app_number, typed_number(app_number) AS number FROM {requests})
    SELECT request_id, listing.source_file, listing.week,
        if(listing.source_file IS NULL, failure_message(app_number), decision_text(listing.decision)) AS line
    FROM asked LEFT JOIN LATERAL lookup(asked.number) AS listing
"""

PENDING_LIST_STATS_SQL = """
    WITH checked AS (
        SELECT file_name, listed_number(cells) AS number, listed_decision(cells) AS decision,
            (page_no, table_no, row_no) AS place
        FROM {rows}
    ), listings AS (
        SELECT file_name, number, min_by(decision, place) AS decision FROM checked GROUP BY file_name, number
    ), lists AS (
        SELECT file_name, count(number) AS records, count(number) FILTER (WHERE decision = 'Refused') AS refused_count
        FROM listings GROUP BY file_name
    )
    SELECT file_name, date_range_start, date_range_end, period_label(date_range_start, date_range_end) AS label,
        records, refused_count, shown_rate(refused_count, records) AS refusal_rate
    FROM lists, LATERAL name_period(file_name)
"""


def search_page_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the search page output for each request: one line per matching listing, or a failure message."""
    requests, register = read_requests_and_register(spark, data_dir, warehouse_dir)
    sql_functions.install_functions(spark, register)
    return spark.sql(SEARCH_PAGE_LINES_SQL, requests=requests)


def pending_list_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the period, label, record count and refusal rate of each list waiting to be loaded."""
    sql_functions.install_functions(spark)
    return spark.sql(
        PENDING_LIST_STATS_SQL, rows=read_table(spark, data_dir, "extracted_rows")
    )
