"""Jobs that publish outputs for the web page and downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, date_format, lit, struct, to_json

from registerflow.operators.applications import get_latest_decisions
from registerflow.operators.search import build_responses
from registerflow.operators.statistics import build_chart_data
from registerflow.sources.folders import write_file
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import PERIOD_COLUMNS, REGISTER_KEY
from registerflow.sources.warehouse import Warehouse

DASHBOARD_FILE = "dashboard.json"
SUMMARY_FIELDS = [
    "total_apps",
    "total_refused",
    "avg_refusal_rate",
    "start_date",
    "end_date",
]

ISO_FORMAT_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_OPTIONS = ISO_FORMAT_OPTIONS | {"ignoreNullFields": "true"}
# Use RFC 4180 quoting and disable whitespace trimming so that strings round-trip unchanged.
CSV_OPTIONS = ISO_FORMAT_OPTIONS | {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so each must be small enough for a single task.
CSV_ROWS_PER_FILE = 1_000_000


def publish_dashboard(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Replace `dashboard.json`, which the web page loads, and return its content as one row."""
    chart_data = materialize(build_chart_data(register))
    payload = chart_data.withColumn("summary", struct(*SUMMARY_FIELDS)).drop(
        *SUMMARY_FIELDS
    )
    write_file(
        warehouse.root,
        DASHBOARD_FILE,
        payload.select(to_json(struct("*"))).first()[0].encode(),
    )
    return chart_data


def publish_responses(
    warehouse: Warehouse, requests: DataFrame, register: DataFrame
) -> DataFrame:
    """Export `search_responses` with one JSON line per request, and return the responses."""
    responses = materialize(build_responses(requests, register))

    def write(folder: str) -> DataFrame:
        format_search_responses(responses).write.options(**JSON_OPTIONS).json(folder)
        return responses

    return warehouse.export("search_responses", write)


def format_search_responses(responses: DataFrame) -> DataFrame:
    """Convert responses to the schema the search page expects: either results and their count, or a message."""
    result_exprs = [
        "if(success, results, NULL) AS results",
        "if(success, result_count, NULL) AS count",
    ]
    return responses.selectExpr("request_id", "success", "message", *result_exprs)


def publish_current_decisions(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Write `current_decisions` sorted by application number, so that a point lookup reads a single row group."""
    return warehouse.publish(
        "current_decisions",
        get_latest_decisions(register).orderBy("application_number"),
    )


def export_csv(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Export `register_csv` partitioned by `export_year`, and return the rows read back from it.

    The previous export is replaced only if the new export's row count matches the register's.
    """
    year = coalesce(date_format("date_range_start", "yyyy"), lit("undated")).alias(
        "export_year"
    )
    rows = register.select(
        *REGISTER_KEY, "decision", *PERIOD_COLUMNS, "processed_date", year
    )

    def write(folder: str) -> DataFrame:
        rows.write.options(
            **CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
        ).partitionBy("export_year").csv(folder)
        exported = (
            warehouse.spark.read.schema(rows.schema)
            .options(**CSV_OPTIONS, mode="FAILFAST")
            .csv(folder)
        )
        if (actual_count := exported.count()) != (expected_count := register.count()):
            raise RuntimeError(
                f"The export in {folder} holds {actual_count} rows instead of {expected_count}."
            )
        # The CSV reader parses empty strings as null. Restore them, as these columns are never null in the register.
        return exported.fillna("", ["source_file", "decision"])

    return warehouse.export("register_csv", write)
