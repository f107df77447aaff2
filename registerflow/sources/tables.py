"""Input table schemas and readers. Each table is `NAME.parquet` in the data directory, as a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "listing_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, html STRING",
    "file_responses": "response_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, content BINARY",
    "held_files": "file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "extracted_rows": "file_name STRING, page_no INT, table_no INT, row_no INT, cells ARRAY<STRING>",
    "extracted_docs": """doc_id BIGINT, file_name STRING, extracted_at TIMESTAMP_NTZ,
        doc_pages ARRAY<ARRAY<ARRAY<ARRAY<STRING>>>>, error_text STRING""",
    "decision_register": """id BIGINT, application_number BIGINT, decision STRING, source_file STRING,
        date_range_start DATE, date_range_end DATE, processed_date TIMESTAMP_NTZ""",
    "search_requests": """request_id BIGINT, app_number STRING, visitor_id BIGINT,
        requested_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ""",
    "run_log": """run_id BIGINT, url STRING, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ,
        download_code INT, parse_code INT""",
    "table_versions": "version_id BIGINT, table_name STRING, committed_at TIMESTAMP_NTZ, operation STRING",
    "version_files": "version_id BIGINT, file_id BIGINT",
    "data_files": "file_id BIGINT, path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
}

# Column groups shared across the library.
REGISTER_KEY = ["application_number", "source_file"]
PERIOD_COLUMNS = ["date_range_start", "date_range_end"]
POSITION_COLUMNS = ["page_no", "table_no", "row_no"]
LISTING_COLUMNS = [*REGISTER_KEY, "decision", *PERIOD_COLUMNS]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 10_000
) -> DataFrame:
    """Read an input table as a file stream, covering both existing and newly arriving files.

    If `files_per_batch` is None, all pending files form one micro-batch, so file order cannot affect the watermark.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # The file source accepts a single file only if the path is a glob, hence the braces.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
