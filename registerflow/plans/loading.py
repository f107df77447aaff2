"""Queries that extract table rows from PDFs and load them into the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from registerflow.jobs import load
from registerflow.jobs.download import unpack_responses
from registerflow.operators import files, pdf_tables, periods, rows
from registerflow.operators.harvest import is_successful_response
from registerflow.plans.inputs import open_seeded_warehouse
from registerflow.sources.tables import (
    LISTING_COLUMNS,
    POSITION_COLUMNS,
    read_table,
    read_tables,
)
from registerflow.sources.warehouse import Warehouse


def list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PDFs in the download directory, numbered in load order."""
    return files.with_load_order(
        files.filter_pdf_files(read_table(spark, data_dir, "held_files"))
    ).drop("date_range_start")


def filename_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each list's reporting period from its file name."""
    return periods.parse_file_periods(read_table(spark, data_dir, "extracted_rows"))


def extract_pdf_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from the grid tables in each downloaded PDF."""
    return pdf_tables.grid_table_rows(
        _read_successful_downloads(spark, data_dir), ["response_id"]
    )


def extract_irregular_pdf_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract table rows from each downloaded PDF using ruling lines, handling merged cells and broken lines."""
    return pdf_tables.ruled_table_rows(
        _read_successful_downloads(spark, data_dir), ["response_id"]
    )


def explode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten extracted documents into table rows, preserving their page, table and row positions."""
    exploded_rows = rows.explode_document_rows(
        read_table(spark, data_dir, "extracted_docs")
    )
    return exploded_rows.select("doc_id", *POSITION_COLUMNS, "file_name", "cells")


def register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid table rows into typed application numbers and decisions, dropping duplicates at the same position."""
    return rows.get_valid_rows(read_table(spark, data_dir, "extracted_rows")).distinct()


def rejected_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine each table row rejected by the load, with its rejection reason."""
    return load.quarantine_rejected_rows(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "extracted_rows")
    )


def recoverable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected rows that contain a recoverable listing. These decisions are missing from search results."""
    return rows.find_repairable_rows(read_table(spark, data_dir, "extracted_rows"))


def ignored_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows dropped by keep-first deduplication, flagging conflicts with the retained row."""
    return rows.find_duplicate_rows(read_table(spark, data_dir, "extracted_rows"))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, rejected, ignored and inserted per file in load order, with a running total."""
    return files.load_report(read_table(spark, data_dir, "extracted_rows"))


def rebuild_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the register with a full load of extracted rows after validation, period parsing and deduplication."""
    register = load.rebuild(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "extracted_rows")
    )
    return register.select(*LISTING_COLUMNS, "processed_date")


def load_pdf_folder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore the download directory from the archived responses, and rebuild the register from its PDFs."""
    warehouse = Warehouse(spark, warehouse_dir)
    restored = unpack_responses(
        warehouse, read_table(spark, data_dir, "file_responses")
    )
    return load.load_files(warehouse, restored).select(
        *LISTING_COLUMNS, "processed_date"
    )


def append_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append newly extracted documents to the register, skipping existing keys, and return the full register."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir)
    existing_rows = warehouse.register().read()
    inserted_rows = load.append_documents(
        warehouse, read_table(spark, data_dir, "extracted_docs")
    )
    return existing_rows.select(*LISTING_COLUMNS, lit(False).alias("is_new")).union(
        inserted_rows.select(*LISTING_COLUMNS, lit(True))
    )


def resume_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted load for unloaded or partially loaded downloads, and return each file's status."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir)
    return load.resume(
        warehouse, *read_tables(spark, data_dir, "held_files", "extracted_rows")
    )


def _read_successful_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_responses").filter(
        is_successful_response("content")
    )
