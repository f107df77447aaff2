"""Jobs that load lists into the register: full rebuild, incremental append and resuming an interrupted load."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from registerflow.functions.dates import utc_now
from registerflow.jobs.keys import KeyIndex
from registerflow.operators.blocks import Blocks
from registerflow.operators.changes import to_register_rows
from registerflow.operators.files import filter_pdf_files
from registerflow.operators.joins import anti_join, split_by_bloom_filter
from registerflow.operators.pdf_tables import grid_table_rows
from registerflow.operators.periods import with_period
from registerflow.operators.rows import (
    EDITION_ORDER,
    explode_document_rows,
    deduplicate_listings,
    get_invalid_rows,
)
from registerflow.sources.folders import list_folder, read_files
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import POSITION_COLUMNS
from registerflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A function that extracts table rows from PDF documents, given the document key columns.
Extractor = Callable[[DataFrame, list[str]], DataFrame]


def quarantine_rejected_rows(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Write invalid rows and their rejection reasons to the `rejected_rows` table."""
    return warehouse.publish("rejected_rows", get_invalid_rows(rows))


def rebuild(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Overwrite the register with the listings in the extracted `rows` and return it as written.

    Readers see the previous register until the write completes. Files are split by period and sorted by
    application number range, so filters on either skip most of the data and corrections rewrite few files.
    `rows` should be materialized, as it is scanned for the quarantine, the file names and the listings.
    """
    quarantine_rejected_rows(warehouse, rows)
    listings = with_period(deduplicate_listings(rows), by_period=True)
    register = warehouse.register().overwrite(to_register_rows(listings, utc_now()))
    _write_load_report(warehouse, register)
    return register


def load_folder(
    warehouse: Warehouse, folder: str, extract: Extractor = grid_table_rows
) -> DataFrame:
    """Run `load_files` on the files in `folder` (non-recursive). A missing folder produces an empty register."""
    return load_files(warehouse, list_folder(warehouse.spark, folder), extract)


def load_files(
    warehouse: Warehouse, files: DataFrame, extract: Extractor = grid_table_rows
) -> DataFrame:
    """Rebuild the register from the PDFs in `files`, recording unreadable ones in `unreadable_files`.

    `files` is a manifest with `folder` and `file_name` columns. Missing files are treated as unreadable.
    """
    rows = extract(
        read_files(filter_pdf_files(files).select("folder", "file_name")), ["file_name"]
    )
    warehouse.publish(
        "unreadable_files", rows.filter("status = 'unreadable'").select("file_name")
    )
    return rebuild(warehouse, rows.filter("status = 'ok'").drop("status"))


def append_documents(warehouse: Warehouse, docs: DataFrame) -> DataFrame:
    """Append new listings from extracted documents to the register and return the inserted rows.

    Existing rows are never updated. If an application number appears in several editions of a file,
    the row from the earliest edition is kept.
    """
    rows = explode_document_rows(docs)
    failed_docs = docs.filter("error_text IS NOT NULL").selectExpr(
        "file_name",
        *EDITION_ORDER,
        *(f"0 AS {name}" for name in POSITION_COLUMNS),
        "'failed' AS reason",
        "error_text",
    )
    rejected_rows = get_invalid_rows(rows).unionByName(
        failed_docs, allowMissingColumns=True
    )
    quarantine_table = warehouse.table("rejected_document_rows", rejected_rows.schema)
    quarantine_table.insert_missing(
        rejected_rows, ["doc_id", *POSITION_COLUMNS], within=docs.select("doc_id")
    )

    inserted = append_missing(
        warehouse, deduplicate_listings(rows, [*EDITION_ORDER, *POSITION_COLUMNS]), docs
    )
    _write_load_report(warehouse, inserted)
    return inserted


def resume(warehouse: Warehouse, stored_docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Append any missing listings for `stored_docs`, then record each document's state in `load_progress`.

    Missing rows are determined from the register itself, so the result is correct wherever the previous load stopped.
    """
    files = filter_pdf_files(stored_docs)
    existing_rows = warehouse.register().read()
    unmatched_files = materialize(
        anti_join(
            rows.select("file_name").distinct(), files, ["file_name"], unique=True
        )
    )
    matched_rows = anti_join(
        rows, unmatched_files, ["file_name"], unique=True, screened=True
    )
    inserted = append_missing(
        warehouse,
        deduplicate_listings(matched_rows, blocks=Blocks(rows.select("file_name"))),
        files,
    )

    counts = (
        existing_rows.selectExpr("source_file AS file_name", "false AS is_new")
        .union(inserted.selectExpr("source_file", "true"))
        .groupBy("file_name")
        .agg(
            expr("count_if(NOT is_new) AS rows_before"),
            count_if("is_new").alias("rows_added"),
        )
    )
    state_expr = """CASE
        WHEN rows_added > 0 THEN if(rows_before > 0, 'resumed', 'loaded')
        ELSE if(rows_before > 0, 'complete', 'no_rows') END AS state"""
    progress = files.select("file_name").join(counts, "file_name", "left").fillna(0)
    return warehouse.publish(
        "load_progress",
        progress.selectExpr("*", "rows_before + rows_added AS rows_after", state_expr),
    )


def append_missing(
    warehouse: Warehouse, listings: DataFrame, files: DataFrame
) -> DataFrame:
    """Append the `listings` from `files` that are not yet in the register, with their periods, and return them.

    Listings are looked up in the register's bucketed key index, which avoids shuffling existing data.
    Source files with no keys in the index are entirely new, so their rows skip the lookup and its shuffle.
    """
    index = KeyIndex(warehouse)
    candidates, new_listings = split_by_bloom_filter(
        listings, index.lists(files), ["source_file"]
    )
    missing = with_period(new_listings).unionByName(
        with_period(index.lacking(candidates, files))
    )
    return warehouse.register().append(to_register_rows(missing, utc_now()))


def _write_load_report(warehouse: Warehouse, loaded_rows: DataFrame) -> None:
    """Write record counts per file, per decision and in total to `load_report`. `level` identifies the grain."""
    file_counts = loaded_rows.groupBy("source_file").agg(
        lit("file").alias("level"), count("*").alias("records")
    )
    level = expr("if(grouping_id() = 0, 'decision', 'total') AS level")
    decision_counts = (
        loaded_rows.groupBy("decision")
        .count()
        .rollup("decision")
        .agg(level, F.sum("count").alias("records"))
    )
    report = file_counts.unionByName(decision_counts, allowMissingColumns=True)
    warehouse.publish(
        "load_report", report.select("source_file", "decision", "level", "records")
    )
    log.info("Load finished; its counts are in %s", warehouse.path("load_report"))
