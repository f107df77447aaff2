"""Ingest live pages and files into the warehouse. These are the only jobs that use the network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from registerflow.functions.dates import utc_now, week_key
from registerflow.jobs.refresh import WeeklyRefresh
from registerflow.operators.harvest import (
    find_new_links,
    extract_page_links,
    with_absolute_url,
)
from registerflow.operators.joins import semi_join, anti_join
from registerflow.operators.replay import PUBLISHER_FILE_KEY
from registerflow.operators.runs import WEEK_KEY
from registerflow.sources.tables import SCHEMAS
from registerflow.sources.warehouse import Warehouse
from registerflow.sources.web import Fetcher

# Request timeouts in seconds for listing pages and files.
PAGE_TIMEOUT = 15
FILE_TIMEOUT = 30


def land_pages(
    warehouse: Warehouse, publishers_df: DataFrame, fetcher: Fetcher
) -> DataFrame:
    """Fetch each publisher's `url` as UTF-8, append the attempts to `listing_pages`, and return them."""
    pages_df = fetcher.fetch(publishers_df, PAGE_TIMEOUT).withColumns(
        {
            "page_id": xxhash64("url", "fetched_at"),
            "html": make_valid_utf8(col("content").cast("string")),
        }
    )
    return warehouse.table("listing_pages", SCHEMAS["listing_pages"]).append(pages_df)


def land_files(
    warehouse: Warehouse, links_df: DataFrame, fetcher: Fetcher
) -> DataFrame:
    """Fetch the linked files, append the attempts to `file_responses`, and return them."""
    attempts_df = fetcher.fetch(
        with_absolute_url(links_df).selectExpr("abs_url AS url"), FILE_TIMEOUT
    )
    responses_df = attempts_df.withColumn("response_id", xxhash64("url", "fetched_at"))
    return warehouse.table("file_responses", SCHEMAS["file_responses"]).append(
        responses_df
    )


def land_new_files(
    warehouse: Warehouse,
    publishers_df: DataFrame,
    existing_files_df: DataFrame,
    fetcher: Fetcher,
) -> DataFrame:
    """Ingest the publishers' pages and any linked lists not in `existing_files_df`. Return one row per attempt."""
    pages_df = land_pages(warehouse, publishers_df, fetcher)
    files_df = land_files(
        warehouse,
        find_new_links(extract_page_links(pages_df), existing_files_df),
        fetcher,
    )
    attempt_cols = ["url", "fetched_at", "http_status"]
    return pages_df.selectExpr(
        "'page' AS kind", *attempt_cols, "octet_length(html) AS size_bytes"
    ).union(files_df.selectExpr("'file'", *attempt_cols, "octet_length(content)"))


def refresh_live(
    job: WeeklyRefresh, publishers_df: DataFrame, fetcher: Fetcher
) -> DataFrame:
    """Run the weekly refresh against the live sites, and return the ledger rows for this run.

    No requests are sent to publishers whose refresh is already complete for the current week.
    """
    warehouse = job.warehouse
    due_publishers_df = anti_join(
        publishers_df.withColumn("week_key", week_key(utc_now())),
        job.flags.read(),
        WEEK_KEY,
    )
    pages_df = land_pages(warehouse, due_publishers_df, fetcher)
    land_files(
        warehouse,
        anti_join(extract_page_links(pages_df), job.saved.read(), PUBLISHER_FILE_KEY),
        fetcher,
    )
    input_tables = ("listing_pages", "file_responses", "held_files", "run_log")
    ledger_df = job.run(
        *(warehouse.table(name, SCHEMAS[name]).read() for name in input_tables)
    )
    return semi_join(ledger_df, pages_df, ["page_id"])
