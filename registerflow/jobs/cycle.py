"""End-to-end job from listing pages to the dashboard, using one register for all publishers and stages.

Each step commits independently and skips completed work, so readers always see a consistent register
and a complete dashboard document, and an interrupted job can simply be rerun.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from registerflow.jobs.download import DOWNLOADS_DIR, download, manifest_table
from registerflow.jobs.load import Extractor, append_missing
from registerflow.jobs.maintain import merge_documents
from registerflow.jobs.publish import publish_dashboard
from registerflow.operators.blocks import Blocks
from registerflow.operators.joins import join_details, anti_join
from registerflow.operators.pdf_tables import grid_table_rows
from registerflow.operators.rows import deduplicate_listings
from registerflow.operators.search import NUMBER_KEY, filter_valid_requests
from registerflow.operators.statistics import compute_period_statistics
from registerflow.sources.folders import read_files
from registerflow.sources.tables import PERIOD_COLUMNS
from registerflow.sources.warehouse import Table, Warehouse


def start(warehouse: Warehouse, initial_df: DataFrame) -> None:
    """Seed the register, if missing, with the lowest-id row per key in `initial_df`. Record baseline totals once."""
    register = warehouse.register(
        Blocks(initial_df.select("source_file")).first_per_number(initial_df, ["id"])
    )
    totals_table = _starting_totals_table(warehouse)
    if not totals_table.exists():
        totals_table.overwrite(
            register.read()
            .groupBy(*PERIOD_COLUMNS)
            .agg(count("*").alias("total_before"))
        )


def run(
    warehouse: Warehouse,
    pages_df: DataFrame,
    responses_df: DataFrame,
    existing_files_df: DataFrame,
    corrections_df: DataFrame,
    extractor: Extractor = grid_table_rows,
) -> None:
    """Save and load the new lists, merge the corrected documents, and publish the dashboard.

    Failed downloads and unreadable files do not fail the job; they are reported in `refresh_problems`.
    """
    failed_df = (
        download(warehouse, pages_df, responses_df, existing_files_df)
        .filter("status != 'saved'")
        .select("file_name", "status")
    )
    unreadable_df = _load_downloaded_files(
        warehouse, existing_files_df, extractor
    ).filter("status = 'unreadable'")
    warehouse.publish("refresh_problems", failed_df.union(unreadable_df))
    merge_documents(warehouse, corrections_df)
    publish_dashboard(warehouse, warehouse.register().read())


def summarize_cycle(warehouse: Warehouse, requests_df: DataFrame) -> DataFrame:
    """Return per-period statistics, the baseline row count from `start`, and the number of matching requests."""
    register_df = warehouse.register().read()
    request_counts_df = (
        filter_valid_requests(requests_df)
        .groupBy(*NUMBER_KEY)
        .agg(count_distinct("request_id").alias("requests"))
    )
    matched_df = join_details(
        register_df.select(*NUMBER_KEY, *PERIOD_COLUMNS), request_counts_df, NUMBER_KEY
    ).distinct()
    matched_df = matched_df.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("requests").alias("found_requests")
    )
    stats_df = compute_period_statistics(register_df).drop(
        "approved_count", "approval_rate"
    )
    summary_df = join_details(
        join_details(
            stats_df, _starting_totals_table(warehouse).read(), PERIOD_COLUMNS, "left"
        ),
        matched_df,
        PERIOD_COLUMNS,
        "left",
    )
    return summary_df.fillna(0, ["total_before", "found_requests"])


def _starting_totals_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "starting_totals",
        "date_range_start DATE, date_range_end DATE, total_before BIGINT",
    )


def _load_downloaded_files(
    warehouse: Warehouse, existing_files_df: DataFrame, extractor: Extractor
) -> DataFrame:
    """Load each saved file once, so rows deleted by a correction are not reinserted. Return every file's status."""
    loaded_table = warehouse.table(
        "loaded_downloads", "file_name STRING, status STRING"
    )
    processed_df = existing_files_df.select("file_name").union(
        loaded_table.read().select("file_name")
    )
    pending_df = anti_join(
        manifest_table(warehouse).read().select("file_name"),
        processed_df,
        ["file_name"],
    )
    extracted_df = extractor(
        read_files(pending_df.withColumn("folder", lit(warehouse.path(DOWNLOADS_DIR)))),
        ["file_name"],
    )
    append_missing(
        warehouse, deduplicate_listings(extracted_df.drop("status")), pending_df
    )
    loaded_table.append(extracted_df.select("file_name", "status").distinct())
    return loaded_table.read()
