"""Queries that discover, download and track published lists."""

from pyspark.sql import DataFrame, SparkSession

from registerflow.jobs import cycle
from registerflow.jobs.download import download
from registerflow.jobs.fetch import land_new_files
from registerflow.jobs.refresh import WeeklyRefresh
from registerflow.operators import files, harvest, outages, runs, schedule
from registerflow.plans.inputs import read_register, read_register_and_publishers
from registerflow.sources.tables import read_table, read_tables
from registerflow.sources.warehouse import Warehouse
from registerflow.sources.web import Fetcher


def weekly_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the gating, link extraction, download and load steps per fetched page, and return each run's outcome."""
    inputs = read_tables(
        spark, data_dir, "listing_pages", "file_responses", "held_files", "run_log"
    )
    return WeeklyRefresh(Warehouse(spark, warehouse_dir)).run(*inputs)


def refresh_and_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Download, load, merge and publish using one shared register. Return updated metrics and searchers per period."""
    warehouse = Warehouse(spark, warehouse_dir)
    cycle.start(warehouse, read_table(spark, data_dir, "decision_register"))
    inputs = read_tables(
        spark,
        data_dir,
        "listing_pages",
        "file_responses",
        "held_files",
        "extracted_docs",
    )
    cycle.run(warehouse, *inputs)
    return cycle.summarize_cycle(
        warehouse, read_table(spark, data_dir, "search_requests")
    )


def fetch_live_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fetcher: Fetcher | None = None,
) -> DataFrame:
    """Fetch each known publisher's page and new lists over HTTP, and land the responses. Requires network access."""
    listing_pages, existing_files = read_tables(
        spark, data_dir, "listing_pages", "held_files"
    )
    return land_new_files(
        Warehouse(spark, warehouse_dir),
        listing_pages,
        existing_files,
        fetcher or Fetcher(),
    )


def download_new_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save each linked list once, skipping existing files, and return its download status."""
    inputs = read_tables(
        spark, data_dir, "listing_pages", "file_responses", "held_files"
    )
    return download(Warehouse(spark, warehouse_dir), *inputs)


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract decision list links from each fetched page and resolve their absolute URLs."""
    links = harvest.with_absolute_url(
        harvest.extract_page_links(read_table(spark, data_dir, "listing_pages"))
    )
    return links.select("page_id", "pos", "href", "abs_url", "file_name")


def ingest_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page fetch by outcome: new files, no new files, no links or an error."""
    return harvest.compute_fetch_outcomes(
        *read_tables(spark, data_dir, "listing_pages", "held_files")
    )


def basename_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that are never downloaded because their file name collides with an earlier URL's."""
    return harvest.find_shadowed_urls(read_table(spark, data_dir, "listing_pages"))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists added to or removed from each page between fetches."""
    return harvest.diff_page_links(read_table(spark, data_dir, "listing_pages"))


def download_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each file URL whether download retries succeeded or another retry is needed."""
    return files.build_retry_report(read_table(spark, data_dir, "file_responses"))


def reconcile_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile files across the link, download, extraction and load stages to show where each has stalled."""
    stage_tables = read_tables(
        spark,
        data_dir,
        "listing_pages",
        "held_files",
        "extracted_rows",
        "extracted_docs",
    )
    return files.get_file_states(
        *stage_tables, read_register(spark, data_dir, warehouse_dir)
    )


def publication_lag(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the lag from a list's period end to its download, and from download to load, per month."""
    return files.compute_monthly_lags(
        read_register(spark, data_dir, warehouse_dir),
        read_table(spark, data_dir, "held_files"),
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week, outcome and exit code of each scheduled run."""
    return _read_run_ledger(spark, data_dir).drop("started_at")


def pending_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks with no successful refresh for each publisher."""
    return runs.get_open_weeks(_read_run_ledger(spark, data_dir))


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (three or more consecutive failed runs for a publisher) and their end times."""
    return runs.find_outages(_read_run_ledger(spark, data_dir))


def outage_affected_lists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find stored lists whose reporting period overlaps an outage of their publisher, with the overlap duration."""
    return outages.find_affected_lists(
        _read_run_ledger(spark, data_dir),
        *read_register_and_publishers(spark, data_dir, warehouse_dir)
    )


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected hourly checks, missed checks and run durations per publisher and month."""
    return schedule.build_monthly_audit(read_table(spark, data_dir, "run_log"))


def _read_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.build_run_ledger(read_table(spark, data_dir, "run_log"))
