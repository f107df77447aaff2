"""Streaming jobs. Each call incrementally processes the files that have arrived since the last run, then returns."""

from pyspark.sql import DataFrame, SparkSession

from registerflow.jobs.download import mirror_responses
from registerflow.operators.harvest import get_file_publishers
from registerflow.plans.inputs import read_register, open_seeded_warehouse
from registerflow.sources.tables import (
    LISTING_COLUMNS,
    REGISTER_KEY,
    read_table,
    stream_table,
)
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming import (
    alerts,
    bursts,
    folders,
    register,
    retries,
    runs,
    search,
    weeks,
)


def stream_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest extracted rows into the register as they arrive."""
    rows_df = stream_table(spark, data_dir, "extracted_rows")
    return register.ingest_rows(Warehouse(spark, warehouse_dir), rows_df).select(
        *LISTING_COLUMNS
    )


def stream_pdf_folders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Mirror the file responses into per-publisher folders and ingest each new PDF exactly once."""
    warehouse = Warehouse(spark, warehouse_dir)
    root = mirror_responses(warehouse, read_table(spark, data_dir, "file_responses"))
    return folders.load_landed_files(warehouse, root)


def stream_merge_editions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge a stream of new and corrected documents into the register."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir)
    docs_df = stream_table(spark, data_dir, "extracted_docs")
    return register.merge_editions(warehouse, docs_df).select(*REGISTER_KEY, "decision")


def stream_weekly_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update weekly totals and refusal rates as register rows arrive."""
    listings_df = stream_table(spark, data_dir, "decision_register")
    return register.track_weekly_figures(Warehouse(spark, warehouse_dir), listings_df)


def stream_closed_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    wait_days: int = weeks.ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Publish each week's final figures once, after its allowed lateness expires, and store late rows separately."""
    listings_df = stream_table(
        spark, data_dir, "decision_register", files_per_batch=None
    )
    return weeks.publish_closed_weeks(
        Warehouse(spark, warehouse_dir), listings_df, wait_days
    )


def stream_restated_weeks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    wait_days: int = weeks.ALLOWED_LATENESS_DAYS,
) -> DataFrame:
    """Close the weeks that are due and return their figures restated to include late rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    stream_closed_weeks(spark, data_dir, warehouse.root, wait_days)
    return weeks.restate_weekly_figures(warehouse)


def stream_refusal_rate_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Raise, update and retract refusal-rate alerts as register rows arrive, and return the active alerts."""
    file_publishers_df = get_file_publishers(
        read_table(spark, data_dir, "listing_pages")
    )
    listings_df = stream_table(spark, data_dir, "decision_register")
    return alerts.track_refusal_alerts(
        Warehouse(spark, warehouse_dir), listings_df, file_publishers_df
    )


def stream_new_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Scan fetched pages for files that have not been downloaded yet, and enqueue each exactly once."""
    pages_df = stream_table(spark, data_dir, "listing_pages")
    held_files_df = read_table(spark, data_dir, "held_files")
    queue_df = register.queue_new_files(
        Warehouse(spark, warehouse_dir), pages_df, held_files_df
    )
    return queue_df.selectExpr(
        "file_name", "page_id", "abs_url", "fetched_at AS first_seen"
    )


def stream_retry_queue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    patience_hours: int = retries.RETRY_WINDOW_HOURS,
) -> DataFrame:
    """Maintain a retry queue of failed downloads, tracking when each is next due, recovered or was abandoned."""
    responses_df = stream_table(spark, data_dir, "file_responses")
    return retries.track_retries(
        Warehouse(spark, warehouse_dir), responses_df, patience_hours
    )


def stream_weekly_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each publisher's weekly completion flag from the run log stream."""
    return runs.track_week_flags(
        Warehouse(spark, warehouse_dir), stream_table(spark, data_dir, "run_log")
    )


def stream_stale_sources(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Alert when a publisher has gone more than ten days without a successful load."""
    return runs.track_silence_alerts(
        Warehouse(spark, warehouse_dir), stream_table(spark, data_dir, "run_log")
    )


def stream_lookup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up a stream of search requests in the stored register."""
    requests_df = stream_table(spark, data_dir, "search_requests")
    listings_df = read_register(spark, data_dir, warehouse_dir)
    return search.answer_requests(
        Warehouse(spark, warehouse_dir), requests_df, listings_df
    )


def stream_search_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track hourly search service metrics: traffic, invalid input, misses and late log rows."""
    requests_df = stream_table(spark, data_dir, "search_requests")
    listings_df = read_register(spark, data_dir, warehouse_dir)
    return search.track_search_health(
        Warehouse(spark, warehouse_dir), requests_df, listings_df
    )


def stream_search_bursts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    window_minutes: int = bursts.WINDOW_MINUTES,
    step_minutes: int = bursts.STEP_MINUTES,
    threshold: int = bursts.THRESHOLD,
) -> DataFrame:
    """Record each sliding window in which a single visitor sends a burst of search requests."""
    requests_df = stream_table(spark, data_dir, "search_requests", files_per_batch=None)
    return bursts.track_bursts(
        Warehouse(spark, warehouse_dir),
        requests_df,
        window_minutes,
        step_minutes,
        threshold,
    )


def stream_decision_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enqueue a notification when a decision arrives for a number a visitor searched for in the previous 30 days."""
    requests_df, listings_df = (
        stream_table(spark, data_dir, name)
        for name in ("search_requests", "decision_register")
    )
    return search.notify_watchers(
        Warehouse(spark, warehouse_dir), requests_df, listings_df
    )
