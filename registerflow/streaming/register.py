"""Streaming jobs that update the register, the download queue and the weekly figures."""

from collections.abc import Callable
from operator import gt, lt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from registerflow.functions.dates import utc_now, week_start
from registerflow.functions.decisions import (
    APPROVED,
    count_decision,
    refusal_count_aggs,
    display_percentage,
)
from registerflow.jobs.maintain import apply_changes, plan_merge
from registerflow.operators.blocks import BLOCK
from registerflow.operators.changes import (
    to_register_rows,
    is_usable_document,
    get_latest_editions,
)
from registerflow.operators.harvest import (
    LINK_ORDER,
    find_new_links,
    extract_page_links,
    with_absolute_url,
)
from registerflow.operators.periods import with_period
from registerflow.operators.rows import (
    EDITION_ORDER,
    deduplicate_listings,
    get_invalid_rows,
)
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import POSITION_COLUMNS, REGISTER_KEY, SCHEMAS
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming.runner import run_available_now

REJECTED_ROWS_SCHEMA = (
    f"{SCHEMAS['extracted_rows']}, reason STRING, lost_record BOOLEAN"
)
APPLIED_EDITIONS_SCHEMA = "file_name STRING, extracted_at TIMESTAMP_NTZ, doc_id BIGINT"
DOWNLOAD_QUEUE_SCHEMA = "file_name STRING, fetched_at TIMESTAMP_NTZ, page_id BIGINT, pos BIGINT, abs_url STRING"


def ingest_rows(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Load a stream of extracted rows into the register and return the register.

    Listings are stored with their position, so deduplication keeps the earliest row even if it arrives late.
    A listing without a position, such as a merged correction, is never overwritten.
    """
    register = warehouse.register()
    rejected = warehouse.table("rejected_rows", REJECTED_ROWS_SCHEMA)

    def apply_batch(batch: DataFrame) -> None:
        rejected.insert_missing(
            get_invalid_rows(batch),
            ["file_name", *POSITION_COLUMNS],
            within=batch.select("file_name"),
        )
        existing = register.read_groups(batch.selectExpr("file_name AS source_file"))
        updates = _select_rows_to_upsert(
            with_period(deduplicate_listings(batch)).drop(BLOCK),
            existing,
            REGISTER_KEY,
            POSITION_COLUMNS,
            wins=lt,
        )
        register.upsert(to_register_rows(updates, utc_now()), REGISTER_KEY)

    run_available_now(warehouse, "ingest_rows", rows, apply_batch)
    return register.read()


def merge_editions(warehouse: Warehouse, docs: DataFrame) -> DataFrame:
    """Merge each file's latest edition from a stream of documents into the register and return the register.

    An edition is recorded in `applied_editions` after it is merged, so an older one can never replace it.
    """
    register = warehouse.register()
    applied = warehouse.table("applied_editions", APPLIED_EDITIONS_SCHEMA)
    unusable = warehouse.table("unusable_documents", SCHEMAS["extracted_docs"])

    def apply_batch(batch: DataFrame) -> None:
        unusable.insert_missing(
            batch.filter(~is_usable_document()),
            ["doc_id"],
            within=batch.select("doc_id"),
        )
        existing = applied.read_groups(batch.select("file_name"))
        editions = materialize(
            _select_rows_to_upsert(
                get_latest_editions(batch),
                existing,
                ["file_name"],
                EDITION_ORDER,
                wins=gt,
            )
        )
        apply_changes(register, plan_merge(register, batch, editions))
        applied.upsert(editions, ["file_name"])

    run_available_now(warehouse, "merge_editions", docs, apply_batch)
    return register.read()


def queue_new_files(
    warehouse: Warehouse, pages: DataFrame, existing_files: DataFrame
) -> DataFrame:
    """Upsert the first link to each file not in `existing_files` into `download_queue` and return the queue."""
    queue = warehouse.table(
        "download_queue", DOWNLOAD_QUEUE_SCHEMA, arranged_by="file_name"
    )

    def apply_batch(batch: DataFrame) -> None:
        links = materialize(find_new_links(extract_page_links(batch), existing_files))
        first_links = _select_rows_to_upsert(
            links,
            queue.read_groups(links.select("file_name")),
            ["file_name"],
            LINK_ORDER,
            wins=lt,
        )
        queue.upsert(with_absolute_url(first_links), ["file_name"])

    run_available_now(warehouse, "queue_new_files", pages, apply_batch)
    return queue.read()


def track_weekly_figures(warehouse: Warehouse, listings: DataFrame) -> DataFrame:
    """Update `weekly_figures` from a stream of register rows and return the table.

    Running counts are kept in Spark state, which is bounded by the number of calendar weeks. No week ever has
    to be closed to late lists, and a few state store partitions are enough on any cluster.
    """
    figures = (
        listings.groupBy(week_start("date_range_start").alias("week_start"))
        .agg(*refusal_count_aggs(), count_decision(APPROVED).alias("approved_count"))
        .withColumn("refusal_rate", display_percentage("refused_count"))
    )
    table = warehouse.table("weekly_figures", figures.schema)

    def apply_batch(updates: DataFrame) -> None:
        table.upsert(updates, ["week_start"])

    run_available_now(
        warehouse,
        "weekly_figures",
        figures,
        apply_batch,
        "update",
        {"spark.sql.shuffle.partitions": "4"},
    )
    return table.read()


def _select_rows_to_upsert(
    incoming: DataFrame,
    existing: DataFrame,
    key: list[str],
    order_by: list[str],
    wins: Callable,
) -> DataFrame:
    """Filter `incoming` (one row per key) to new keys and rows where `wins(new, old)` holds on the `order_by` columns."""
    joined = incoming.join(
        existing.select(*key, struct(*order_by).alias("rival")), key, "left"
    )
    return joined.filter(isnull("rival") | wins(struct(*order_by), col("rival"))).drop(
        "rival"
    )
