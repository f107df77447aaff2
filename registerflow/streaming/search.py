"""Streaming jobs that answer search requests and monitor the search log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, struct

from registerflow.functions.dates import truncate_to_hour
from registerflow.operators.joins import semi_join, anti_join
from registerflow.operators.search import (
    build_response_rows,
    compute_hourly_health,
    compute_request_results,
)
from registerflow.operators.watches import (
    NOTIFICATION_KEY,
    WATCH_HOURS,
    WATCH_KEY,
    build_notifications,
    extract_watches,
)
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming.runner import run_available_now

ANSWERS_SCHEMA = """request_id BIGINT, source_file STRING, status STRING,
    application_number BIGINT, decision STRING, week STRING"""
RESULTS_SCHEMA = (
    "request_id BIGINT, hour_start TIMESTAMP_NTZ, visitor_id BIGINT, result STRING"
)
HEALTH_SCHEMA = """hour_start TIMESTAMP_NTZ, requests BIGINT, malformed BIGINT, found BIGINT, not_found BIGINT,
    visitors BIGINT, late_requests BIGINT"""
WATCHES_SCHEMA = (
    "visitor_id BIGINT, application_number BIGINT, requested_at TIMESTAMP_NTZ"
)
LISTINGS_SCHEMA = "application_number BIGINT, source_file STRING, decision STRING, processed_date TIMESTAMP_NTZ"
OUTBOX_SCHEMA = (
    f"visitor_id BIGINT, {LISTINGS_SCHEMA}, first_requested_at TIMESTAMP_NTZ"
)


def answer_requests(
    warehouse: Warehouse, requests: DataFrame, register: DataFrame
) -> DataFrame:
    """Append the answer to each new request in a stream to `search_answers` and return the table."""
    answers = warehouse.table("search_answers", ANSWERS_SCHEMA)

    def apply_batch(batch: DataFrame) -> None:
        unanswered = anti_join(
            batch, answers.read_groups(batch.select("request_id")), ["request_id"]
        )
        answers.append(build_response_rows(unanswered, register))

    run_available_now(warehouse, "search_answers", requests, apply_batch)
    return answers.read()


def track_search_health(
    warehouse: Warehouse, requests: DataFrame, register: DataFrame
) -> DataFrame:
    """Update `search_health` from a stream of requests and return the table.

    Distinct visitor counts are not additive across batches, so each hour affected by a batch is recomputed.
    """
    results = warehouse.table("search_results", RESULTS_SCHEMA)
    health = warehouse.table("search_health", HEALTH_SCHEMA)

    def apply_batch(batch: DataFrame) -> None:
        hours = batch.select(truncate_to_hour(col("requested_at")).alias("hour_start"))
        results.insert_missing(
            compute_request_results(batch, register), ["request_id"], within=hours
        )
        health.upsert(compute_hourly_health(results.read_groups(hours)), ["hour_start"])

    run_available_now(warehouse, "search_health", requests, apply_batch)
    return health.read()


def notify_watchers(
    warehouse: Warehouse, requests: DataFrame, listings: DataFrame
) -> DataFrame:
    """Write a notification to `notice_outbox` for each listing that matches a visitor's watch and return the outbox.

    Either stream may be ahead, so both are persisted and new rows are joined against the other side's history.
    Duplicate rows are harmless because a notification keeps only its earliest request. No notifications are sent.
    All three tables are clustered by time, and a batch reads only the time ranges that its rows can match.
    """
    watch_history = warehouse.table(
        "watches", WATCHES_SCHEMA, arranged_by="requested_at"
    )
    listing_history = warehouse.table(
        "announced_listings", LISTINGS_SCHEMA, arranged_by="processed_date"
    )
    outbox = warehouse.table(
        "notice_outbox", OUTBOX_SCHEMA, arranged_by="processed_date"
    )
    key = ["processed_date", *WATCH_KEY, "source_file"]
    watch_duration = make_dt_interval(hours=lit(WATCH_HOURS))

    def apply_batch(batch: DataFrame) -> None:
        new_listings = listing_history.append(
            batch.filter("listing IS NOT NULL").select("listing.*")
        )
        lookback_ranges = new_listings.select(
            col("processed_date") - watch_duration, "processed_date"
        )
        old_watches = (
            watch_history.read_within("requested_at", lookback_ranges)
            if watch_history.exists()
            else None
        )
        new_watches = watch_history.append(
            extract_watches(batch.filter("request IS NOT NULL").select("request.*"))
        )
        lookahead_ranges = new_watches.select(
            "requested_at", col("requested_at") + watch_duration
        )

        matches = build_notifications(
            new_watches, listing_history.read_within("processed_date", lookahead_ranges)
        )
        if old_watches is not None:
            matches = matches.union(
                build_notifications(
                    semi_join(old_watches, new_listings, ["application_number"]),
                    new_listings,
                )
            )
        earliest = matches.groupBy(*NOTIFICATION_KEY).agg(
            F.min("first_requested_at").alias("first_requested_at")
        )
        existing = outbox.read_within(
            "processed_date", lookahead_ranges.union(lookback_ranges)
        )
        existing = existing.select(*key, col("first_requested_at").alias("stored"))
        outbox.upsert(
            earliest.join(existing, key, "left").filter(
                "stored IS NULL OR first_requested_at < stored"
            ),
            key,
        )

    events = requests.select(
        struct("app_number", "visitor_id", "requested_at").alias("request")
    ).unionByName(
        listings.select(struct(*listing_history.schema.names).alias("listing")),
        allowMissingColumns=True,
    )
    run_available_now(warehouse, "notice_outbox", events, apply_batch)
    return outbox.read()
