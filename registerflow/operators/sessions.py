"""Sessionize search requests and detect sessions that scrape the register."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    pmod,
    struct,
    when,
)

from registerflow.functions.dates import seconds_between
from registerflow.operators.joins import join_details, semi_join
from registerflow.operators.ordering import with_row_number
from registerflow.operators.search import NUMBER_KEY, classify_requests
from registerflow.sources.scratch import materialize

SESSION_KEY = ["first_request_id"]
_SLOT_KEY = ["visitor_id", "slot"]


def sessionize_requests(
    requests: DataFrame, register: DataFrame, gap_minutes: int, scraping_threshold: int
) -> DataFrame:
    """Return one row per session, splitting each known visitor's requests at gaps longer than `gap_minutes`.

    A number counts as found if it was listed by the end of the session. A session is flagged as `scraping`
    if it includes at least `scraping_threshold` consecutive numbers, regardless of request order.

    Requests are bucketed into time slots as long as the session gap, so a slot never spans two sessions.
    Only per-slot aggregates are sorted, so that step costs no more for a crawler than for a visitor with
    one request per slot.
    """
    gap_seconds = 60 * gap_minutes
    epoch_micros = (
        seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), col("requested_at"))
        * 1_000_000
    ).cast("long")
    slot = (
        epoch_micros - pmod(epoch_micros, lit(max(gap_seconds * 1_000_000, 1)))
    ).alias("slot")
    classified = classify_requests(requests.filter("visitor_id IS NOT NULL"))
    unique_requests = materialize(
        classified.select(
            "request_id", "visitor_id", "requested_at", slot, *NUMBER_KEY
        ).distinct()
    )

    slots = materialize(_assign_slots_to_sessions(unique_requests, gap_seconds))
    sessions = slots.groupBy(*SESSION_KEY, "visitor_id").agg(
        F.min("first.requested_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
    )
    numbers = (
        join_details(unique_requests.dropna(subset=NUMBER_KEY), slots, _SLOT_KEY)
        .select(*SESSION_KEY, *NUMBER_KEY)
        .distinct()
    )
    numbers = materialize(
        join_details(numbers, sessions.select(*SESSION_KEY, "ended_at"), SESSION_KEY)
    )
    return (
        sessions.join(
            _compute_session_number_stats(numbers, register), SESSION_KEY, "left"
        )
        .fillna(0, ["distinct_numbers", "found_numbers", "longest_series"])
        .withColumn("scraping", col("longest_series") >= scraping_threshold)
    )


def _assign_slots_to_sessions(requests: DataFrame, gap_seconds: int) -> DataFrame:
    """Return each slot's first request, last timestamp and request count, with its session's first request ID."""
    slots = requests.groupBy(*_SLOT_KEY).agg(
        F.min(struct("requested_at", "request_id")).alias("first"),
        F.max("requested_at").alias("last_at"),
        count("*").alias("requests"),
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    is_same_session = (
        seconds_between(lag("last_at").over(visitor_window), col("first.requested_at"))
        <= gap_seconds
    )
    flagged = slots.withColumn(
        "opener", when(~coalesce(is_same_session, lit(False)), col("first.request_id"))
    )
    return flagged.withColumn(
        *SESSION_KEY, last("opener", ignorenulls=True).over(visitor_window)
    ).drop("opener")


def _compute_session_number_stats(numbers: DataFrame, register: DataFrame) -> DataFrame:
    """Compute each session's distinct and found number counts and its longest consecutive sequence.

    Uses gaps and islands: `application_number - rank` is constant within a consecutive sequence.
    """
    listed = (
        semi_join(register, numbers, NUMBER_KEY)
        .groupBy(*NUMBER_KEY)
        .agg(F.min("processed_date").alias("listed_at"))
    )
    return (
        join_details(
            with_row_number(numbers, SESSION_KEY, NUMBER_KEY, "rank"),
            listed,
            NUMBER_KEY,
            "left",
        )
        .groupBy(*SESSION_KEY, expr("application_number - rank"))
        .agg(
            count("*").alias("length"), expr("count_if(listed_at <= ended_at) AS found")
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("length").alias("distinct_numbers"),
            F.sum("found").alias("found_numbers"),
            F.max("length").alias("longest_series"),
        )
    )
