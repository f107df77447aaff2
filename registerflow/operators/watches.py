"""Notifications for visitors whose application number was listed soon after they searched for it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    make_dt_interval,
)

from registerflow.functions.dates import seconds_between
from registerflow.operators.joins import join_details, semi_join
from registerflow.operators.ordering import with_preceding_aggregates
from registerflow.operators.search import filter_valid_requests
from registerflow.sources.scratch import materialize

WATCH_HOURS = 720

WATCH_KEY = ["visitor_id", "application_number"]
NOTIFICATION_KEY = [*WATCH_KEY, "source_file", "decision", "processed_date"]


def extract_watches(requests: DataFrame) -> DataFrame:
    """Return distinct (visitor, application number, request time) rows for valid requests with a visitor ID."""
    return (
        filter_valid_requests(requests)
        .filter("visitor_id IS NOT NULL")
        .select(*WATCH_KEY, "requested_at")
        .distinct()
    )


def build_notifications(
    watches: DataFrame, listings: DataFrame, window_hours: int = WATCH_HOURS
) -> DataFrame:
    """Return one row per visitor and listing loaded within `window_hours` after the visitor watched its number.

    `first_requested_at` is the earliest matching watch. To limit join fan-out, each visitor's watches are
    pre-aggregated into time buckets of `window_hours`, within which they cover one contiguous interval.
    A crawler's million repeat requests in a bucket therefore cost the join no more than a single request.
    """
    window_duration = make_dt_interval(hours=lit(window_hours))

    def time_bucket(timestamp_col: str) -> Column:
        epoch_seconds = seconds_between(
            expr("TIMESTAMP_NTZ '1970-01-01'"), col(timestamp_col)
        )
        return floor(floor(epoch_seconds).cast("bigint") / (window_hours * 3600))

    watch_intervals = watches.groupBy(
        *WATCH_KEY, time_bucket("requested_at").alias("stretch")
    ).agg(
        F.min("requested_at").alias("earliest"), F.max("requested_at").alias("latest")
    )
    listing_bucket = time_bucket("processed_date")
    candidate_listings = semi_join(
        listings, watches, ["application_number"]
    ).withColumns(
        {
            "opens_at": col("processed_date") - window_duration,
            "stretch": explode(array(listing_bucket - 1, listing_bucket)),
        }
    )
    matches = materialize(
        join_details(
            watch_intervals, candidate_listings, ["application_number", "stretch"]
        )
        .filter("earliest < processed_date AND latest >= opens_at")
        .groupBy(*NOTIFICATION_KEY, "opens_at")
        .agg(F.min("earliest").alias("first_requested_at"))
    )
    started_in_window = matches.filter("first_requested_at >= opens_at").drop(
        "opens_at"
    )
    started_before_window = matches.filter("first_requested_at < opens_at").drop(
        "first_requested_at"
    )
    return started_in_window.unionByName(
        _with_next_watch(started_before_window, watches)
    )


def _with_next_watch(matches: DataFrame, watches: DataFrame) -> DataFrame:
    """As-of join each match to its first watch at or after `opens_at`, using a running minimum in reverse time order."""
    match_events = matches.withColumnRenamed("opens_at", "moment")
    watch_events = semi_join(watches, matches, WATCH_KEY).withColumn(
        "moment", col("requested_at")
    )
    timeline = match_events.unionByName(
        watch_events, allowMissingColumns=True
    ).withColumn(
        "backwards", seconds_between(col("moment"), expr("TIMESTAMP_NTZ '1970-01-01'"))
    )
    # Watch events have a null `source_file`, so they sort before match events with the same timestamp.
    with_running_min = with_preceding_aggregates(
        materialize(timeline),
        WATCH_KEY,
        ["backwards", "source_file"],
        first_requested_at=(F.min, col("requested_at")),
    )
    return with_running_min.filter("source_file IS NOT NULL").select(
        *NOTIFICATION_KEY, "first_requested_at"
    )
