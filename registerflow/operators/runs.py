"""Analyze the scheduled refresh log: run outcomes, weekly completion, outages and inactivity.

A publisher's week is closed by its first run that both downloads and loads data. A run that finds
no new files leaves the week open, so the hourly checks continue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    struct,
    zeroifnull,
)

from registerflow.functions.dates import seconds_between, week_key
from registerflow.operators.harvest import NEW_FILES_CODE, NOTHING_NEW_CODE
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import with_preceding_aggregates
from registerflow.sources.scratch import materialize

WEEK_KEY = ["url", "week_key"]
RUN_ORDER = ["started_at", "run_id"]
INACTIVITY_THRESHOLD_HOURS = 240

_OUTCOME_EXPR = f"""CASE
    WHEN download_code IS NULL THEN 'stopped'
    WHEN download_code = {NOTHING_NEW_CODE} THEN 'nothing_new'
    WHEN download_code != {NEW_FILES_CODE} THEN 'download_failed'
    WHEN parse_code IS NULL THEN 'stopped'
    WHEN parse_code = 0 THEN 'loaded'
    ELSE 'parse_failed' END"""
_EXIT_CODE_EXPR = "CASE WHEN outcome IN ('loaded', 'nothing_new') THEN 0 WHEN outcome != 'stopped' THEN 1 END"


def build_run_ledger(run_log: DataFrame) -> DataFrame:
    """Build the ledger used throughout this module: one row per run with its start, week, outcome and exit code."""
    runs = run_log.selectExpr(
        "run_id", "url", "started_at", f"{_OUTCOME_EXPR} AS outcome"
    ).distinct()
    week = week_key(col("started_at")).alias("week_key")
    return runs.select(
        "run_id",
        "url",
        "started_at",
        week,
        "outcome",
        expr(_EXIT_CODE_EXPR).alias("exit_code"),
    )


def get_closed_weeks(ledger: DataFrame) -> DataFrame:
    """Return each closed week with its `closing_run`: the start time and ID of its first successful load."""
    return (
        ledger.filter("outcome = 'loaded'")
        .groupBy(*WEEK_KEY)
        .agg(F.min(struct(*RUN_ORDER)).alias("closing_run"))
    )


def get_open_weeks(ledger: DataFrame) -> DataFrame:
    """Return the weeks left open from each publisher's first run to its last, including weeks with no runs."""
    weekly_stats = materialize(
        ledger.groupBy(*WEEK_KEY).agg(
            count("*").alias("runs"),
            F.max("started_at").alias("last_started_at"),
            expr("bool_or(outcome = 'loaded') AS closed"),
        )
    )
    last_run_date = col("last_started_at").cast("date")
    calendar = (
        weekly_stats.groupBy("url")
        .agg(
            F.min(last_run_date).alias("first_day"),
            F.max(last_run_date).alias("last_day"),
        )
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .filter("day = first_day OR dayofweek(day) = 1 OR dayofyear(day) = 1")
        .select("url", week_key(col("day")).alias("week_key"))
    )
    return (
        calendar.join(weekly_stats, WEEK_KEY, "left")
        .filter("closed IS NOT TRUE")
        .drop("closed")
        .fillna(0, ["runs"])
    )


def week_flags(ledger: DataFrame) -> DataFrame:
    """For each publisher and week with runs, report whether and when it closed and count redundant later runs."""
    return (
        join_details(ledger, get_closed_weeks(ledger), WEEK_KEY, "left")
        .groupBy(*WEEK_KEY)
        .agg(
            count("*").alias("runs"),
            expr("count(closing_run) > 0 AS closed"),
            F.min("closing_run.started_at").alias("closed_at"),
            count_if(struct(*RUN_ORDER) > col("closing_run")).alias("needless_runs"),
        )
    )


def find_outages(ledger: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive failed runs, with the recovery time if there is one."""
    runs = materialize(ledger.selectExpr("url", *RUN_ORDER, "exit_code <=> 0 AS good"))
    # Gaps and islands: a streak's failures and its recovery run have the same count of preceding successful runs.
    streaks = with_preceding_aggregates(
        runs, ["url"], RUN_ORDER, good_before=(F.sum, expr("int(good)"))
    )
    return (
        streaks.groupBy("url", zeroifnull("good_before"))
        .agg(
            expr(
                "min(struct(started_at, run_id)) FILTER (WHERE NOT good) AS first_run"
            ),
            expr("max(started_at) FILTER (WHERE NOT good) AS last_started_at"),
            expr("count_if(NOT good) AS failed_runs"),
            expr("max(started_at) FILTER (WHERE good) AS recovered_at"),
        )
        .filter(col("failed_runs") >= min_failures)
        .selectExpr(
            "first_run.run_id AS first_run_id",
            "url",
            "first_run.started_at AS first_started_at",
            "last_started_at",
            "failed_runs",
            "recovered_at",
        )
    )


def summarize_publisher_activity(ledger: DataFrame) -> DataFrame:
    """Return the start times of each publisher's first run, last successful load and current inactivity period."""
    return ledger.groupBy("url").agg(
        F.min("started_at").alias("first_run_at"),
        expr("max(started_at) FILTER (WHERE outcome = 'loaded') AS last_load_at"),
        expr(
            "coalesce(max(started_at) FILTER (WHERE outcome = 'loaded'), min(started_at)) AS waiting_since"
        ),
    )


def find_inactivity_periods(
    loads: DataFrame,
    publishers: DataFrame,
    now: Column,
    threshold_hours: int = INACTIVITY_THRESHOLD_HOURS,
) -> DataFrame:
    """Find periods longer than `threshold_hours` without a successful load.

    A period starts at a load or the first run and ends at `recovered_at`, or at `now` if that is null.
    `loads` holds the `url` and `started_at` of successful runs, and `publishers` is the output of
    `summarize_publisher_activity`.
    """
    events = materialize(
        loads.select("url", "started_at")
        .union(publishers.select("url", "first_run_at"))
        .distinct()
    )
    intervals = with_preceding_aggregates(
        events, ["url"], ["started_at"], silent_since=(F.max, col("started_at"))
    )
    closed_gaps = intervals.selectExpr(
        "url", "silent_since", "started_at AS recovered_at"
    )
    return closed_gaps.union(
        publishers.selectExpr("url", "waiting_since", "NULL")
    ).filter(inactivity_seconds(now) > threshold_hours * 3600)


def inactivity_seconds(now: Column) -> Column:
    """Return the duration in seconds of a period from `find_inactivity_periods`."""
    return seconds_between(col("silent_since"), coalesce("recovered_at", now))
