"""Streaming jobs that monitor the log of scheduled refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, make_dt_interval

from registerflow.functions.dates import week_key
from registerflow.operators.joins import join_details
from registerflow.operators.runs import (
    INACTIVITY_THRESHOLD_HOURS,
    summarize_publisher_activity,
    build_run_ledger,
    find_inactivity_periods,
    inactivity_seconds,
    week_flags,
)
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming.runner import run_available_now

SEEN_RUNS_SCHEMA = "run_id BIGINT, url STRING, started_at TIMESTAMP_NTZ, week_key STRING, outcome STRING"
WEEK_FLAGS_SCHEMA = "url STRING, week_key STRING, runs BIGINT, closed BOOLEAN, closed_at TIMESTAMP_NTZ, needless_runs BIGINT"
LOADS_SCHEMA = "url STRING, started_at TIMESTAMP_NTZ"
ACTIVITY_SCHEMA = "url STRING, first_run_at TIMESTAMP_NTZ, last_load_at TIMESTAMP_NTZ, waiting_since TIMESTAMP_NTZ"
SILENCE_ALERTS_SCHEMA = (
    "url STRING, silent_since TIMESTAMP_NTZ, recovered_at TIMESTAMP_NTZ"
)


def track_week_flags(warehouse: Warehouse, run_log: DataFrame) -> DataFrame:
    """Update `week_flags` from a stream of runs and return the table.

    A late-arriving run can move a week's closing time earlier, so each week affected by a batch is
    recomputed from all of its runs.
    """
    seen_runs = warehouse.table("seen_runs", SEEN_RUNS_SCHEMA)
    flags = warehouse.table("week_flags", WEEK_FLAGS_SCHEMA)

    def apply_batch(batch: DataFrame) -> None:
        weeks = batch.select(week_key(col("started_at")).alias("week_key"), "url")
        seen_runs.insert_missing(build_run_ledger(batch), ["run_id"], within=weeks)
        # Selecting the affected weeks may put all of a week's runs in one partition, so rebalance them.
        flags.upsert(
            week_flags(seen_runs.read_groups(weeks).hint("rebalance")), weeks.columns
        )

    run_available_now(warehouse, "week_flags", run_log, apply_batch)
    return flags.read()


def track_silence_alerts(warehouse: Warehouse, run_log: DataFrame) -> DataFrame:
    """Update `silence_alerts` from a stream of runs and return the table with each alert's `silent_hours`.

    Inactivity is measured as of the latest run start across all publishers. That time is stored in the table metadata,
    so open alerts age without being rewritten. A batch recomputes only publishers whose loads or first run it changes,
    and those that cross the inactivity threshold as time advances, even if they appear in no new batch.
    """
    loads = warehouse.table("successful_loads", LOADS_SCHEMA, arranged_by="url")
    publishers = warehouse.table(
        "publisher_activity", ACTIVITY_SCHEMA, arranged_by="url"
    )
    alerts = warehouse.table("silence_alerts", SILENCE_ALERTS_SCHEMA, arranged_by="url")
    threshold = make_dt_interval(hours=lit(INACTIVITY_THRESHOLD_HOURS))

    def apply_batch(batch: DataFrame) -> None:
        runs = materialize(
            build_run_ledger(batch).select("url", "started_at", "outcome").distinct()
        )
        batch_loads = runs.filter("outcome = 'loaded'")
        loads.insert_missing(
            batch_loads, ["url", "started_at"], within=batch_loads.select("url")
        )
        previous_activity = publishers.read_groups(runs.select("url"))
        previous_runs = previous_activity.selectExpr(
            "url", "stack(2, first_run_at, 'first', last_load_at, 'loaded')"
        )
        activity = materialize(summarize_publisher_activity(runs.union(previous_runs)))
        updates = join_details(runs, activity, ["url"]).filter(
            "outcome = 'loaded' OR started_at = first_run_at"
        )
        updates = updates.select(*activity.columns).distinct()
        publishers.upsert(updates, ["url"])

        previous_as_of = _timestamp_literal(alerts.notes().get("clock"))
        as_of = runs.agg(
            greatest(F.max("started_at"), previous_as_of).cast("string")
        ).first()[0]
        overdue = publishers.read_within(
            "waiting_since",
            runs.limit(1).select(
                previous_as_of - threshold, _timestamp_literal(as_of) - threshold
            ),
        )
        affected = materialize(updates.union(overdue).distinct())
        inactivity_periods = find_inactivity_periods(
            loads.read_groups(affected.select("url")),
            affected,
            _timestamp_literal(as_of),
        )
        alerts.replace_groups(affected.select("url"), inactivity_periods, clock=as_of)

    run_available_now(warehouse, "silence_alerts", run_log, apply_batch)
    alerts_with_duration = alerts.read().withColumn(
        "seconds", inactivity_seconds(_timestamp_literal(alerts.notes().get("clock")))
    )
    return alerts_with_duration.selectExpr(
        *alerts.schema.names, "seconds DIV 3600 AS silent_hours"
    )


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")
