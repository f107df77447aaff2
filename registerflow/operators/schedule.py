"""Audit the scheduler for missed checks and run durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    hour,
    isnull,
    lit,
    make_dt_interval,
    next_day,
    try_divide,
    weekday,
    when,
)

from registerflow.functions.dates import (
    truncate_to_hour,
    month_start,
    seconds_between,
    week_key,
)
from registerflow.operators.runs import WEEK_KEY, get_closed_weeks, build_run_ledger

# Publishers are checked at the start of these hours, Monday to Friday, until a load closes the week.
CHECK_HOURS = range(2, 9)


def next_check_time(timestamp: Column) -> Column:
    """Return the time of the first scheduled check strictly after `timestamp`."""
    day = timestamp.cast("date")
    next_hour = hour(timestamp) + 1
    is_today = (weekday(day) < 5) & (next_hour <= CHECK_HOURS[-1])
    next_workday = when(weekday(day) < 4, date_add(day, 1)).otherwise(
        next_day(day, "Monday")
    )
    time_of_day = make_dt_interval(
        hours=greatest(when(is_today, next_hour), lit(CHECK_HOURS[0]))
    )
    return (
        when(is_today, day).otherwise(next_workday).cast("timestamp_ntz") + time_of_day
    )


def build_check_calendar(run_log: DataFrame) -> DataFrame:
    """Return each `url` and `hour` at which a check was due, and whether any run `started` in that hour.

    A publisher's calendar spans from the hour of its first run to the latest run start across all publishers.
    """
    run_hours = run_log.select(
        "url",
        truncate_to_hour(col("started_at")).alias("hour"),
        lit(True).alias("started"),
    )
    first_run_hours = run_hours.groupBy("url").agg(F.min("hour").alias("first_hour"))
    workdays = (
        first_run_hours.withColumn("until", run_log.agg(F.max("started_at")).scalar())
        .withColumn("day", expr("explode(sequence(date(first_hour), date(until)))"))
        .filter("weekday(day) < 5")
        .withColumn("week_key", week_key(col("day")))
    )
    return (
        workdays.join(get_closed_weeks(build_run_ledger(run_log)), WEEK_KEY, "left")
        .withColumn("clock", explode(lit(list(CHECK_HOURS))))
        .withColumn(
            "hour", col("day").cast("timestamp_ntz") + make_dt_interval(hours="clock")
        )
        .filter("hour BETWEEN first_hour AND least(until, closing_run.started_at)")
        .join(run_hours.distinct(), ["url", "hour"], "left")
        .selectExpr("url", "hour", "started IS NOT NULL AS started")
    )


def build_monthly_audit(run_log: DataFrame) -> DataFrame:
    """Summarize due and missed checks, run counts and finished run durations per publisher and month."""
    check_stats = build_check_calendar(run_log).groupBy(
        "url", month_start(col("hour").cast("date")).alias("month_start")
    )
    check_stats = check_stats.agg(
        count("*").alias("due_checks"), expr("count_if(NOT started) AS missed_checks")
    )

    duration = seconds_between(col("started_at"), col("finished_at"))
    valid_duration = when(duration >= 0, duration)
    run_stats = (
        run_log.select("run_id", "url", "started_at", "finished_at")
        .distinct()
        .groupBy(
            "url", month_start(col("started_at").cast("date")).alias("month_start")
        )
        .agg(
            count("*").alias("runs"),
            count_if(isnull("finished_at")).alias("unfinished_runs"),
            try_divide(
                F.sum(valid_duration).cast("double"), count(valid_duration)
            ).alias("mean_seconds"),
            F.max(valid_duration).cast("double").alias("longest_seconds"),
        )
    )
    count_cols = ["due_checks", "missed_checks", "runs", "unfinished_runs"]
    return check_stats.join(run_stats, ["url", "month_start"], "full").fillna(
        0, count_cols
    )
