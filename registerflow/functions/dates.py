"""Date and TIMESTAMP_NTZ helpers. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    date_add,
    date_format,
    dayofweek,
    dayofyear,
    expr,
    floor,
    hour,
    last_day,
    lit,
    lower,
    lpad,
    make_date,
    make_dt_interval,
    nullif,
    split,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

MONTH_NAMES = "january february march april may june july august september october november december"


def week_start(day: Column | str) -> Column:
    """Return the Monday of the Monday-to-Sunday week containing `day`."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return trunc(day, "month")


def calendar_periods(day: Column) -> Column:
    """Return the reporting periods for `day`, e.g. ['2024-06', '2024', 'all'], or ['undated', 'all'] if null."""
    periods = array(date_format(day, "yyyy-MM"), date_format(day, "yyyy"), lit("all"))
    return when(day.isNull(), expr("array('undated', 'all')")).otherwise(periods)


def truncate_to_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def week_key(moment: Column) -> Column:
    """Return the refresh week, e.g. '2025-07'. Weeks start on Sunday; days before a year's first Sunday are week 00."""
    day = moment.cast("date")
    week_number = floor((dayofyear(day) + 7 - dayofweek(day)) / 7)
    return concat(
        F.year(day).cast("string"), lit("-"), lpad(week_number.cast("string"), 2, "0")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def date_from_month_name(year: Column, month_name: Column, day: Column) -> Column:
    """Build a date using a full English month name (case-insensitive). Return null if the date is invalid."""
    month = nullif(
        array_position(split(lit(MONTH_NAMES), " "), lower(month_name)), lit(0)
    )
    first_day = make_date(when(year.between(1, 9999), year), month, lit(1))
    return when(
        day.between(1, F.day(last_day(first_day))), date_add(first_day, day - 1)
    )


def to_utc(instant: Column | str) -> Column:
    """Convert an instant (TIMESTAMP) to a TIMESTAMP_NTZ in UTC."""
    return lit("1970-01-01").cast("timestamp_ntz") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * unix_micros(instant)


def to_instant(moment: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP, as required for watermarks. Inverse of `to_utc`."""
    return timestamp_seconds(
        seconds_between(lit("1970-01-01").cast("timestamp_ntz"), moment)
    )


def utc_now() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same value."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
