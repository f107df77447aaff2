"""Find stored lists whose reporting period overlaps a refresh outage of their publisher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    least,
    unix_date,
)

from registerflow.functions.dates import seconds_between
from registerflow.operators.intervals import overlap_join
from registerflow.operators.runs import find_outages
from registerflow.sources.tables import PERIOD_COLUMNS


def find_affected_lists(
    ledger: DataFrame, register: DataFrame, file_publishers: DataFrame
) -> DataFrame:
    """Join each outage in the run ledger to its publisher's overlapping lists, with the overlap in seconds.

    An outage ends at recovery or, if unresolved, at the latest run across all publishers. Periods include their
    entire last day. Adjacent intervals do not overlap, and lists missing either date or a publisher are excluded.
    """
    outage_end = coalesce("recovered_at", ledger.agg(F.max("started_at")).scalar())
    outages = find_outages(ledger).select(
        "first_run_id", "url", "first_started_at", outage_end.alias("until")
    )
    lists = (
        register.dropna(subset=PERIOD_COLUMNS)
        .groupBy("source_file", *PERIOD_COLUMNS)
        .agg(count("*").alias("records"))
        .join(file_publishers.withColumnRenamed("publisher", "url"), "source_file")
    )
    # Periods consist of whole days, so checking for overlap at day granularity is exact.
    list_days = unix_date("date_range_start"), unix_date("date_range_end")
    outage_days = expr("unix_date(date(first_started_at))"), expr(
        "unix_date(date(until - INTERVAL 1 MICROSECOND))"
    )
    pairs = overlap_join(
        lists,
        outages.filter("first_started_at < until"),
        ["url"],
        list_days,
        outage_days,
    )

    overlap_start = greatest(
        "first_started_at", col("date_range_start").cast("timestamp_ntz")
    )
    overlap_end = least("until", date_add("date_range_end", 1).cast("timestamp_ntz"))
    overlap_seconds = (
        seconds_between(overlap_start, overlap_end)
        .cast("double")
        .alias("overlap_seconds")
    )
    return pairs.select(
        "first_run_id",
        "source_file",
        *PERIOD_COLUMNS,
        "url",
        "records",
        overlap_seconds
    )
