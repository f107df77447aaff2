"""Per-publisher aggregations of the register.

`file_publishers` maps each `source_file` to its `publisher`. It comes from `harvest.get_file_publishers` and is worth
persisting if several reports use it. Rows are pre-aggregated per file, so only the counts are joined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    sqrt,
    try_divide,
    unix_date,
)

from registerflow.functions.dates import month_start, week_start
from registerflow.functions.decisions import (
    percent,
    refusal_count_aggs,
    refusal_rollup_aggs,
)
from registerflow.operators.periods import MAX_PLAUSIBLE_PERIOD_DAYS
from registerflow.sources.tables import PERIOD_COLUMNS


def count_refusals_by_file(
    register: DataFrame, file_publishers: DataFrame
) -> DataFrame:
    """Count refusals per file and period, and add `publisher`, which is null if no page links to the file."""
    counts = register.groupBy("source_file", *PERIOD_COLUMNS).agg(*refusal_count_aggs())
    return counts.join(file_publishers, "source_file", "left")


def aggregate_publisher_weeks(
    register: DataFrame, file_publishers: DataFrame
) -> DataFrame:
    """Count refusals per publisher and `week_start`, excluding rows that lack either."""
    week = week_start("date_range_start").alias("week_start")
    return (
        _get_dated_counts(register, file_publishers)
        .groupBy("publisher", week)
        .agg(*refusal_rollup_aggs())
    )


def aggregate_publisher_months(
    register: DataFrame, file_publishers: DataFrame
) -> DataFrame:
    """Count refusals per publisher and `month_start`, excluding rows that lack either."""
    month = month_start("date_range_start").alias("month_start")
    return (
        _get_dated_counts(register, file_publishers)
        .groupBy("publisher", month)
        .agg(*refusal_rollup_aggs())
    )


def _get_dated_counts(register: DataFrame, file_publishers: DataFrame) -> DataFrame:
    return count_refusals_by_file(register, file_publishers).filter(
        "publisher IS NOT NULL AND date_range_start IS NOT NULL"
    )


def compute_publisher_totals(
    register: DataFrame, file_publishers: DataFrame
) -> DataFrame:
    """Compute file count, volume, refusal rate and date range per publisher. Unlinked files are grouped under null."""
    return (
        count_refusals_by_file(register, file_publishers)
        .groupBy("publisher")
        .agg(
            count_distinct("source_file").alias("files"),
            *refusal_rollup_aggs(),
            percent(F.sum("refused_count"), F.sum("total_applications")).alias(
                "refusal_rate"
            ),
            F.min("date_range_start").alias("first_date"),
            F.max("date_range_end").alias("last_date"),
        )
    )


def find_anomalous_weeks(
    weekly_counts: DataFrame,
    baseline_weeks: int = 12,
    min_baseline_rows: int = 100,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the weeks from `aggregate_publisher_weeks` with anomalous refusal counts.

    A week is anomalous if its absolute z-score against the publisher's trailing baseline is at least `threshold`.
    """
    baseline_window = (
        Window.partitionBy("publisher")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline_rows = F.sum("total_applications").over(baseline_window)
    baseline_share = col("baseline_share")
    expected = col("total_applications") * baseline_share
    return (
        weekly_counts.withColumns(
            {
                "baseline_rows": baseline_rows,
                "baseline_share": F.sum("refused_count").over(baseline_window)
                / baseline_rows,
            }
        )
        .withColumn(
            "z_score",
            try_divide(
                col("refused_count") - expected, sqrt(expected * (1 - baseline_share))
            ),
        )
        .filter(
            (col("baseline_rows") >= min_baseline_rows)
            & (F.abs("z_score") >= threshold)
        )
        .drop("baseline_rows")
    )


def find_coverage_gaps(register: DataFrame, file_publishers: DataFrame) -> DataFrame:
    """Find the uncovered date ranges between each publisher's reporting periods, ignoring implausible periods."""
    plausible_df = register.filter(
        datediff("date_range_end", "date_range_start").between(
            0, MAX_PLAUSIBLE_PERIOD_DAYS
        )
    )
    periods = (
        _get_dated_counts(plausible_df, file_publishers)
        .groupBy("publisher", "date_range_start")
        .agg(F.max("date_range_end").alias("reach"))
    )
    preceding_window = (
        Window.partitionBy("publisher")
        .orderBy("date_range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.select(
            "publisher",
            date_add(F.max("reach").over(preceding_window), 1).alias("gap_start"),
            date_sub("date_range_start", 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )
