"""Queries for dashboard metrics and reports on periods, publishers and applications."""

from pyspark.sql import DataFrame, SparkSession

from registerflow.jobs import periods
from registerflow.jobs.publish import publish_dashboard
from registerflow.operators import applications, duplicates, publishers, statistics
from registerflow.plans.inputs import read_register, read_register_and_publishers
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse

DRILLDOWN_PERIODS = 5


def dashboard_payload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's JSON payload: chart series, summary metrics and date coverage."""
    return publish_dashboard(
        Warehouse(spark, warehouse_dir), read_register(spark, data_dir, warehouse_dir)
    )


def weekly_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute application, refusal and approval counts and rates per reporting period."""
    return statistics.compute_period_statistics(
        read_register(spark, data_dir, warehouse_dir)
    )


def weekly_stats_latest_editions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute `weekly_stats`, excluding lists superseded by a later edition."""
    return statistics.compute_period_statistics(
        duplicates.drop_superseded_editions(
            read_register(spark, data_dir, warehouse_dir)
        )
    )


def period_drilldown(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    chosen: DataFrame | None = None,
) -> DataFrame:
    """Write the register partitioned by month and break down the `chosen` periods by list.

    Defaults to the five periods with the most refusals.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    register = read_register(spark, data_dir, warehouse_dir)
    periods.partition_by_period(warehouse, register)
    if chosen is None:
        chosen = materialize(
            statistics.get_most_refused_periods(register, DRILLDOWN_PERIODS)
        )
    return statistics.compute_list_breakdown(periods.read_periods(warehouse, chosen))


def weekly_by_label(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the chart series: metrics per period label (which omits the year), repeated for each start date."""
    return statistics.build_chart_series(
        read_register(spark, data_dir, warehouse_dir)
    ).drop("last_end")


def decision_pivot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pivot decision counts by reporting period."""
    return statistics.pivot_decisions_by_period(
        read_register(spark, data_dir, warehouse_dir)
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return summary metrics and their display strings, counting each listing once."""
    return statistics.compute_summary_metrics(
        read_register(spark, data_dir, warehouse_dir)
    )


def date_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the date range covered by the register."""
    return statistics.get_date_coverage(read_register(spark, data_dir, warehouse_dir))


def last_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the register's latest load and file modification times."""
    return statistics.get_freshness(read_register(spark, data_dir, warehouse_dir))


def load_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the register's records in total and per decision."""
    return statistics.count_decisions(read_register(spark, data_dir, warehouse_dir))


def calendar_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish monthly, yearly and overall volumes and refusals, with year-over-year comparisons."""
    report = statistics.compute_calendar_totals(
        read_register(spark, data_dir, warehouse_dir)
    )
    return Warehouse(spark, warehouse_dir).publish("calendar_report", report)


def refusal_trend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a gap-filled weekly series of volume and refusal rate, with a four-week rolling rate."""
    return statistics.compute_weekly_trend(
        read_register(spark, data_dir, warehouse_dir)
    )


def publisher_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare publishers by volume and refusal rate."""
    return publishers.compute_publisher_totals(
        *read_register_and_publishers(spark, data_dir, warehouse_dir)
    )


def refusal_rate_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find weeks in which a publisher's refusal rate deviates sharply from its recent baseline."""
    return publishers.find_anomalous_weeks(
        publishers.aggregate_publisher_weeks(
            *read_register_and_publishers(spark, data_dir, warehouse_dir)
        )
    )


def coverage_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the dates for which a publisher's lists are missing from the register."""
    return publishers.find_coverage_gaps(
        *read_register_and_publishers(spark, data_dir, warehouse_dir)
    )


def cohort_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group applications into cohorts by first listing month and count the refusals later overturned."""
    return applications.build_monthly_cohorts(
        read_register(spark, data_dir, warehouse_dir)
    )


def decision_transitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute decision transitions for relisted applications and the time between listings."""
    return applications.compute_decision_transitions(
        read_register(spark, data_dir, warehouse_dir)
    )


def number_band_progress(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report when each band of 1,000 application numbers was decided."""
    return applications.compute_band_progress(
        read_register(spark, data_dir, warehouse_dir)
    )
