"""Application-level views of the register: decisions per application number and their history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lead,
    median,
    row_number,
    sort_array,
    struct,
)

from registerflow.functions.dates import month_start
from registerflow.functions.decisions import APPROVED, REFUSED
from registerflow.operators.ordering import last_per_key
from registerflow.sources.tables import PERIOD_COLUMNS

LOAD_ORDER = ["processed_date", "id"]
LISTING_ORDER = ["date_range_start", *LOAD_ORDER]


def filter_dated_listings(register: DataFrame) -> DataFrame:
    """Return the listings with a non-null period start date."""
    return register.filter("date_range_start IS NOT NULL")


def get_first_listing_dates(register: DataFrame) -> DataFrame:
    """Return the earliest period start as `listing_date` for each application with a dated listing."""
    return (
        filter_dated_listings(register)
        .groupBy("application_number")
        .agg(F.min("date_range_start").alias("listing_date"))
    )


def get_latest_decisions(register: DataFrame) -> DataFrame:
    """Return each application's listing from the latest period, even if older periods were loaded later.

    An undated listing is used only if there is no dated one. `disputed` flags conflicting decisions.
    """
    summaries = register.groupBy("application_number").agg(
        F.max(
            struct(*LISTING_ORDER, "source_file", "decision", "date_range_end")
        ).alias("latest"),
        count("*").alias("listings"),
        expr("min(decision) != max(decision) AS disputed"),
    )
    latest_columns = [
        f"latest.{name}" for name in ("source_file", "decision", *PERIOD_COLUMNS)
    ]
    return summaries.select(
        "application_number", *latest_columns, "listings", "disputed"
    )


def build_monthly_cohorts(register: DataFrame) -> DataFrame:
    """Group applications by the month of their first listing and summarize their initial and final decisions."""
    listing = struct(*LISTING_ORDER, "decision")
    applications = (
        filter_dated_listings(register)
        .groupBy("application_number")
        .agg(
            F.min(listing).alias("initial"),
            F.max(listing)["decision"].alias("final"),
            count("*").alias("listings"),
        )
    )
    initially_refused = col("initial.decision") == REFUSED
    return applications.groupBy(
        month_start("initial.date_range_start").alias("cohort_month")
    ).agg(
        count("*").alias("applications"),
        count_if(initially_refused).alias("first_refused"),
        count_if(col("final") == REFUSED).alias("finally_refused"),
        count_if(initially_refused & (col("final") == APPROVED)).alias("overturned"),
        count_if(col("listings") > 1).alias("relisted"),
    )


def compute_band_progress(register: DataFrame, band_size: int = 1000) -> DataFrame:
    """Compute the min, median, 90th percentile and max first listing date per band of consecutive numbers."""
    band = expr(
        f"application_number DIV {band_size} - if(application_number % {band_size} < 0, 1, 0) AS band"
    )
    # A band holds at most `band_size` numbers, which bounds the size of the collected list.
    bands = (
        get_first_listing_dates(register)
        .groupBy(band)
        .agg(sort_array(collect_list("listing_date")).alias("dates"))
    )
    return bands.selectExpr(
        "band",
        "bigint(size(dates)) AS applications",
        "dates[0] AS first_date",
        "dates[(size(dates) - 1) DIV 2] AS half_date",
        "dates[(size(dates) * 9 - 1) DIV 10] AS most_date",
        "element_at(dates, -1) AS last_date",
    )


def compute_decision_transitions(register: DataFrame) -> DataFrame:
    """Count decision transitions between an application's consecutive listings, with mean and median days elapsed."""
    transitions = _build_listing_timeline(register.drop("source_file")).filter(
        "previous_start IS NOT NULL"
    )
    return (
        transitions.selectExpr(
            "application_number",
            "previous_decision AS from_decision",
            "decision AS to_decision",
            "datediff(date_range_start, previous_start) AS days",
            """row_number() OVER (PARTITION BY application_number, previous_decision, decision
                ORDER BY date_range_start) = 1 AS first_of_kind""",
        )
        .groupBy("from_decision", "to_decision")
        .agg(
            count("*").alias("transitions"),
            count_if("first_of_kind").alias("applications"),
            avg("days").alias("mean_days"),
            # The exact median is cheap here: it buffers one count per distinct `days` value, not every row.
            median("days").alias("median_days"),
        )
    )


def build_decision_history(register: DataFrame) -> DataFrame:
    """Build each application's decision history as a type 2 slowly changing dimension."""
    application_window = Window.partitionBy("application_number").orderBy(
        "date_range_start"
    )
    valid_to = lead("date_range_start").over(application_window)
    changes = _build_listing_timeline(register).filter(
        "decision IS DISTINCT FROM previous_decision"
    )
    return changes.select(
        "application_number",
        row_number().over(application_window).alias("version"),
        "decision",
        "source_file",
        col("date_range_start").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _build_listing_timeline(register: DataFrame) -> DataFrame:
    """Return the last loaded listing per application and start date, with the previous start date and decision.

    Deduplicating to one row per day first bounds the window partition, even for a number that appears in every file.
    """
    application_window = Window.partitionBy("application_number").orderBy(
        "date_range_start"
    )
    return last_per_key(
        filter_dated_listings(register),
        ["application_number", "date_range_start"],
        LOAD_ORDER,
    ).withColumns(
        {
            "previous_start": lag("date_range_start").over(application_window),
            "previous_decision": lag("decision").over(application_window),
        }
    )
