"""Final weekly figures: each week is published once, when its allowed lateness expires, and is never updated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
    window,
)

from registerflow.functions.dates import to_instant, to_utc, week_start
from registerflow.functions.decisions import REFUSED, count_decision, display_percentage
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import SCHEMAS
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming.backlog import ROWS_PER_TASK, process_slices_in_order
from registerflow.streaming.runner import (
    append_idempotent,
    run_available_now_with_batch_id,
)
from registerflow.streaming.state import pin_parameters, with_external_watermark

ALLOWED_LATENESS_DAYS = 21
FINAL_FIGURES_SCHEMA = """week_start DATE, closes_at TIMESTAMP_NTZ,
    total_applications BIGINT, refused_count BIGINT, refusal_rate DOUBLE"""
EXCLUDED_ROWS_SCHEMA = f"{SCHEMAS['decision_register']}, reason STRING"

# Spark's windows and watermarks start at the epoch, Thursday, 1 January 1970. The preceding week is initially closed.
_DAYS_TO_MONDAY = 4
_INITIAL_LAST_CLOSED_WEEK = "1969-12-22"


def publish_closed_weeks(
    warehouse: Warehouse,
    listings: DataFrame,
    lateness_days: int = ALLOWED_LATENESS_DAYS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate a stream of register rows by week and append each week to `final_weekly_figures` when it closes.

    A week closes once any row is processed at least `lateness_days` after the week's Monday. Every row is either
    counted in its week or written to `set_aside_listings` with one of these reasons:

    - 'undated': its period has no start date;
    - 'late': it was processed at or after its week's closing time;
    - 'overtaken': it was processed on time, but arrived in the stream after its week had closed.

    Pending rows are consumed in `processed_date` order, in batches of about `rows_per_task` rows per task.
    Returns each closed week that has any rows, with its figures and a `late_rows` count of 'late' and 'overtaken' rows.
    """
    pin_parameters(warehouse, "final_weekly_figures", wait_days=lateness_days)
    figures = warehouse.table("final_weekly_figures", FINAL_FIGURES_SCHEMA)
    excluded = warehouse.table("set_aside_listings", EXCLUDED_ROWS_SCHEMA)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        last_closed = lit(
            figures.notes().get("last_closed", _INITIAL_LAST_CLOSED_WEEK)
        ).cast("date")
        events = batch.withColumn(
            "reason",
            when(isnull("week"), _exclusion_reason(lateness_days, last_closed)),
        )
        events = materialize(events.filter("week IS NOT NULL OR reason IS NOT NULL"))
        append_idempotent(excluded, events.filter("week IS NULL"), batch_id)

        weeks = events.filter("week IS NOT NULL").select("week.*")
        new_last_closed = weeks.agg(
            greatest(F.max("week_start"), last_closed).cast("string")
        ).first()[0]
        published = weeks.filter("total_applications > 0").withColumns(
            {
                "closes_at": _closing_time(col("week_start"), lateness_days),
                "refusal_rate": display_percentage("refused_count"),
            }
        )
        append_idempotent(figures, published, batch_id, last_closed=new_last_closed)

    def process_slice(rows: DataFrame) -> None:
        # Emit weekly aggregates and input rows from one query, so both tables see the same batch boundaries.
        weeks = aggregate_closed_weeks(rows, lateness_days).select(
            struct("*").alias("week")
        )
        events = weeks.unionByName(rows, allowMissingColumns=True)
        small_state_settings = {"spark.sql.shuffle.partitions": "4"}
        run_available_now_with_batch_id(
            warehouse,
            "final_weekly_figures",
            events,
            apply_batch,
            settings=small_state_settings,
        )

    process_slices_in_order(
        warehouse,
        "final_weekly_figures",
        listings,
        "processed_date",
        process_slice,
        rows_per_task,
    )

    late_by_week = (
        excluded.read()
        .filter("reason != 'undated'")
        .groupBy(week_start("date_range_start").alias("week_start"))
    )
    return (
        figures.read()
        .join(late_by_week.agg(count("*").alias("late_rows")), "week_start", "full")
        .withColumn("closes_at", _closing_time(col("week_start"), lateness_days))
        .fillna(0, ["total_applications", "refused_count", "late_rows"])
    )


def restate_weekly_figures(warehouse: Warehouse) -> DataFrame:
    """Write and return `restated_weekly_figures`: the figures for closed weeks with their late rows included.

    Each week with late rows gets one output row. It includes the number of lists they came from and `days_to_wait`,
    the minimum allowed lateness from the week's Monday that would have made them all on time. The
    published figures are not modified, and the register is not read.
    """
    late_rows = (
        warehouse.table("set_aside_listings", EXCLUDED_ROWS_SCHEMA)
        .read()
        .filter("reason != 'undated'")
    )
    late_stats = late_rows.groupBy(
        week_start("date_range_start").alias("week_start")
    ).agg(
        count_distinct("source_file").alias("late_lists"),
        count("*").alias("late_rows"),
        count_decision(REFUSED).alias("late_refusals"),
        F.max("processed_date").alias("complete_at"),
    )
    published = warehouse.table("final_weekly_figures", FINAL_FIGURES_SCHEMA).read()
    restated = late_stats.join(published, "week_start", "left").selectExpr(
        "week_start",
        "zeroifnull(total_applications) AS published_total",
        "refusal_rate AS published_rate",
        "late_lists",
        "bigint(datediff(date(complete_at), week_start) + 1) AS days_to_wait",
        "zeroifnull(total_applications) + late_rows AS total_applications",
        "zeroifnull(refused_count) + late_refusals AS refused_count",
    )
    return warehouse.publish(
        "restated_weekly_figures",
        restated.withColumn("refusal_rate", display_percentage("refused_count")),
    )


def aggregate_closed_weeks(
    listings: DataFrame, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Return an append-mode stream that emits a week's on-time counts once, when it closes and its state is evicted.

    A row's event time is the start of its period, while the watermark follows `processed_date`. Each row also
    adds an uncounted placeholder to the latest week that its `processed_date` closes. That week is therefore
    emitted even if it is empty, which tells the consumer up to which week Spark no longer counts rows.
    """
    event_time = to_instant(col("date_range_start").cast("timestamp_ntz"))
    placeholder_time = to_instant(
        col("processed_date") - make_dt_interval(lit(lateness_days))
    )
    watermark_time = to_instant(
        col("processed_date") - make_dt_interval(lit(lateness_days - 7))
    )
    on_time = listings.filter(
        col("processed_date")
        < _closing_time(week_start("date_range_start"), lateness_days)
    )
    events = on_time.select(
        event_time.alias("day"), col("decision").eqNullSafe(REFUSED).alias("refused")
    )
    placeholders = listings.select(placeholder_time, lit(None))
    return (
        with_external_watermark(
            events.union(placeholders), listings.select(watermark_time.alias("day"))
        )
        .groupBy(window("day", "7 days", startTime=f"{_DAYS_TO_MONDAY} days"))
        .agg(
            count("refused").alias("total_applications"),
            count_if("refused").alias("refused_count"),
        )
        .select(
            to_utc(col("window.start")).cast("date").alias("week_start"),
            "total_applications",
            "refused_count",
        )
    )


def _closing_time(monday: Column, lateness_days: int) -> Column:
    return date_add(monday, lateness_days).cast("timestamp_ntz")


def _exclusion_reason(lateness_days: int, last_closed: Column) -> Column:
    """Return the reason a row is excluded from its week's figures, or null if it is counted."""
    monday = week_start("date_range_start")
    return (
        when(monday.isNull(), "undated")
        .when(col("processed_date") >= _closing_time(monday, lateness_days), "late")
        .when(monday <= last_closed, "overtaken")
    )
