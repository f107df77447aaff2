"""Aggregations for the dashboard and reports.

Each first aggregates the register by period or decision. Partial aggregation does most of the work before
the shuffle, so the remaining data is bounded by the number of periods rather than the size of the register.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from registerflow.functions import display
from registerflow.functions.dates import (
    calendar_periods,
    month_start,
    to_utc,
    week_start,
)
from registerflow.functions.decisions import (
    APPROVED,
    NOT_AVAILABLE,
    REFUSED,
    count_decision,
    percent,
    refusal_count_aggs,
    display_percentage,
    refusal_rollup_aggs,
    round_half_even,
)
from registerflow.operators.applications import filter_dated_listings
from registerflow.operators.joins import join_details
from registerflow.sources.tables import PERIOD_COLUMNS


def count_decisions(register: DataFrame) -> DataFrame:
    """Count `records` per distinct decision value and add the register's row count as `total_records`."""
    total_records = register.agg(count("*")).scalar()
    return (
        register.groupBy("decision")
        .agg(count("*").alias("records"))
        .withColumn("total_records", total_records)
    )


def compute_period_statistics(register: DataFrame) -> DataFrame:
    """Compute application, refusal and approval counts and rates per period. Undated rows form their own group."""
    counts = register.groupBy(*PERIOD_COLUMNS).agg(
        display.format_period_label().alias("label"),
        *refusal_count_aggs(),
        count_decision(APPROVED).alias("approved_count"),
    )
    return counts.withColumns(
        {
            "refusal_rate": display_percentage("refused_count"),
            "approval_rate": display_percentage("approved_count"),
        }
    )


def get_most_refused_periods(register: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` fully dated periods by refusal count, breaking ties by earliest start, then end date."""
    counts = (
        register.dropna(subset=PERIOD_COLUMNS)
        .groupBy(*PERIOD_COLUMNS)
        .agg(*refusal_count_aggs())
    )
    return (
        counts.orderBy(desc("refused_count"), *PERIOD_COLUMNS)
        .limit(limit)
        .select(*PERIOD_COLUMNS)
    )


def compute_list_breakdown(register: DataFrame) -> DataFrame:
    """Compute counts, refusal rate and refusal share per period and list. The share is null if the period has no refusals."""
    list_counts = register.groupBy(*PERIOD_COLUMNS, "source_file").agg(
        *refusal_count_aggs()
    )
    period_totals = list_counts.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("refused_count").alias("period_refusals")
    )
    refusal_share = try_divide("refused_count", "period_refusals")
    return join_details(list_counts, period_totals, PERIOD_COLUMNS).select(
        *list_counts.columns,
        display_percentage("refused_count").alias("refusal_rate"),
        refusal_share.alias("refusal_share"),
    )


def build_chart_series(register: DataFrame) -> DataFrame:
    """Build one chart point per period label and start date, with the latest end date as `last_end`.

    Labels omit the year, so counts for the same week in different years are summed and repeated for each start date.
    """
    label_window = Window.partitionBy("label")
    period_counts = register.groupBy(*PERIOD_COLUMNS).agg(
        display.format_period_label().alias("label"), *refusal_count_aggs()
    )
    label_totals = period_counts.withColumns(
        {
            col_name: F.sum(col_name).over(label_window)
            for col_name in ("total_applications", "refused_count")
        }
    )
    return label_totals.groupBy(
        "label", "date_range_start", "total_applications", "refused_count"
    ).agg(
        display_percentage("refused_count").alias("refusal_rate"),
        F.max("date_range_end").alias("last_end"),
    )


def build_chart_data(register: DataFrame) -> DataFrame:
    """Collect `build_chart_series` into one row of date-ordered parallel arrays, with totals, mean rate and date range."""
    point_expr = "struct(date_range_start IS NULL, date_range_start, label, total_applications, refused_count, refusal_rate)"
    chart = build_chart_series(register).selectExpr(
        f"sort_array(collect_list({point_expr})) AS points",
        "coalesce(sum(total_applications), 0) AS total_apps",
        "coalesce(sum(refused_count), 0) AS total_refused",
        "min(date_range_start) AS min_date",
        "max(last_end) AS max_date",
    )
    mean_rate = expr(
        "aggregate(points.refusal_rate, 0D, (total, rate) -> total + rate) / greatest(size(points), 1)"
    )
    return _with_coverage_labels(chart).select(
        col("points.label").alias("labels"),
        "points.total_applications",
        "points.refused_count",
        "points.refusal_rate",
        "total_apps",
        "total_refused",
        round_half_even(mean_rate, 1).alias("avg_refusal_rate"),
        "start_date",
        "end_date",
    )


def compute_summary_metrics(register: DataFrame) -> DataFrame:
    """Return one row with totals (each listing counted once), the unweighted mean of period rates, and display strings."""
    period_counts = register.groupBy(*PERIOD_COLUMNS).agg(*refusal_count_aggs())
    metrics = period_counts.agg(
        zeroifnull(F.sum("total_applications")).alias("total_apps"),
        zeroifnull(F.sum("refused_count")).alias("total_refused"),
        round_half_even(zeroifnull(avg(display_percentage("refused_count"))), 1).alias(
            "avg_refusal_rate"
        ),
    )
    return metrics.withColumns(
        {
            "total_apps_text": display.count_text("total_apps"),
            "total_refused_text": display.count_text("total_refused"),
            "rate_text": display.percent_text(col("avg_refusal_rate")),
        }
    )


def get_date_coverage(register: DataFrame) -> DataFrame:
    """Return one row with the earliest start date, the latest end date and their dashboard labels."""
    date_bounds = register.selectExpr(
        "min(date_range_start) AS min_date", "max(date_range_end) AS max_date"
    )
    return _with_coverage_labels(date_bounds).withColumn(
        "range_text", display.format_range("start_date", "end_date")
    )


def _with_coverage_labels(df: DataFrame) -> DataFrame:
    placeholder = when(isnull("min_date"), display.NO_DATA_TEXT).when(
        isnull("max_date"), display.PARSING_TEXT
    )
    return df.withColumns(
        {
            "start_date": coalesce(placeholder, display.format_long_date("min_date")),
            "end_date": coalesce(placeholder, display.format_long_date("max_date")),
        }
    )


def get_freshness(register: DataFrame) -> DataFrame:
    """Return one row with the last load time, its display string and the latest file modification time.

    `register` must be read directly from storage, since the modification time comes from its input files.
    """
    input_files = register.sparkSession.read.format("binaryFile").load(
        [unquote(uri) for uri in register.inputFiles()]
    )
    last_modified = input_files.agg(F.max("modificationTime")).scalar()
    last_update_text = coalesce(
        display.long_timestamp(col("last_processed")), lit(display.NO_UPDATE_TIME_TEXT)
    )
    return register.selectExpr("max(processed_date) AS last_processed").select(
        "last_processed",
        last_update_text.alias("last_update_time"),
        to_utc(last_modified).alias("stored_at"),
    )


def pivot_decisions_by_period(register: DataFrame) -> DataFrame:
    """Pivot known decisions into counts per period. Free-text decisions go into an array to keep the schema fixed."""
    known_decisions = {
        "approved": APPROVED,
        "refused": REFUSED,
        "not_available": NOT_AVAILABLE,
    }
    decision = col("decision")
    records = col("records")
    other_decision = when(
        ~decision.isin(*known_decisions.values()), struct(decision, records)
    )
    counts = register.groupBy(*PERIOD_COLUMNS, "decision").agg(
        count("*").alias("records")
    )
    return counts.groupBy(*PERIOD_COLUMNS).agg(
        *(
            F.sum(when(decision == value, records).otherwise(0)).alias(col_name)
            for col_name, value in known_decisions.items()
        ),
        sort_array(collect_list(other_decision)).alias("other_decisions"),
    )


def compute_calendar_totals(register: DataFrame) -> DataFrame:
    """Roll up volumes and refusals to monthly, yearly, undated and grand totals, with prior-year values."""
    listings = register.select(
        "application_number", "decision", month_start("date_range_start").alias("month")
    )
    volumes = (
        listings.groupBy("month")
        .agg(*refusal_count_aggs())
        .withColumn("period", explode(calendar_periods(col("month"))))
        .groupBy("period")
        .agg(*refusal_rollup_aggs())
    )
    # Distinct counts at all rollup levels share one shuffle of the listings: each application counts
    # once per period covered by its set of months, and those sets have low cardinality.
    month_sets = listings.groupBy("application_number").agg(
        expr("sort_array(collect_set(struct(month))) AS months")
    )
    covered_periods = array_distinct(
        flatten(transform("months.month", calendar_periods))
    )
    distinct_counts = (
        month_sets.groupBy("months")
        .count()
        .withColumn("period", explode(covered_periods))
        .groupBy("period")
        .agg(F.sum("count").alias("distinct_applications"))
    )
    level_expr = "CASE WHEN period IN ('all', 'undated') THEN period WHEN period LIKE '%-__' THEN 'month' ELSE 'year' END"
    report = volumes.join(distinct_counts, "period").select(
        "period",
        expr(level_expr).alias("level"),
        "total_applications",
        "distinct_applications",
        "refused_count",
        percent("refused_count", "total_applications").alias("refusal_rate"),
    )
    year = expr("try_cast(left(period, 4) AS INT)")
    prior_year_window = (
        Window.partitionBy("level", expr("substr(period, 5)"))
        .orderBy(year)
        .rangeBetween(-1, -1)
    )
    return report.withColumns(
        {
            "total_year_before": when(
                year.isNotNull(), F.max("total_applications").over(prior_year_window)
            ),
            "rate_year_before": when(
                year.isNotNull(), F.max("refusal_rate").over(prior_year_window)
            ),
        }
    )


def compute_weekly_trend(register: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute weekly and rolling refusal rates for every calendar week in the data's range, including empty weeks."""
    listings = filter_dated_listings(register).withColumn(
        "week", week_start("date_range_start")
    )
    date_spine = listings.selectExpr(
        "min(week) AS first_week", "max(week) AS last_week"
    ).selectExpr(
        "posexplode(sequence(first_week, last_week, INTERVAL 7 DAYS)) AS (place, week_start)"
    )
    # Fan out each week's counts to every rolling window that includes it, and always to the next week for `volume_change`.
    lagged_counts = (
        listings.groupBy("week")
        .agg(*refusal_count_aggs())
        .withColumn("age", expr(f"explode(sequence(0, {window_weeks}))"))
        .withColumn("week_start", expr("date_add(week, 7 * age)"))
    )

    def sum_lags(col_name: str, lag_condition: str) -> Column:
        return expr(f"sum(if(age {lag_condition}, {col_name}, 0))")

    volume_col = "total_applications"
    refusals_col = "refused_count"
    in_window = f"< {window_weeks}"
    return (
        date_spine.join(lagged_counts, "week_start", "left")
        .groupBy("week_start")
        .agg(
            sum_lags(volume_col, "= 0").alias(volume_col),
            sum_lags(refusals_col, "= 0").alias(refusals_col),
            percent(sum_lags(refusals_col, "= 0"), sum_lags(volume_col, "= 0")).alias(
                "refusal_rate"
            ),
            percent(
                sum_lags(refusals_col, in_window), sum_lags(volume_col, in_window)
            ).alias("moving_rate"),
            when(
                F.max("place") > 0,
                sum_lags(volume_col, "= 0") - sum_lags(volume_col, "= 1"),
            ).alias("volume_change"),
        )
    )
