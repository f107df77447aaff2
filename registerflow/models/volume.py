"""Forecast weekly volume as a per-publisher level times a seasonal factor shared by all publishers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
)

from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse

WEEKS_PER_YEAR = 52
# Seasonal factors are smoothed over this many weeks on either side.
SEASONAL_SMOOTHING_WEEKS = 2
# Half-life of the exponentially decaying weights used to estimate the level. Every week has a weight of at least 1.
HALF_LIFE_WEEKS = 26
LATEST_WEIGHT = 1 << 30


def forecast_volumes(
    weekly_counts: DataFrame, cutoff: date, horizon: int = 12
) -> DataFrame:
    """Forecast `horizon` weeks from `cutoff` (a Monday), using only earlier rows from `aggregate_publisher_weeks`.

    A publisher's level is the weighted median of all its seasonally adjusted weekly volumes, so it is robust
    to missing and republished lists. `baseline_volume` is its unweighted mean since its first week.
    """
    if cutoff.weekday() != 0:
        raise ValueError(f"The cutoff must be a Monday, not {cutoff:%A}.")
    train_df = weekly_counts.filter(col("week_start") < cutoff).select(
        "publisher",
        (datediff("week_start", lit(cutoff)) / 7).cast("int").alias("offset"),
        col("total_applications").alias("volume"),
    )
    publisher_stats = train_df.groupBy("publisher").agg(
        F.min("offset").alias("first_offset"),
        expr("sum(volume) / -min(offset) AS baseline_volume"),
    )
    history = materialize(
        publisher_stats.withColumn(
            "offset", expr("explode(sequence(first_offset, -1))")
        )
        .join(train_df, ["publisher", "offset"], "left")
        .fillna(0, ["volume"])
    )
    seasonal_factor = _seasonal_factors(history)[pmod("offset", lit(WEEKS_PER_YEAR))]
    recency_weight = greatest(
        ceil(LATEST_WEIGHT * F.pow(2.0, col("offset") / HALF_LIFE_WEEKS)), lit(1)
    )
    return (
        history.groupBy("publisher", "baseline_volume")
        .agg(
            percentile(col("volume") / seasonal_factor, 0.5, recency_weight).alias(
                "level"
            )
        )
        .withColumn("offset", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            "publisher",
            date_add(lit(cutoff), col("offset") * 7).alias("week_start"),
            (col("level") * seasonal_factor).alias("forecast_volume"),
            "baseline_volume",
        )
    )


def _seasonal_factors(history: DataFrame) -> Column:
    """Return an array with the smoothed ratio of volume to publisher mean volume for each week of the year."""
    window_offsets = explode(
        sequence(
            col("offset") - SEASONAL_SMOOTHING_WEEKS,
            col("offset") + SEASONAL_SMOOTHING_WEEKS,
        )
    )
    factors_by_week = dict(
        history.withColumn("around", window_offsets)
        .groupBy(pmod("around", lit(WEEKS_PER_YEAR)))
        .agg(expr("(sum(volume) + 1) / (sum(baseline_volume) + 1)"))
        .collect()
    )
    return lit([factors_by_week.get(week, 1.0) for week in range(WEEKS_PER_YEAR)])


def backtest_volumes(
    warehouse: Warehouse, weekly_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Write forecasts and actuals to `volume_forecasts`, and total absolute errors to `volume_forecast_errors`."""
    weekly_counts = materialize(weekly_counts)
    actuals = weekly_counts.selectExpr(
        "publisher", "week_start", "total_applications AS actual_volume"
    )
    forecasts_with_actuals = forecast_volumes(weekly_counts, cutoff).join(
        actuals, ["publisher", "week_start"], "left"
    )
    forecasts = warehouse.publish(
        "volume_forecasts", forecasts_with_actuals.fillna(0, ["actual_volume"])
    )
    errors = forecasts.selectExpr(
        "sum(abs(forecast_volume - actual_volume)) AS model_error",
        "sum(abs(baseline_volume - actual_volume)) AS baseline_error",
    )
    warehouse.publish("volume_forecast_errors", errors)
    return forecasts.select(
        "publisher", "week_start", "actual_volume", "forecast_volume"
    )
