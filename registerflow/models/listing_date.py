"""Predict the listing date of an application number.

Numbers increase over time within a series, but there can be any number of series. The model is
therefore a table of local linear regressions, one per band of numbers, at several band widths. Each
prediction uses the narrowest band that contains the number and has enough samples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    explode,
    isnull,
    lit,
    median,
    unix_date,
    var_pop,
    when,
)

from registerflow.operators.applications import get_first_listing_dates
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import first_per_key
from registerflow.operators.search import NUMBER_KEY, filter_valid_requests
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse

# Band widths as powers of two. The last band covers all numbers.
BAND_BITS = (10, 12, 14, 17, 20, 24, 30, 40, 50, 64)
MIN_BAND_SAMPLES = 30
# Maximum extrapolation beyond the latest date observed in a band.
MAX_EXTRAPOLATION_DAYS = 180
HOLDOUT_CONDITION = "application_number % 5 = 0"

_FINEST, _WIDEST = BAND_BITS[0], BAND_BITS[-1]
_CELL_EXPR = f"shiftright(application_number, {_FINEST})"


def fit_listing_dates(train_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of `listing_date` on application number for each band.

    Numbers are pre-aggregated per cell, the narrowest band. Wider bands are fitted from those aggregates.
    Numbers are expressed as offsets from the start of their band, which keeps doubles exact for very large numbers.
    """
    cell_stats = (
        train_df.selectExpr(
            f"{_CELL_EXPR} AS cell",
            f"pmod(application_number, {1 << _FINEST}) AS x",
            "unix_date(listing_date) AS y",
        )
        .groupBy("cell")
        .agg(
            count("*").alias("n"),
            avg("x").alias("x"),
            avg("y").alias("y"),
            var_pop("x").alias("xx"),
            covar_pop("x", "y").alias("xy"),
            F.min("y").alias("first_day"),
            F.max("y").alias("last_day"),
        )
    )

    def weighted_mean(expr: str) -> str:
        return f"(sum(n * ({expr})) / sum(n))"

    covariance = (
        f"{weighted_mean('xy + x * y')} - {weighted_mean('x')} * {weighted_mean('y')}"
    )
    variance = (
        f"{weighted_mean('xx + x * x')} - {weighted_mean('x')} * {weighted_mean('x')}"
    )
    return (
        _explode_bands(cell_stats)
        .withColumn("x", F.expr("cell_start + x"))
        .groupBy("bits", "band")
        .agg(
            F.sum("n").alias("numbers"),
            F.expr(f"{weighted_mean('x')} AS centre"),
            F.expr(f"{weighted_mean('y')} AS centre_day"),
            F.expr(f"({covariance}) / greatest({variance}, 1) AS slope"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .filter(f"numbers >= {MIN_BAND_SAMPLES} OR bits = {_WIDEST}")
    )


def predict_listing_dates(
    applications: DataFrame, model: DataFrame, fallback: Column | None = None
) -> DataFrame:
    """Add `predicted_date` to distinct application numbers, using `fallback` if the model is empty."""
    with_cell = applications.withColumn("cell", F.expr(_CELL_EXPR))
    candidate_bands = join_details(
        _explode_bands(with_cell.select("cell").distinct()), model, ["bits", "band"]
    )
    day_expr = f"centre_day + slope * (cell_start + pmod(application_number, {1 << _FINEST}) - centre)"
    clamped_day_expr = f"least(greatest({day_expr}, first_day), last_day + {MAX_EXTRAPOLATION_DAYS}, unix_date(DATE '9999-12-31'))"
    predicted_date = when(isnull("bits"), fallback).otherwise(
        F.expr(f"date_from_unix_date(int(rint({clamped_day_expr})))")
    )
    narrowest_bands = first_per_key(candidate_bands, ["cell"], ["bits"])
    return with_cell.join(narrowest_bands, "cell", "left").select(
        *applications.columns, predicted_date.alias("predicted_date")
    )


def _explode_bands(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per width (`bits`), with its `band` and its offset in that band (`cell_start`)."""
    return (
        cells.withColumn("bits", explode(lit(list(BAND_BITS))))
        .withColumn(
            "band",
            F.expr(f"if(bits = {_WIDEST}, 0, shiftright(cell, bits - {_FINEST}))"),
        )
        .withColumn(
            "cell_start",
            F.expr(
                f"double(cell - shiftleft(band, bits - {_FINEST})) * {1 << _FINEST}"
            ),
        )
    )


def estimate_listing_dates(
    warehouse: Warehouse, register: DataFrame, requests: DataFrame
) -> DataFrame:
    """Publish `listing_date_model`, and predict dates for the holdout set and for searched numbers not yet listed.

    Writes the mean absolute errors in days of the model and a median-date baseline to `listing_date_errors`.
    """
    first_listings = materialize(get_first_listing_dates(register))
    train_df = first_listings.filter(f"NOT {HOLDOUT_CONDITION}")
    model = warehouse.publish("listing_date_model", fit_listing_dates(train_df))

    unlisted_numbers = (
        filter_valid_requests(requests)
        .select(*NUMBER_KEY)
        .distinct()
        .join(first_listings.hint("merge"), NUMBER_KEY, "left_anti")
    )
    prediction_input = materialize(
        first_listings.filter(HOLDOUT_CONDITION).unionByName(
            unlisted_numbers, allowMissingColumns=True
        )
    )
    last_search_date = requests.selectExpr(
        "coalesce(date(max(requested_at)), DATE '1970-01-01')"
    ).scalar()
    predicted_df = predict_listing_dates(
        prediction_input.withColumnRenamed("listing_date", "actual_date"),
        model,
        last_search_date,
    )
    predictions = warehouse.publish("listing_date_predictions", predicted_df)

    median_day = train_df.agg(median(unix_date("listing_date"))).scalar()
    errors = predictions.withColumn("median_day", median_day).selectExpr(
        "avg(abs(datediff(predicted_date, actual_date))) AS model_error",
        "avg(abs(unix_date(actual_date) - median_day)) AS baseline_error",
    )
    warehouse.publish("listing_date_errors", errors)
    return predictions
