"""Queries for sketch-based approximations, forecasts and other estimates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from registerflow.models.listing_date import estimate_listing_dates
from registerflow.models.refusal_risk import evaluate_refusal_risk
from registerflow.models.strictness import with_expected_refusals
from registerflow.models.volume import backtest_volumes
from registerflow.operators import publishers, sketches
from registerflow.operators.search import filter_valid_requests
from registerflow.plans.inputs import (
    read_register,
    read_register_and_publishers,
    read_requests_and_register,
)
from registerflow.sources.tables import read_table
from registerflow.sources.warehouse import Warehouse

FORECAST_CUTOFF = date(2025, 1, 6)


def approx_distinct_applications(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct applications per month, year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_number_sketches(
        read_register(spark, data_dir, warehouse_dir)
    )
    return sketches.estimate_distinct_counts(
        Warehouse(spark, warehouse_dir).publish(
            "monthly_number_sketches", monthly_sketches
        )
    )


def approx_number_frontier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the range of application numbers decided each week using approximate quantiles."""
    return sketches.estimate_weekly_number_quantiles(
        read_register(spark, data_dir, warehouse_dir)
    )


def approx_top_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently searched application numbers, which are good candidates for caching."""
    return sketches.find_frequent_searches(
        read_table(spark, data_dir, "search_requests")
    )


def approx_lookup_filter(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of listed application numbers and probe it with each requested number."""
    requests, register = read_requests_and_register(spark, data_dir, warehouse_dir)
    bloom_filter = Warehouse(spark, warehouse_dir).publish(
        "membership_filter", sketches.membership_filter(register)
    )
    return sketches.probe_bloom_filter(
        filter_valid_requests(requests).select("application_number").distinct(),
        bloom_filter,
    )


def expected_refusals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate expected refusals per publisher and month, separating publisher strictness from monthly variation."""
    inputs = read_register_and_publishers(spark, data_dir, warehouse_dir)
    return with_expected_refusals(publishers.aggregate_publisher_months(*inputs))


def forecast_weekly_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Backtest a twelve-week forecast of each publisher's weekly decision volume against actuals."""
    inputs = read_register_and_publishers(spark, data_dir, warehouse_dir)
    return backtest_volumes(
        Warehouse(spark, warehouse_dir),
        publishers.aggregate_publisher_weeks(*inputs),
        cutoff,
    )


def predict_decision_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict listing dates for requested numbers that are still pending, and for a holdout set for validation."""
    requests, register = read_requests_and_register(spark, data_dir, warehouse_dir)
    return estimate_listing_dates(Warehouse(spark, warehouse_dir), register, requests)


def refusal_risk_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a refusal probability model and score the held-out listings."""
    return evaluate_refusal_risk(
        Warehouse(spark, warehouse_dir), read_register(spark, data_dir, warehouse_dir)
    )
