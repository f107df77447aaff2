"""Decision constants and expressions for decision counts and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    rint,
    try_divide,
    try_multiply,
)

# Decision values used by publishers, plus the placeholder stored for a blank decision cell.
APPROVED = "Approved"
REFUSED = "Refused"
NOT_AVAILABLE = "N/A"


def count_decision(decision: str) -> Column:
    """Return an aggregate that counts rows whose decision exactly matches `decision`."""
    return count_if(col("decision") == decision)


def refusal_count_aggs() -> list[Column]:
    """Return the `total_applications` (all decisions) and `refused_count` aggregates for register rows."""
    return [
        count("*").alias("total_applications"),
        count_decision(REFUSED).alias("refused_count"),
    ]


def refusal_rollup_aggs() -> list[Column]:
    """Return aggregates that sum the results of `refusal_count_aggs`."""
    return [F.sum(name).alias(name) for name in ("total_applications", "refused_count")]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def display_percentage(
    numerator: str, denominator: str = "total_applications"
) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to two decimals for the dashboard."""
    return round_half_even(col(numerator) / col(denominator) * 100, 2)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back.

    `bround` uses the decimal string representation instead, so it rounds 0.575 to 0.58 while this returns 0.57.
    """
    scale = 10**decimals
    return rint(value * scale) / scale
