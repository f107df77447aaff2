"""Sketch-based approximations for queries whose exact results would require shuffling the whole register."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from registerflow.functions.dates import calendar_periods, month_start, week_start
from registerflow.operators.applications import filter_dated_listings
from registerflow.operators.search import NUMBER_KEY, filter_valid_requests

# 2**14 HyperLogLog registers: about 16 KB per sketch, with a standard error of 0.8 percent.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of at most about 0.15 percent.
KLL_SIZE = 2000
# The Bloom filter uses 16 bits per number, for a false positive rate of about 0.1 percent.
WORDS_PER_BLOCK = 8
NUMBERS_PER_BLOCK = 32


def build_monthly_number_sketches(register: DataFrame) -> DataFrame:
    """Return the exact `records` count and a HyperLogLog `sketch` of the numbers per `month` (null if undated)."""
    return register.groupBy(month_start("date_range_start").alias("month")).agg(
        count("*").alias("records"),
        hll_sketch_agg(*NUMBER_KEY, HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge `build_monthly_number_sketches` output to estimate distinct applications per month, year and overall."""
    return (
        sketches.withColumn("period", explode(calendar_periods(col("month"))))
        .groupBy("period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_weekly_number_quantiles(register: DataFrame) -> DataFrame:
    """Estimate each week's 10th, 50th and 90th percentile application numbers to show the range being decided.

    A KLL sketch returns actual input values at full 64-bit precision; `percentile_approx` would cast them to doubles.
    """
    sketch_expr = f"kll_sketch_agg_bigint(application_number, {KLL_SIZE})"
    return (
        filter_dated_listings(register)
        .groupBy(week_start("date_range_start").alias("week_start"))
        .agg(
            count("*").alias("records"),
            expr(
                f"kll_sketch_get_quantile_bigint({sketch_expr}, array(0.1D, 0.5D, 0.9D)) AS found"
            ),
        )
        .selectExpr(
            "week_start",
            "records",
            "found[0] AS p10_number",
            "found[1] AS p50_number",
            "found[2] AS p90_number",
        )
    )


def find_frequent_searches(
    requests: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every number with at least a `min_support` fraction of valid requests, and none below half of that."""
    unique_requests = (
        filter_valid_requests(requests).select("request_id", *NUMBER_KEY).distinct()
    )
    # The frequent-items sketch error is at most 3.5 / max_tracked of all requests, under a quarter of `min_support`.
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(16 / min_support)
    summary = unique_requests.selectExpr(
        "count(*) AS total",
        f"approx_top_k(application_number, {top_k}, {max_tracked}) AS top",
    )
    return (
        summary.selectExpr(
            "total", "inline(top) AS (application_number, requests_estimate)"
        )
        .filter(col("requests_estimate") >= col("total") * (0.75 * min_support))
        .drop("total")
    )


def membership_filter(register: DataFrame) -> DataFrame:
    """Build a Bloom filter of the listed numbers as a table of 512-bit blocks.

    Each number sets one bit in each word of one block. The filter grows with the register, so it is
    built by an aggregation and probed by a join, and never has to fit on a single machine.
    """
    distinct_estimate = register.agg(
        hll_sketch_estimate(hll_sketch_agg(*NUMBER_KEY, HLL_PRECISION))
    ).first()[0]
    num_blocks = distinct_estimate // NUMBERS_PER_BLOCK + 1
    words = array(
        *(
            expr(f"bit_or(shiftleft(1L, {_bit_position_expr(i)}))")
            for i in range(WORDS_PER_BLOCK)
        )
    )
    return (
        _with_bloom_hashes(register, lit(num_blocks))
        .groupBy("block")
        .agg(words.alias("words"), lit(num_blocks).cast("bigint").alias("blocks"))
    )


def probe_bloom_filter(numbers: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add `maybe_listed` to distinct application numbers. False positives are possible; false negatives are not."""
    num_blocks = bloom_filter.agg(coalesce(F.max("blocks"), lit(1))).scalar()
    all_bits_set = " AND ".join(
        f"getbit(words[{i}], {_bit_position_expr(i)}) = 1"
        for i in range(WORDS_PER_BLOCK)
    )
    return (
        _with_bloom_hashes(numbers, num_blocks)
        .join(bloom_filter, "block", "left")
        .selectExpr(
            *numbers.columns, f"coalesce({all_bits_set}, false) AS maybe_listed"
        )
    )


def _with_bloom_hashes(numbers: DataFrame, num_blocks: Column) -> DataFrame:
    return numbers.withColumns(
        {
            "block": pmod(xxhash64(*NUMBER_KEY), num_blocks),
            "bits": xxhash64(lit(1), *NUMBER_KEY),
        }
    )


def _bit_position_expr(word_index: int) -> str:
    """Return SQL for the bit position a number sets in the given word, taken from six bits of its second hash."""
    return f"int(shiftright(bits, {6 * word_index}) & 63)"
