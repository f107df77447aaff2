"""Parquet row group pruning: Bloom filters on write, and pushdown of literal predicates on read."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.types import DataType

from registerflow.session import temporary_settings

# Maximum number of ranges in a scan predicate. Together they cover all requested values.
MAX_SCAN_RANGES = 256
# Only Spark's V2 Parquet source can compute aggregates from row group statistics.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet write options for a Bloom filter on `column`, sized adaptively per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def read_max_from_footers(
    spark: SparkSession, paths: list[str], column: str
) -> int | None:
    """Read a non-null column's maximum from the footers of same-schema Parquet files, or None if they have no rows."""
    with temporary_settings(spark, AGGREGATE_PUSHDOWN_SETTINGS):
        # Spark looks up column statistics by position, so the read must use the files' own schema.
        return spark.read.parquet(*paths).agg(F.max(column)).collect()[0][0]


def build_range_predicate(
    value: Column, data_type: DataType, ranges_df: DataFrame
) -> Column:
    """Build a literal predicate covering all ranges in `ranges_df`. With many ranges, they merge into wider ones."""
    low, high = col("low"), col("high")
    bucket = when(low.isNotNull(), pmod(F.hash(low), lit(MAX_SCAN_RANGES)))
    bounds = (
        ranges_df.toDF("low", "high")
        .groupBy(bucket)
        .agg(F.min(low), F.max(high))
        .toArrow()
    )
    merged_ranges = []
    for start, end in sorted(
        zip(*(column.to_numpy() for column in bounds.drop_null().columns[1:]))
    ):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])

    predicate = value.isNull() if bounds[0].null_count else lit(False)
    for start, end in merged_ranges:
        lower_bound, upper_bound = (
            lit(str(bound)).cast(data_type) for bound in (start, end)
        )
        predicate |= (
            (value == lower_bound)
            if start == end
            else value.between(lower_bound, upper_bound)
        )
    return predicate
