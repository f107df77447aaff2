"""Interval overlap join, implemented as an equi-join on hierarchical bins.

Two intervals overlap if the later one starts within the other. Bins at level k are 2^k wide and aligned
to that width. Each interval is covered exactly by at most two bins per level, and each start point falls
in one bin per level. A start point therefore shares exactly one bin with an interval that contains it, and
none with any other. The join produces no duplicates or false positives, and an interval of length n
expands to about log(n) rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    explode_outer,
    flatten,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from registerflow.operators.joins import salted_join
from registerflow.sources.scratch import materialize

# Inclusive integer bounds (start, end). Both must be within 2^61 of zero.
Interval = tuple[Column, Column]


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    left_interval: Interval,
    right_interval: Interval,
) -> DataFrame:
    """Inner join rows with the same `key` and overlapping intervals. Only key columns may appear on both sides.

    Rows with an empty interval, a null bound or a null key never match. Duplicate rows are preserved.
    Hot keys are spread across bins and skewed bins are salted. Pass the larger DataFrame as `left`.
    """
    (left, left_level), (right, right_level) = _prepare_intervals(
        left, key, left_interval
    ), _prepare_intervals(right, key, right_interval)
    start, end = col("_first"), col("_end")
    # Equal starts already match on the left covering bins, so offset the right ones by one to avoid duplicates.
    left_bins = _explode_bins(
        left,
        key,
        _covering_bins(start, end, left_level),
        _bins_containing(start, right_level),
        is_left=True,
    )
    right_bins = _explode_bins(
        right,
        key,
        _covering_bins(start + 1, end, right_level),
        _bins_containing(start, left_level),
        is_left=False,
    )
    return salted_join(left_bins, right_bins.drop(*key), "_bin", "inner").drop("_bin")


def _prepare_intervals(
    df: DataFrame, key: list[str], interval: Interval
) -> tuple[DataFrame, int]:
    """Return the valid rows with half-open bounds [`_first`, `_end`), and the highest bin level they need."""
    first, last = (bound.cast("long") for bound in interval)
    valid_df = df.withColumns({"_first": first, "_end": last + 1}).dropna(
        subset=[*key, "_end"]
    )
    valid_df = materialize(valid_df.filter("_first < _end"))
    max_length = valid_df.selectExpr("coalesce(max(_end - _first), 1)").first()[0]
    return valid_df, max_length.bit_length() - 1


def _covering_bins(start: Column, end: Column, max_level: int) -> Column:
    """Return the widest bins that exactly cover an interval. Two sibling bins are replaced by their parent."""

    def bins_at_level(level: Column) -> Column:
        low = _bin_index(start - 1, level) + 1
        high = _bin_index(end, level) - 1
        unpaired = array(
            when(low % 2 != 0, _bin_struct(level, low)),
            when(high % 2 == 0, _bin_struct(level, high)),
        )
        return F.filter(unpaired, lambda bin_col: bin_col.isNotNull() & (low <= high))

    return flatten(transform(_levels(max_level), bins_at_level))


def _bins_containing(point: Column, max_level: int) -> Column:
    return transform(
        _levels(max_level), lambda level: _bin_struct(level, _bin_index(point, level))
    )


def _explode_bins(
    df: DataFrame,
    key: list[str],
    covering_bins: Column,
    start_bins: Column,
    is_left: bool,
) -> DataFrame:
    """Explode to one row per `_bin`, tagged by side so that covering bins match only the other side's start bins."""

    def tag_bins(bins: Column, covers_left: bool) -> Column:
        return transform(
            bins,
            lambda bin_col: struct(
                *key, lit(covers_left).alias("_left"), bin_col.alias("_at")
            ),
        )

    bins = concat(tag_bins(covering_bins, is_left), tag_bins(start_bins, not is_left))
    binned = df.withColumn("_bin", explode_outer(bins)).drop("_first", "_end")
    # Stored structs are fully nullable. If nullability differed, the join would cast and reshuffle one side.
    return binned.withColumn(
        "_bin", col("_bin").cast(binned.schema["_bin"].dataType.toNullable())
    )


def _levels(max_level: int) -> Column:
    return sequence(lit(0), lit(max_level))


def _bin_index(point: Column, level: Column) -> Column:
    return call_function("shiftright", point, level)


def _bin_struct(level: Column, index: Column) -> Column:
    return struct(level.alias("level"), index.alias("place"))
