"""Order-dependent operations that scale to groups of any size.

A window function processes each group in a single task. These helpers give the same results without that bottleneck.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from registerflow.operators.joins import join_details

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 8

# (aggregate function, input column). The function must also merge its own partial results: sum, min or max.
Measure = tuple[Callable[[Column | str], Column], Column]

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def first_per_key(rows: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row per key by `order_by`, nulls first. Uses partial aggregation before the shuffle."""
    return _one_per_key(rows, key, order_by, F.min)


def last_per_key(rows: DataFrame, key: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row per key by `order_by`, nulls first. Uses partial aggregation before the shuffle."""
    return _one_per_key(rows, key, order_by, F.max)


def _one_per_key(
    rows: DataFrame,
    key: list[str],
    order_by: list[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in key + order_by]
    return (
        rows.groupBy(*key)
        .agg(agg_func(struct(*order_by, *other_cols)).alias("picked"))
        .select(*key, "picked.*")
    )


def with_preceding_aggregates(
    rows: DataFrame, key: list[str], order_by: list[str], **measures: Measure
) -> DataFrame:
    """Add a running aggregate for each measure over the preceding rows of the same key, sorted by `order_by`.

    The value is null for the first row of each key. An empty `key` treats the whole table as one group.
    `order_by` must be unique within a key. `rows` is scanned several times, so it should be cheap to read.

    The table is split into sorted slices using sampled range bounds, so a hot key spans many slices. The
    window is evaluated per slice, then merged with the key's partial aggregates from earlier slices.
    """
    sort_key = struct(*key, *order_by)
    max_bounds = SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bounds = _sample_range_bounds(rows, sort_key, max_bounds)
    sliced = rows.withColumn("_slice", _count_below(bounds, max_bounds, sort_key))

    def is_boundary_key(index: Column) -> Column:
        return struct(*key) == struct(
            *(get(bounds, index)[name].alias(name) for name in key)
        )

    # Only a slice's two boundary keys can span other slices, so at most two rows per slice are broadcast.
    boundary_rows = (
        sliced.filter(
            is_boundary_key(col("_slice") - 1) | is_boundary_key(col("_slice"))
        )
        if key
        else sliced
    )
    slice_window = _preceding_window(key, ["_slice"])
    prefix_aggs = boundary_rows.groupBy(*key, "_slice").agg(
        *(
            agg_func(agg_func(value)).over(slice_window).alias(name)
            for name, (agg_func, value) in measures.items()
        )
    )

    row_window = _preceding_window([*key, "_slice"], order_by)
    running_aggs = {
        name: _merge_aggregates(agg_func, col(name), agg_func(value).over(row_window))
        for name, (agg_func, value) in measures.items()
    }
    return (
        join_details(sliced, broadcast(prefix_aggs), [*key, "_slice"], "left")
        .withColumns(running_aggs)
        .drop("_slice")
    )


def with_row_number(
    rows: DataFrame,
    key: list[str],
    order_by: list[str],
    output_col: str,
    **measures: Measure,
) -> DataFrame:
    """Add a 1-based row number per key as `output_col`, plus any `measures` as in `with_preceding_aggregates`."""
    counted = with_preceding_aggregates(
        rows, key, order_by, **{output_col: (F.sum, lit(1))}, **measures
    )
    return counted.withColumn(output_col, zeroifnull(output_col) + 1)


def _preceding_window(key: list[str], order_by: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _merge_aggregates(agg_func: Callable, left: Column, right: Column) -> Column:
    if agg_func is F.sum:
        return coalesce(left + right, left, right)
    return {F.min: least, F.max: greatest}[agg_func](left, right)


def _sample_range_bounds(rows: DataFrame, sort_key: Column, max_bounds: int) -> Column:
    """Sample up to `max_bounds` sorted bounds that split the rows about evenly, as a literal shared by all consumers."""
    sample_modulus = rows.count() // (max_bounds * SAMPLES_PER_SLICE) + 1
    bounds_df = (
        rows.filter(xxhash64(sort_key) % sample_modulus == 0)
        .agg(sort_array(collect_set(sort_key)).alias("sample"))
        .selectExpr(
            f"filter(sample, (value, place) -> place % (size(sample) DIV {max_bounds} + 1) = 0) AS cuts"
        )
    )
    bounds_json = bounds_df.select(to_json("cuts", _LOSSLESS_JSON_OPTIONS)).first()[0]
    return from_json(
        lit(bounds_json), bounds_df.schema["cuts"].dataType, _LOSSLESS_JSON_OPTIONS
    )


def _count_below(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements of `sorted_array` that are less than `value`, using binary search."""
    steps = array(*(lit(1 << bit) for bit in reversed(range(max_size.bit_length()))))
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(sorted_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )
