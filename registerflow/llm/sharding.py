"""Shards of equal weight that keep similar metadata together: the leaves of a k-d tree.

The tree grows one level at a time, and all nodes of a level are split in the same jobs. A node is
the range of shard numbers below it. Its median is exact: a running total over sampled slices
tells each row how much weight precedes it, so no node or metadata value has to fit in one task.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from registerflow.llm.expressions import (
    content_hash,
    pack_row,
    unpack_row,
    text_or_empty,
)
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import with_preceding_aggregates, with_row_number
from registerflow.sources.scratch import materialize

_TIEBREAK_COLUMNS = ["tie", "serial"]


def document_size() -> Column:
    """The UTF-8 bytes of `text`, plus one for the separator that follows every document."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    weight: Column,
    *,
    target_bytes: int | None = None,
    shard_count: int | None = None,
) -> DataFrame:
    """Add each row's `shard`, and its `slot` there, gapless from 0. Pass metadata only: rows move at every level.

    Give either the `target_bytes` of a leaf, or a `shard_count`, which makes the target an equal share.
    A node with an odd number of leaves is split beside its median, in proportion to the leaves.

    Nulls, NaN and infinities sort first along a dimension, and a null weight is 0. Rows that tie are
    ordered by a hash, so a value that holds a third of the rows is split like any other. Repeated
    rows each get a slot. A row is never cut, so one above the target can leave other shards empty.
    An empty table gives an empty result. Columns named `shard` or `slot` are replaced.
    """
    if (target_bytes is None) == (shard_count is None):
        raise ValueError("Give either target_bytes or shard_count.")
    axes = {
        f"axis_{number}": _coordinate(rows, name)
        for number, name in enumerate(dimensions)
    }
    points = pack_row(
        rows,
        **axes,
        weight=zeroifnull(weight).cast("long"),
        serial=monotonically_increasing_id(),
    )
    points = materialize(
        points.withColumns({"tie": xxhash64(to_json("row")), "shard": lit(0)})
    )

    extents = [_axis_spread(points, axis) for axis in axes]
    total, *root_extents = points.agg(zeroifnull(F.sum("weight")), *extents).first()
    widths = array(
        *(extent / (whole or 1) for extent, whole in zip(extents, root_extents))
    )
    leaves = shard_count or max(1, ceil(total / target_bytes))

    points = points.withColumn("leaves", lit(leaves))
    for _ in range((leaves - 1).bit_length()):
        points = materialize(_split_nodes(points, list(axes), widths))
    numbered = with_row_number(points, ["shard"], _TIEBREAK_COLUMNS, "place")
    return unpack_row(numbered, shard=col("shard"), slot=col("place") - 1)


def write_shards(
    documents: DataFrame, folder: str, dimensions: Sequence[str], target_bytes: int
) -> None:
    """Write documents to a new folder, one Parquet subfolder per shard, in slot order.

    The tree is built on metadata alone, by the rules of `assign_shards`; the texts join it at the end.
    """
    key = content_hash(to_json(struct("*")))
    axes = {f"axis_{number}": col(name) for number, name in enumerate(dimensions)}
    metadata = pack_row(documents, key=key, size=document_size(), **axes).drop("row")
    places = assign_shards(metadata, list(axes), col("size"), target_bytes=target_bytes)
    placed = join_details(
        places, pack_row(documents, key=key).dropDuplicates(["key"]), ["key"]
    )
    shards = unpack_row(placed, shard=col("shard"), slot=col("slot"))
    shards.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _coordinate(rows: DataFrame, name: str) -> Column:
    if not isinstance(rows.schema[name].dataType, NumericType):
        return col(name).cast("string")
    number = col(name).cast("double")
    return when(F.abs(number) < float("inf"), number)


def _axis_spread(points: DataFrame, axis: str) -> Column:
    """How far rows spread along an axis: the range of numbers, or the number of further categories."""
    if isinstance(points.schema[axis].dataType, NumericType):
        return zeroifnull(F.max(axis) - F.min(axis))
    return greatest(approx_count_distinct(axis, 0.1) - 1, lit(0)).cast("double")


def _split_nodes(points: DataFrame, axes: list[str], widths: Column) -> DataFrame:
    """Send each row to the lower or upper half of its node's shards, along the node's widest axis."""
    widest = array_position(widths, array_max(widths)) - 1
    nodes = materialize(
        points.groupBy("shard").agg(
            F.sum("weight").alias("total"), widest.alias("widest")
        )
    )
    along = {
        f"along_{axis}": when(col("widest") == number, col(axis))
        for number, axis in enumerate(axes)
    }
    ordered = join_details(points, nodes, ["shard"]).withColumns(along)
    ordered = with_preceding_aggregates(
        ordered, ["shard"], [*along, *_TIEBREAK_COLUMNS], before=(F.sum, col("weight"))
    )

    lower_leaves = shiftright("leaves", 1)
    middle = zeroifnull("before") + col("weight") / 2
    is_lower = middle < col("total") * (lower_leaves / col("leaves"))
    return ordered.withColumns(
        {
            "shard": col("shard") + when(is_lower, 0).otherwise(lower_leaves),
            "leaves": when(is_lower, lower_leaves).otherwise(
                col("leaves") - lower_leaves
            ),
        }
    ).select(*points.columns)
