"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit(""))


def content_hash(value: Column) -> Column:
    """Return the SHA-256 of a string or binary column, truncated to 128 bits, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Referencing it directly in a lambda would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a `row` struct and add `columns`, so temporary names cannot collide with the caller's."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct. Each of `columns` replaces the column of the same name, or is appended if there is none."""
    # Use two selects: in a single one, a lambda would resolve a temporary column to a caller's column of the same name.
    structs = rows.select(
        "row",
        struct(*(value.alias(name) for name, value in columns.items())).alias("added"),
    )
    fields = {
        name.lower(): structs[field.name][name].alias(name)
        for field in structs.schema
        for name in field.dataType.names
    }
    return structs.select(*fields.values())
