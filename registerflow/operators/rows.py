"""Convert extracted table rows to listings: flatten, validate and deduplicate, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    regexp_replace,
    size,
    struct,
    when,
    zeroifnull,
)

from registerflow.functions.decisions import APPROVED, NOT_AVAILABLE, REFUSED
from registerflow.functions.evaluation import evaluate_once
from registerflow.functions.text import ascii_digits, strip
from registerflow.operators.blocks import BLOCK, LIST, Blocks
from registerflow.operators.joins import join_details, semi_join
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import POSITION_COLUMNS

# Column titles of a decision list. A row containing one of them in any cell is treated as a header.
HEADER_TITLES = ("Application Number", "Decision")

EDITION_ORDER = ["extracted_at", "doc_id"]


def explode_document_rows(documents: DataFrame) -> DataFrame:
    """Flatten successfully extracted documents into their non-empty table rows, with 1-based positions."""
    doc_cols = ["file_name", *EDITION_ORDER]
    return (
        documents.filter("error_text IS NULL")
        .selectExpr(*doc_cols, "posexplode(doc_pages) AS (page_index, page_tables)")
        .selectExpr(
            *doc_cols,
            "page_index + 1 AS page_no",
            "posexplode(page_tables) AS (table_index, table_rows)"
        )
        .selectExpr(
            *doc_cols,
            "page_no",
            "table_index + 1 AS table_no",
            "posexplode(table_rows) AS (row_index, cells)"
        )
        .selectExpr(
            *doc_cols, "page_no", "table_no", "row_index + 1 AS row_no", "cells"
        )
        .filter("size(cells) > 0")
    )


def parse_application_number(cells: Column) -> Column:
    """Parse a table row's application number, returning null if the row is invalid.

    A row is valid if it is not a header, has at least two cells, and its first cell holds digits that fit a BIGINT.
    """
    return when(
        (size(cells) >= 2) & ~_is_header(cells),
        ascii_digits(get(cells, 0)).try_cast("bigint"),
    )


def with_application_number(rows: DataFrame) -> DataFrame:
    """Add each row's `listed_number` as `application_number`."""
    return rows.withColumn(
        "application_number", evaluate_once(parse_application_number(col("cells")))
    )


def get_valid_rows(rows: DataFrame) -> DataFrame:
    """The valid rows, with `application_number` and `decision` in place of `cells`."""
    valid_rows = with_application_number(rows).filter("application_number IS NOT NULL")
    return valid_rows.withColumn("decision", _normalize_decision(get("cells", 1))).drop(
        "cells"
    )


def get_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows that `get_valid_rows` rejects, with the rejection `reason`.

    `lost_record` flags rows rejected only by the header rule, such as a remark containing the word 'Decision'.
    """
    cell_count = zeroifnull(array_size("cells"))
    first_cell = get("cells", 0)
    digits = col("digits")
    reason = (
        when(cell_count == 0, "empty_row")
        .when(_is_header(col("cells")), "header")
        .when(cell_count == 1, "one_cell")
        .when(first_cell.isNull() | (strip(first_cell) == ""), "no_number")
        .when(digits.isNull(), "not_digits")
        .otherwise("too_large")
    )
    is_lost_record = (cell_count >= 2) & digits.try_cast("bigint").isNotNull()
    rejected = (
        with_application_number(rows)
        .filter("application_number IS NULL")
        .drop("application_number")
        .distinct()
    )
    return (
        rejected.withColumn("digits", ascii_digits(first_cell))
        .withColumns({"reason": reason, "lost_record": is_lost_record})
        .drop("digits")
    )


def find_repairable_rows(rows: DataFrame) -> DataFrame:
    """Return rejected rows that contain a recoverable listing, for manual review.

    `repair` is 'shifted' if the first cell is blank, 'broken_number' if commas, spaces or line breaks split the
    digits, and 'header_word' otherwise. `already_listed` is true if a valid row in the same file has the number.
    """
    is_shifted = col("reason") == "no_number"
    number_cell, decision_cell = (
        get("cells", is_shifted.cast("int") + offset) for offset in (0, 1)
    )
    cleaned_number = ascii_digits(
        regexp_replace(number_cell, r"(?U)[\s,\p{Cf}]", "")
    ).try_cast("bigint")
    repair_type = (
        when(is_shifted, "shifted")
        .when(col("lost_record"), "header_word")
        .otherwise("broken_number")
    )
    repairs = materialize(
        get_invalid_rows(rows)
        .filter(size("cells") >= is_shifted.cast("int") + 2)
        .withColumn("application_number", evaluate_once(cleaned_number))
        .withColumns(
            {"decision": _normalize_decision(decision_cell), "repair": repair_type}
        )
        .drop("cells", "reason", "lost_record")
        .filter("application_number IS NOT NULL")
    )
    join_key = ["application_number", "file_name"]
    listed = (
        semi_join(get_valid_rows(rows), repairs, join_key)
        .selectExpr(*join_key, "true AS already_listed")
        .distinct()
    )
    return join_details(repairs, listed, join_key, "left").fillna(
        False, ["already_listed"]
    )


def deduplicate_listings(
    rows: DataFrame,
    order_by: list[str] = POSITION_COLUMNS,
    blocks: Blocks | None = None,
    lists: list[str] = LIST,
) -> DataFrame:
    """Keep the first valid row by `order_by` for each application number and list (by default, `source_file`).

    The result is partitioned by `blocks`, which by default are sized by scanning the list names in `rows`.
    """
    rows = rows.withColumnRenamed("file_name", "source_file")
    return (blocks or Blocks(rows.select(*lists))).first_per_number(
        get_valid_rows(rows), order_by, lists
    )


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the valid rows whose application number already appears earlier in the same file."""
    entry = struct(*POSITION_COLUMNS, "decision")
    partition_cols = ["application_number", "file_name", BLOCK]
    return (
        Blocks(rows.select("file_name"))
        .deal(get_valid_rows(rows), ["file_name"])
        .withColumn("kept", F.min(entry).over(Window.partitionBy(*partition_cols)))
        .filter(entry != col("kept"))
        .selectExpr(
            "file_name",
            *POSITION_COLUMNS,
            "application_number",
            "decision",
            "kept.decision AS kept_decision"
        )
        .distinct()
        .withColumn("conflicts", expr("decision != kept_decision"))
    )


def _normalize_decision(cell: Column) -> Column:
    return (
        when(cell.isin(APPROVED, REFUSED), cell)
        .when(cell != "", strip(cell))
        .otherwise(NOT_AVAILABLE)
    )


def _is_header(cells: Column) -> Column:
    text = concat_ws("\n", cells)
    return greatest(*(text.contains(title) for title in HEADER_TITLES))
