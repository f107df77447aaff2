"""Extract table cells and rows from the text and graphics on PDF pages.

Windows and aggregations are scoped to a single page. This distributes the work evenly regardless of
document size, and lets consecutive steps reuse the same partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    isnotnull,
    row_number,
    split,
    struct,
    transform,
    when,
)

from registerflow.functions.text import strip
from registerflow.operators.joins import anti_join
from registerflow.session import task_count
from registerflow.sources.pdf import REPLACEMENT_CHAR, parse_pdf_pages
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import POSITION_COLUMNS

# Tolerances in points for, respectively: treating edges as touching, snapping strokes to one ruling line,
# bridging gaps in a ruling line, and grouping text into one line by vertical position.
TOUCH_TOLERANCE = 0.05
RULING_SNAP_TOLERANCE = 3.0
RULING_JOIN_TOLERANCE = 5.0
TEXT_LINE_TOLERANCE = 1.0
# A form XObject exceeding this in both width and height is too large to be a logo, letterhead or margin note.
MAX_LOGO_SIZE = 144.0

BBOX_COLUMNS = ["x0", "y0", "x1", "y1"]


def grid_table_rows(documents: DataFrame, key: list[str]) -> DataFrame:
    """Extract table rows from each PDF in `content`, for tables drawn as full grids of rectangles.

    Each row has the document's `key`, its position, status 'ok' and its `cells`. A document with no rows
    yields one placeholder at position 0 with status 'unreadable' or 'no_tables'. Undecodable content
    makes a document unreadable only if it lies in a cell or could hide a table.
    """
    page_key = [*key, "page_no", "readable"]
    cells = _assign_text_to_cells(
        _repartition_by_page(
            _flag_readable_pages(parse_pdf_pages(documents, key)), page_key
        ),
        page_key,
    )
    row_spans = _with_merged_span_start(
        cells, [*page_key, "y0"], "x0", "x1", TOUCH_TOLERANCE, "table_x"
    )
    tables = _with_merged_span_start(
        row_spans, [*page_key, "table_x"], "y0", "y1", TOUCH_TOLERANCE, "table_y"
    )
    return _with_extraction_status(
        materialize(_group_cells_into_rows(tables, page_key)), key
    )


def ruled_table_rows(documents: DataFrame, key: list[str]) -> DataFrame:
    """Extract rows like `grid_table_rows`, for tables ruled with lines, thin bars or boxes, even if broken or doubled.

    A cell is an area enclosed by ruling lines. A merged cell appears once, in the row where it begins.
    """
    page_key = [*key, "page_no"]
    pages = materialize(parse_pdf_pages(documents, key))
    cell_boxes = _find_enclosed_cells(_extract_ruling_lines(pages, page_key), page_key)
    areas = cell_boxes.groupBy(*page_key).agg(
        collect_list(struct(*BBOX_COLUMNS, expr("string(NULL) AS text"))).alias("areas")
    )
    pages_with_areas = _repartition_by_page(pages, page_key).join(
        areas.hint("merge"), page_key, "left"
    )
    areas_and_texts = expr(
        "concat(coalesce(areas, array()), filter(marks, mark -> mark.text IS NOT NULL))"
    )
    page_key = [*page_key, "readable"]
    cells = _assign_text_to_cells(
        _flag_readable_pages(pages_with_areas.withColumn("marks", areas_and_texts)),
        page_key,
    )
    # XY-cut: isolate tables by splitting the page on alternating horizontal and vertical gaps.
    region_cols = []
    for name, axis in (
        ("band_y", "y"),
        ("band_x", "x"),
        ("table_y", "y"),
        ("table_x", "x"),
    ):
        cells = _with_merged_span_start(
            cells,
            [*page_key, *region_cols],
            f"{axis}0",
            f"{axis}1",
            TOUCH_TOLERANCE,
            name,
        )
        region_cols.append(name)
    return _with_extraction_status(
        materialize(_group_cells_into_rows(cells, page_key)), key
    )


def _flag_readable_pages(pages: DataFrame) -> DataFrame:
    """Set `readable` to false where undecodable content lies in a cell or is large enough to hide a table."""
    undecodable_marks = (
        f"filter(marks, mark -> contains(mark.text, '{REPLACEMENT_CHAR}'))"
    )
    is_large = f"least(mark.x1 - mark.x0, mark.y1 - mark.y0) > {MAX_LOGO_SIZE}"
    in_cell = """exists(marks, cell -> cell.text IS NULL AND cell.x0 < cell.x1 AND cell.y0 < cell.y1
        AND mark.x0 < cell.x1 AND mark.x1 >= cell.x0 AND mark.y0 <= cell.y1 AND mark.y1 > cell.y0)"""
    is_unreadable = expr(
        f"exists({undecodable_marks}, mark -> {is_large} OR {in_cell}) IS TRUE"
    )
    return pages.withColumn("readable", col("readable") & ~is_unreadable)


def _repartition_by_page(df: DataFrame, page_key: list[str]) -> DataFrame:
    """Repartition by page to avoid a shuffle per window, since Spark loses the partitioning after a Python step."""
    return df.repartition(task_count(df.sparkSession), *page_key)


def _with_merged_span_start(
    spans: DataFrame,
    group_cols: list[str],
    start_col: str,
    end_col: str,
    max_gap: float,
    output_col: str,
) -> DataFrame:
    """Merge each group's spans that overlap or lie within `max_gap`, and add the merged start as `output_col`."""
    window = Window.partitionBy(*group_cols).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (col(start_col) > prev_max_end + max_gap),
        col(start_col),
    )
    return spans.withColumn(output_col, new_span_start).withColumn(
        output_col, F.max(output_col).over(window)
    )


def _assign_text_to_cells(pages: DataFrame, page_key: list[str]) -> DataFrame:
    """Return each distinct rectangle with the `text` starting inside it. Pages with no rectangles yield a null box."""
    y_ranges = "inline_outer(array_distinct(transform(boxes, box -> (box.y0, box.y1))))"
    fragments = """sort_array(transform(filter(texts, piece -> piece.y0 > y0 AND piece.y0 <= y1),
        piece -> (piece.y0 AS y, piece.x0 AS x, piece.text)))"""
    x_ranges = "array_distinct(transform(filter(boxes, box -> box.y0 = y0 AND box.y1 = y1), box -> (box.x0, box.x1)))"
    cells = (
        pages.selectExpr(
            *page_key,
            "filter(marks, mark -> mark.text IS NULL AND mark.x0 < mark.x1 AND mark.y0 < mark.y1) AS boxes",
            "filter(marks, mark -> mark.text IS NOT NULL) AS texts",
        )
        .selectExpr("*", y_ranges)
        .selectExpr(
            *page_key, "y0", "y1", f"{fragments} AS pieces", f"{x_ranges} AS widths"
        )
        .selectExpr(*page_key, "y0", "y1", "pieces", "inline_outer(widths)")
        .selectExpr(
            *page_key,
            *BBOX_COLUMNS,
            "filter(pieces, piece -> piece.x >= x0 AND piece.x < x1) AS pieces",
        )
    )
    aligned_fragments = f"""sort_array(transform(pieces,
        piece -> (filter(pieces.y, y -> y >= piece.y - {TEXT_LINE_TOLERANCE})[0] AS y, piece.x, piece.text)))"""
    cells = cells.withColumn(
        "pieces", expr(f"if(size(pieces) > 1, {aligned_fragments}, pieces)")
    )
    text_parts = expr(
        "transform(pieces, (piece, i) -> if(piece.y > get(pieces, i - 1).y, '\\n', '') || piece.text)"
    )
    text = array_join(transform(split(array_join(text_parts, ""), "\n"), strip), "\n")
    return cells.select(*page_key, *BBOX_COLUMNS, text.alias("text"))


def _extract_ruling_lines(pages: DataFrame, page_key: list[str]) -> DataFrame:
    """Merge strokes into ruling lines with offset `at` and extent `low` to `high`. `level` is true if horizontal."""
    edges = """stack(4, true, y0, x0, x1, true, y1, x0, x1, false, x0, y0, y1, false, x1, y0, y1)
        AS (level, drawn_at, begins, ends)"""
    marks = _repartition_by_page(pages, page_key).selectExpr(*page_key, "inline(marks)")
    # Drop the short edges of thin bars, which are not separate strokes.
    strokes = (
        marks.filter("text IS NULL")
        .selectExpr(*page_key, edges)
        .filter(f"ends - begins > {RULING_SNAP_TOLERANCE}")
    )
    snapped = _with_merged_span_start(
        strokes,
        [*page_key, "level"],
        "drawn_at",
        "drawn_at",
        RULING_SNAP_TOLERANCE,
        "at",
    )
    merged = _with_merged_span_start(
        snapped,
        [*page_key, "level", "at"],
        "begins",
        "ends",
        RULING_JOIN_TOLERANCE,
        "low",
    )
    return merged.groupBy(*page_key, "level", "at", "low").agg(
        F.max("ends").alias("high")
    )


def _find_enclosed_cells(lines: DataFrame, page_key: list[str]) -> DataFrame:
    """Return the bounding boxes of cells enclosed by ruling lines.

    A cell starts at an intersection with lines going right and down. It extends right to the next
    downward line, and down to the next rightward line.
    """
    lines = materialize(lines)
    horizontal = lines.filter("level").selectExpr(
        *page_key, "at AS y0", "low AS from_x", "high AS to_x"
    )
    vertical = lines.filter("NOT level").selectExpr(
        *page_key, "at AS x0", "low AS from_y", "high AS to_y"
    )
    intersects = f"""x0 BETWEEN from_x - {RULING_JOIN_TOLERANCE} AND to_x + {RULING_JOIN_TOLERANCE}
        AND y0 BETWEEN from_y - {RULING_JOIN_TOLERANCE} AND to_y + {RULING_JOIN_TOLERANCE}"""
    intersections = (
        _repartition_by_page(horizontal, page_key)
        .join(vertical.hint("merge"), page_key)
        .filter(intersects)
    )
    extends_right = expr(f"to_x > x0 + {RULING_SNAP_TOLERANCE}")
    extends_down = expr(f"to_y > y0 + {RULING_SNAP_TOLERANCE}")

    def find_next_intersection(
        line_key: list[str], axis_col: str, condition: Column
    ) -> Column:
        following_window = (
            Window.partitionBy(*page_key, *line_key)
            .orderBy(desc(axis_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min(when(condition, col(axis_col))).over(following_window)

    corners = intersections.withColumns(
        {
            "x1": find_next_intersection(["y0", "from_x"], "x0", extends_down),
            "y1": find_next_intersection(["x0", "from_y"], "y0", extends_right),
        }
    )
    return (
        corners.filter(extends_right & extends_down)
        .dropna(subset=BBOX_COLUMNS)
        .select(*page_key, *BBOX_COLUMNS)
    )


def _group_cells_into_rows(cells: DataFrame, page_key: list[str]) -> DataFrame:
    """Group each table's cells into rows by top edge. Tables are numbered top to bottom, then left to right."""
    table_key = ["table_y", "table_x"]
    rows = cells.groupBy(*page_key, *table_key, "y0").agg(
        expr("sort_array(collect_list(struct(x0, text))).text AS cells")
    )
    return rows.select(
        *page_key,
        dense_rank()
        .over(Window.partitionBy(*page_key).orderBy(*map(asc_nulls_last, table_key)))
        .alias("table_no"),
        when(
            isnotnull("y0"),
            row_number().over(Window.partitionBy(*page_key, *table_key).orderBy("y0")),
        ).alias("row_no"),
        "cells",
    )


def _with_extraction_status(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of fully readable documents, plus one status row per document that is unreadable or has no tables."""
    table_rows = rows.filter("row_no IS NOT NULL")
    status_flags = rows.selectExpr(*key, "readable", "false AS has_row").union(
        table_rows.selectExpr(*key, "true", "true")
    )
    status = "CASE WHEN NOT bool_and(readable) THEN 'unreadable' WHEN NOT bool_or(has_row) THEN 'no_tables' END"
    failed_documents = (
        status_flags.groupBy(*key)
        .agg(expr(status).alias("status"))
        .filter("status IS NOT NULL")
    )
    return (
        anti_join(table_rows, rows.filter("NOT readable"), key)
        .selectExpr(*key, *POSITION_COLUMNS, "'ok' AS status", "cells")
        .union(failed_documents.selectExpr(*key, "0", "0", "0", "status", "NULL"))
    )
