"""Parse reporting periods from file names, the only place where publishers state them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    regexp_replace,
    regexp_substr,
    split,
    struct,
)

from registerflow.functions.dates import date_from_month_name
from registerflow.functions.evaluation import evaluate_once
from registerflow.operators.blocks import BLOCK, LIST, ROWS_PER_BLOCK
from registerflow.sources.tables import PERIOD_COLUMNS

MAX_PLAUSIBLE_PERIOD_DAYS = 31

# Supported period formats in file names, in order of precedence:
# '26_May_to_1_June_2025' and '2_to_8_June_2025'. Extensions and ordinal suffixes are ignored.
SEPARATOR_PATTERN = r"[-_\s]"
DAY = r"\d{1,2}"
MONTH = "[A-Za-z]+"
YEAR = r"\d{4}"
TWO_MONTH_PATTERN = SEPARATOR_PATTERN.join([DAY, MONTH, "to", DAY, MONTH, YEAR])
ONE_MONTH_PATTERN = SEPARATOR_PATTERN.join([DAY, "to", DAY, MONTH, YEAR])
EXTENSION_PATTERN = r"(?<=[^./])\.++[^./]*+\z"
ORDINAL_SUFFIX_PATTERN = r"(?<=\d)(?:st|nd|rd|th)"


def with_filename_period(
    files: DataFrame, filename_col: str = "file_name"
) -> DataFrame:
    """Parse `filename_col` and add `name_form`, the period's start and end dates, and `suspect_period`.

    The year applies to the start date, so an earlier end date rolls over to the next year. If either
    date cannot be parsed, both are null. Periods longer than a month are kept but flagged as suspect,
    since they usually come from file names that contain two years.
    """
    stem = regexp_replace(
        filename_col, f"{EXTENSION_PATTERN}|{ORDINAL_SUFFIX_PATTERN}", ""
    )
    period_text = coalesce(
        *(
            regexp_substr("stem", lit(pattern))
            for pattern in (TWO_MONTH_PATTERN, ONE_MONTH_PATTERN)
        )
    )
    date_parts = (
        files.withColumn("stem", stem)
        .withColumn("words", evaluate_once(split(period_text, SEPARATOR_PATTERN)))
        .selectExpr(
            "*",
            "CASE size(words) WHEN 6 THEN 1 WHEN 5 THEN 2 END AS name_form",
            "int(words[0]) AS start_day",
            "words[if(size(words) = 6, 1, 3)] AS start_month",
            "int(element_at(words, -3)) AS end_day",
            "element_at(words, -2) AS end_month",
            "int(element_at(words, -1)) AS start_year",
        )
    )
    year = col("start_year")
    end_month = col("end_month")
    end_day = col("end_day")
    dates = date_parts.withColumns(
        {
            "first_day": date_from_month_name(
                year, col("start_month"), col("start_day")
            ),
            "end_same_year": date_from_month_name(year, end_month, end_day),
            "end_next_year": date_from_month_name(year + 1, end_month, end_day),
        }
    )
    end_date = """CASE
        WHEN first_day <= end_same_year THEN end_same_year
        WHEN first_day > end_same_year THEN end_next_year END"""
    return dates.withColumn("date_range_end", evaluate_once(expr(end_date))).selectExpr(
        *files.columns,
        "name_form",
        "if(date_range_end IS NULL, NULL, first_day) AS date_range_start",
        "date_range_end",
        f"coalesce(datediff(date_range_end, first_day) > {MAX_PLAUSIBLE_PERIOD_DAYS}, false) AS suspect_period",
    )


def parse_file_periods(df: DataFrame, filename_col: str = "file_name") -> DataFrame:
    """Apply `with_filename_period` to the distinct values of `filename_col`."""
    return with_filename_period(df.select(filename_col).distinct(), filename_col)


def with_period(
    listings: DataFrame, list_key: list[str] = LIST, by_period: bool = False
) -> DataFrame:
    """Add period columns to `listings` (one row per application number and list), parsing `source_file` once per block.

    Grouping by block avoids collecting a whole list in one task. Listings already partitioned by block are not
    shuffled unless `by_period` is set. In that case each block is shuffled as one row with an array per column,
    which compresses far better than individual listings. AQE splits skewed periods across several tasks.
    """
    block = expr(
        BLOCK
        if BLOCK in listings.columns
        else f"application_number DIV {ROWS_PER_BLOCK}"
    ).alias(BLOCK)
    value_cols = listings.drop(*list_key, BLOCK).columns
    blocks = listings.groupBy(*list_key, block).agg(
        collect_list(struct(*value_cols)).alias("entries")
    )
    dated_blocks, entries = with_filename_period(blocks, "source_file"), col("entries")
    if by_period:
        columnar_blocks = dated_blocks.select(
            *list_key,
            BLOCK,
            *PERIOD_COLUMNS,
            *(entries[name].alias(name) for name in value_cols),
        )
        dated_blocks, entries = columnar_blocks.hint(
            "rebalance", "date_range_start", BLOCK
        ), arrays_zip(*value_cols)
    return dated_blocks.select(
        *list_key, BLOCK, *PERIOD_COLUMNS, inline(entries)
    ).select(*listings.columns, *PERIOD_COLUMNS)
