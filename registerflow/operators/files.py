"""Track each file through the pipeline, from download to loading into the register."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lit,
    min_by,
    nullif,
    sha2,
    struct,
    when,
    zeroifnull,
)

from registerflow.functions.dates import month_start, seconds_between
from registerflow.operators.blocks import BLOCK, Blocks
from registerflow.operators.harvest import (
    LIST_SUFFIX,
    is_successful_response,
    extract_page_links,
)
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import Measure, with_row_number
from registerflow.operators.periods import with_filename_period
from registerflow.operators.rows import with_application_number
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import POSITION_COLUMNS

RESPONSE_ORDER = ["fetched_at", "response_id"]


def filter_pdf_files(files: DataFrame) -> DataFrame:
    """Return the files eligible for loading: top-level files with a lowercase '.pdf' extension."""
    file_name = col("file_name")
    return files.filter(file_name.endswith(LIST_SUFFIX) & ~file_name.contains("/"))


def get_first_successful_content(responses: DataFrame, key: str) -> DataFrame:
    """Return the `content` of the earliest successful response per `key`, or null if all of them failed."""
    sort_key = when(is_successful_response("content"), struct(*RESPONSE_ORDER))
    return responses.groupBy(key).agg(min_by("content", sort_key).alias("content"))


def build_retry_report(responses: DataFrame) -> DataFrame:
    """Report each URL's fetch state, failures before the first success and number of distinct content versions."""
    sort_key = struct(*RESPONSE_ORDER)
    # Compare response bodies by SHA-256 to avoid shuffling them.
    successes = (
        responses.filter(is_successful_response("content"))
        .groupBy("url")
        .agg(
            F.min(sort_key).alias("first_good"),
            count_distinct(sha2("content", 256)).alias("versions"),
        )
    )
    url_stats = (
        join_details(responses, successes, ["url"], "left")
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            count_if(isnull("first_good") | (sort_key < col("first_good"))).alias(
                "failures_before"
            ),
            F.min("first_good.fetched_at").alias("first_good_at"),
            zeroifnull(F.max("versions")).alias("versions"),
        )
    )
    state_expr = "CASE failures_before WHEN attempts THEN 'needs_retry' WHEN 0 THEN 'first_try' ELSE 'recovered' END"
    return url_stats.selectExpr(
        "url",
        "attempts",
        "failures_before",
        "first_good_at",
        f"{state_expr} AS state",
        "versions",
    )


def with_load_order(files: DataFrame, **measures: Measure) -> DataFrame:
    """Add `date_range_start` and `load_order`: oldest period first, undated files last, ties broken by name."""
    sortable = with_filename_period(files).selectExpr(
        *files.columns, "date_range_start", "date_range_start IS NULL AS undated"
    )
    sort_columns = ["undated", "date_range_start", "file_name"]
    return with_row_number(
        materialize(sortable), [], sort_columns, "load_order", **measures
    ).drop("undated")


def load_report(extracted_rows: DataFrame) -> DataFrame:
    """Count each file's rows read, dropped as invalid, ignored as duplicates and added, with a running total in load order."""
    # Rows without a number are partitioned by page. Sorting within a block makes duplicates adjacent.
    sort_columns = ["application_number", *POSITION_COLUMNS]
    block_window = Window.partitionBy("file_name", BLOCK).orderBy(*sort_columns)
    distinct_rows = (
        Blocks(extracted_rows.select("file_name"))
        .deal(
            with_application_number(extracted_rows),
            ["file_name"],
            by=coalesce("application_number", "page_no"),
        )
        .withColumn("before", lag(struct(*sort_columns)).over(block_window))
        .filter(~struct(*sort_columns).eqNullSafe(col("before")))
    )
    file_counts = distinct_rows.groupBy("file_name").agg(
        count("*").alias("rows_read"),
        count("application_number").alias("rows_valid"),
        count(nullif("application_number", "before.application_number")).alias(
            "rows_added"
        ),
    )
    return with_load_order(
        file_counts, added_before=(F.sum, col("rows_added"))
    ).selectExpr(
        "file_name",
        "date_range_start",
        "load_order",
        "rows_read",
        "rows_read - rows_valid AS rows_dropped",
        "rows_valid - rows_added AS rows_ignored",
        "rows_added",
        "coalesce(added_before, 0) + rows_added AS running_total",
    )


def get_file_states(
    pages: DataFrame,
    downloaded_files: DataFrame,
    extracted_rows: DataFrame,
    documents: DataFrame,
    register: DataFrame,
) -> DataFrame:
    """Flag the pipeline stages each file appears in and derive a `state` showing where processing stopped."""
    stages = {
        "linked": extract_page_links(pages),
        "held": filter_pdf_files(downloaded_files),
        "extracted": extracted_rows.select("file_name").union(
            documents.filter("error_text IS NULL").select("file_name")
        ),
        "loaded": register.selectExpr("source_file AS file_name"),
    }
    file_stages = reduce(
        DataFrame.union,
        (
            stage_df.select("file_name", lit(stage).alias("stage"))
            for stage, stage_df in stages.items()
        ),
    )
    state_expr = """CASE
        WHEN loaded AND held THEN 'ok'
        WHEN loaded THEN 'source_lost'
        WHEN extracted THEN 'not_loaded'
        WHEN held THEN 'not_extracted'
        ELSE 'not_downloaded' END"""
    stage_flags = file_stages.groupBy("file_name").agg(
        *(bool_or(col("stage") == stage).alias(stage) for stage in stages)
    )
    return stage_flags.withColumn("state", expr(state_expr))


def compute_monthly_lags(
    register: DataFrame, downloaded_files: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Summarize download lag in days and load lag in seconds, grouped by the month each file's period ends."""
    loaded_files = register.groupBy(col("source_file").alias("file_name")).agg(
        F.max("date_range_end").alias("period_end"),
        F.min("processed_date").alias("loaded_at"),
    )
    lags = materialize(
        loaded_files.filter("period_end IS NOT NULL")
        .join(downloaded_files, "file_name")
        .select(
            month_start("period_end").alias("month_start"),
            datediff(col("modified_at").cast("date"), "period_end").alias("days"),
            seconds_between(col("modified_at"), col("loaded_at")).alias("seconds"),
            "file_name",
        )
    )
    # `days` has low cardinality, so its exact percentiles fit in an aggregate. `seconds` must be ranked instead.
    monthly_stats = lags.groupBy("month_start").agg(
        count("*").alias("files"),
        expr(
            "int(percentile_disc(0.5) WITHIN GROUP (ORDER BY days)) AS median_download_days"
        ),
        expr(
            "int(percentile_disc(0.95) WITHIN GROUP (ORDER BY days)) AS p95_download_days"
        ),
        count_if(col("days") > late_after_days).alias("late_files"),
        expr("(count(*) + 1) DIV 2 AS place"),
    )
    ranked = with_row_number(lags, ["month_start"], ["seconds", "file_name"], "place")
    return ranked.join(monthly_stats, ["month_start", "place"]).selectExpr(
        "month_start",
        "files",
        "median_download_days",
        "p95_download_days",
        "double(seconds) AS median_load_seconds",
        "late_files",
    )
