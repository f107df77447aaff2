"""Detect request bursts per visitor with sliding windows over the search request stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    unix_seconds,
    window,
)

from registerflow.functions.dates import to_instant, to_utc
from registerflow.operators.search import classify_requests
from registerflow.sources.warehouse import Warehouse, exists
from registerflow.streaming.backlog import ROWS_PER_TASK, iter_pending_slices
from registerflow.streaming.runner import run_available_now, checkpoint_path
from registerflow.streaming.state import (
    large_state_settings,
    pin_parameters,
    with_external_watermark,
)

WINDOW_MINUTES, STEP_MINUTES, THRESHOLD = 5, 1, 20
# Requests that take longer than this to reach the log are dropped.
MAX_LOG_DELAY = "INTERVAL 1 HOUR"
BURSTS_SCHEMA = "visitor_id BIGINT, window_start TIMESTAMP_NTZ, requests BIGINT, distinct_numbers BIGINT"
SPANS_SCHEMA = "visitor_id BIGINT, span BIGINT, log_rows BIGINT, is_open BOOLEAN"


def track_bursts(
    warehouse: Warehouse,
    requests: DataFrame,
    window_minutes: int = WINDOW_MINUTES,
    step_minutes: int = STEP_MINUTES,
    threshold: int = THRESHOLD,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Upsert windows with at least `threshold` requests from one visitor into `search_bursts` and return the table.

    A burst is inserted by the batch in which it reaches the threshold, and later batches update its counts.
    No alerts are sent. Pending requests are processed in `logged_at` order, in batches of about `rows_per_task`
    rows per task. Requests in a later call must not have been logged before those already processed.
    """
    pin_parameters(
        warehouse,
        "search_bursts",
        length=window_minutes,
        step=step_minutes,
        threshold=threshold,
    )
    table = warehouse.table("search_bursts", BURSTS_SCHEMA, arranged_by="window_start")

    def apply_batch(updates: DataFrame) -> None:
        table.upsert(updates, ["window_start", "visitor_id"])

    spark = warehouse.spark
    spans = warehouse.table("search_burst_spans", SPANS_SCHEMA)
    # A checkpoint created without the span filter may hold state for any visitor, so its input must stay unfiltered.
    use_spans = spans.exists() or not exists(
        spark, checkpoint_path(warehouse, "search_bursts")
    )
    for slice_path in iter_pending_slices(
        warehouse, "search_bursts", requests, "logged_at", rows_per_task
    ):
        if use_spans and spans.notes().get("slice") != slice_path:
            pending = spark.read.schema(requests.schema).parquet(slice_path)
            spans.overwrite(
                find_candidate_spans(pending, spans.read(), window_minutes, threshold),
                slice=slice_path,
            )
        stream = spark.readStream.schema(requests.schema).parquet(slice_path)
        counts = count_requests_per_window(
            stream, window_minutes, step_minutes, spans.read() if use_spans else None
        )
        bursts = counts.filter(col("requests") >= threshold)
        run_available_now(
            warehouse,
            "search_bursts",
            bursts,
            apply_batch,
            "update",
            large_state_settings(spark),
        )
    return table.read()


def find_candidate_spans(
    requests: DataFrame, previous_spans: DataFrame, window_minutes: int, threshold: int
) -> DataFrame:
    """Return each visitor's spans that may contain a burst, given a slice of `requests` and the previous slice's spans.

    Time is bucketed into slots of one window length. A span covers a slot and its predecessor, so every window fits
    in a span. A span is a candidate if it has at least `threshold` log rows or can still receive requests (`is_open`).
    """
    watermark_slot = requests.agg(
        F.max(_slot_index(expr(f"logged_at - {MAX_LOG_DELAY}"), window_minutes))
    ).first()[0]
    slot = _slot_index(col("requested_at"), window_minutes)
    return (
        _filter_on_time_requests(requests)
        .select(
            "visitor_id",
            explode(array(slot, slot + 1)).alias("span"),
            lit(1).alias("log_rows"),
        )
        .union(previous_spans.filter("is_open").drop("is_open"))
        .groupBy("visitor_id", "span")
        .agg(F.sum("log_rows").alias("log_rows"))
        .withColumn("is_open", coalesce(col("span") >= lit(watermark_slot), lit(True)))
        .filter(col("is_open") | (col("log_rows") >= threshold))
    )


def count_requests_per_window(
    requests: DataFrame,
    window_minutes: int,
    step_minutes: int,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return an update-mode stream of distinct request and application number counts per known visitor and window.

    Each request is unpivoted into two rows per window, one for its ID and one for its application number, which
    are deduplicated and counted. This avoids storing sets in state and spreads a hot key such as a crawler
    across all tasks, so only partial counts are shuffled to a single task.

    The watermark lags `logged_at` by `MAX_LOG_DELAY`. Deduplication and aggregation state is evicted
    once the watermark passes the end of its window, after which no request can enter that window.

    If `spans` from `find_candidate_spans` is given, only requests within them are counted. This keeps most of
    a backlog out of the state store, and only undercounts windows that can never reach the threshold.
    """
    on_time = _filter_on_time_requests(requests)
    if spans is not None:
        slots = spans.selectExpr("visitor_id", "explode(array(span - 1, span)) AS slot")
        on_time = on_time.withColumn(
            "slot", _slot_index(col("requested_at"), window_minutes)
        )
        on_time = on_time.join(slots, ["visitor_id", "slot"], "left_semi")
    events = classify_requests(on_time).select(
        to_instant(col("requested_at")).alias("asked_at"),
        "visitor_id",
        "request_id",
        "application_number",
    )
    watermark_source = requests.select(
        to_instant(expr(f"logged_at - {MAX_LOG_DELAY}")).alias("asked_at")
    )
    return (
        with_external_watermark(events, watermark_source)
        .select(
            "*",
            window("asked_at", f"{window_minutes} minutes", f"{step_minutes} minutes"),
        )
        .selectExpr(
            "window",
            "visitor_id",
            "stack(2, true, request_id, false, application_number) AS (is_id, mark)",
        )
        .filter("mark IS NOT NULL")
        .dropDuplicates()
        .groupBy("window", "visitor_id")
        .agg(
            count_if("is_id").alias("requests"),
            expr("count_if(NOT is_id) AS distinct_numbers"),
        )
        .select(
            "visitor_id",
            to_utc(col("window.start")).alias("window_start"),
            "requests",
            "distinct_numbers",
        )
    )


def _filter_on_time_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(
        f"visitor_id IS NOT NULL AND logged_at <= requested_at + {MAX_LOG_DELAY}"
    )


def _slot_index(timestamp: Column, window_minutes: int) -> Column:
    return floor(unix_seconds(to_instant(timestamp)) / (60 * window_minutes))
