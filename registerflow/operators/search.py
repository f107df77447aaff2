"""Search the register by application number, for a single lookup or a batch of logged requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    isnotnull,
    isnull,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from registerflow.functions.dates import truncate_to_hour, month_start, seconds_between
from registerflow.functions.display import failure_message, format_period_label
from registerflow.functions.evaluation import evaluate_once
from registerflow.functions.text import ascii_digits, strip
from registerflow.operators.joins import join_details, salted_join, semi_join
from registerflow.operators.ordering import with_preceding_aggregates, with_row_number
from registerflow.sources.scratch import materialize

NUMBER_KEY = ["application_number"]


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add `status` and `application_number`, with the stripped text as `typed` and its ASCII form as `digits`.

    The status is 'empty', 'non_numeric', 'invalid' (too large for a BIGINT) or 'ok'. Only 'ok' has a number.
    """
    status_expr = """CASE
        WHEN application_number IS NOT NULL THEN 'ok'
        WHEN digits IS NOT NULL THEN 'invalid'
        WHEN typed != '' THEN 'non_numeric'
        ELSE 'empty' END"""
    raw_text = col("app_number")
    return (
        requests.withColumn("digits", evaluate_once(ascii_digits(raw_text)))
        .withColumn(
            "application_number", evaluate_once(expr("try_cast(digits AS BIGINT)"))
        )
        .withColumn(
            "typed",
            when(raw_text == col("digits"), raw_text).otherwise(strip(raw_text)),
        )
        .withColumn("status", expr(status_expr))
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the classified requests with status 'ok'. Duplicate log rows are preserved."""
    return classify_requests(requests).filter("application_number IS NOT NULL")


def lookup_listings(register: DataFrame, application_number: int) -> DataFrame:
    """Return all listings for one application number. The filter is pushed down to the Parquet scan."""
    return register.filter(col("application_number") == application_number).select(
        "source_file",
        "application_number",
        "decision",
        format_period_label().alias("week"),
        "processed_date",
    )


def build_responses(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Build one response per request: all matching listings, oldest period first, or a failure message.

    Listings are collected once per distinct requested number. The resulting array must fit in a single
    row; `paginate_results` and `build_response_rows` return the same listings without that limit.
    """
    message = failure_message(col("status"), col("typed"))
    unique_requests = materialize(
        classify_requests(requests)
        .select("request_id", *NUMBER_KEY, "status", "typed")
        .distinct()
    )
    sortable_entry = struct(
        isnull("date_range_start"), "date_range_start", "source_file", _result_entry()
    )
    results_by_number = (
        semi_join(register, unique_requests, NUMBER_KEY)
        .groupBy(*NUMBER_KEY)
        .agg(sort_array(collect_list(sortable_entry))["entry"].alias("results"))
    )
    return salted_join(
        unique_requests, results_by_number, *NUMBER_KEY, weight=size("results")
    ).select(
        "request_id",
        isnotnull("results").alias("success"),
        when(isnull("results"), message).alias("message"),
        expr("coalesce(array_size(results), 0L) AS result_count"),
        expr("coalesce(results, array()) AS results"),
    )


def paginate_results(
    requests: DataFrame, register: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return the `build_responses` results for each requested number in numbered pages of `page_size` listings."""
    listings = materialize(
        semi_join(register, filter_valid_requests(requests), NUMBER_KEY)
    )
    order_by = ["undated", "date_range_start", "source_file", "id"]
    ranked = with_row_number(
        listings.withColumn("undated", isnull("date_range_start")),
        NUMBER_KEY,
        order_by,
        "place",
    )
    return ranked.groupBy(
        *NUMBER_KEY, expr(f"(place - 1) DIV {page_size} + 1 AS page")
    ).agg(
        sort_array(collect_list(struct("place", _result_entry())))["entry"].alias(
            "results"
        )
    )


def _result_entry() -> Column:
    return struct(
        *NUMBER_KEY,
        "decision",
        format_period_label().alias("week"),
        "source_file",
        "processed_date",
    ).alias("entry")


def build_response_rows(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Return the flat form of `build_responses`: a row per request and listing, or one status row if unmatched."""
    unique_requests = materialize(
        classify_requests(requests)
        .select("request_id", "status", *NUMBER_KEY)
        .distinct()
    )
    # Filter to the requested listings first to avoid shuffling the whole register for a small batch.
    return salted_join(
        unique_requests, semi_join(register, unique_requests, NUMBER_KEY), *NUMBER_KEY
    ).select(
        "request_id",
        "source_file",
        expr(
            "if(status != 'ok', status, if(source_file IS NULL, 'not_found', 'found')) AS status"
        ),
        "application_number",
        "decision",
        when(isnotnull("source_file"), format_period_label()).alias("week"),
    )


def get_point_in_time_responses(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Return each valid request's result as of its request time, with the wait if its number was not yet listed.

    Most requests precede a number's first listing or follow its last, so a per-number aggregate
    resolves them. Only those in between need an as-of lookup against the listing history.
    """
    unique_requests = materialize(
        filter_valid_requests(requests)
        .select("request_id", *NUMBER_KEY, "requested_at")
        .distinct()
    )
    listing_struct = struct("processed_date", "id", "decision")
    listing_stats = (
        semi_join(register, unique_requests, NUMBER_KEY)
        .groupBy(*NUMBER_KEY)
        .agg(
            F.min("processed_date").alias("first_listed"),
            count("*").alias("visible_count"),
            F.max(listing_struct).alias("latest"),
        )
    )
    enriched = materialize(salted_join(unique_requests, listing_stats, *NUMBER_KEY))
    needs_history = expr(
        "coalesce(requested_at >= first_listed AND requested_at < latest.processed_date, false)"
    )

    unresolved = enriched.filter(needs_history).drop("visible_count", "latest")
    listings = semi_join(register, unresolved, NUMBER_KEY).select(
        *NUMBER_KEY,
        col("processed_date").alias("requested_at"),
        "id",
        listing_struct.alias("listing"),
    )
    # A listing has a null request ID, so it sorts before a request with the same timestamp.
    timeline = with_preceding_aggregates(
        materialize(unresolved.unionByName(listings, allowMissingColumns=True)),
        NUMBER_KEY,
        ["requested_at", "request_id", "id"],
        visible_count=(F.sum, expr("if(listing IS NULL, 0, 1)")),
        latest=(F.max, col("listing")),
    )
    resolved = enriched.filter(~needs_history).union(
        timeline.filter("request_id IS NOT NULL").select(*enriched.columns)
    )

    is_listed = expr("requested_at >= first_listed")
    wait_seconds = floor(
        seconds_between(col("requested_at"), col("first_listed"))
    ).cast("bigint")
    return resolved.select(
        "request_id",
        "application_number",
        when(is_listed, "known")
        .when(~is_listed, "not_yet")
        .otherwise("never")
        .alias("state"),
        when(is_listed, col("visible_count")).otherwise(0).alias("visible_count"),
        when(is_listed, col("latest.decision")).alias("decision"),
        when(~is_listed, wait_seconds).alias("wait_seconds"),
    )


def get_top_unlisted_numbers(
    requests: DataFrame, register: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each month's `top_n` unlisted numbers by distinct visitors. These may indicate missing lists."""
    month = month_start(col("requested_at").cast("date")).alias("month_start")
    search_counts = (
        filter_valid_requests(requests)
        .select("request_id", "visitor_id", month, *NUMBER_KEY)
        .distinct()
        .groupBy("month_start", *NUMBER_KEY)
        .agg(
            count_distinct("visitor_id").alias("visitors"), count("*").alias("requests")
        )
    )
    # Spark applies the limit within each task before the shuffle, so even a high-volume month's partition is small.
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("visitors"), desc("requests"), *NUMBER_KEY
    )
    return (
        search_counts.join(
            register.select(*NUMBER_KEY).distinct().hint("merge"),
            NUMBER_KEY,
            "left_anti",
        )
        .select(
            "month_start",
            row_number().over(rank_window).alias("place"),
            *NUMBER_KEY,
            "visitors",
            "requests",
        )
        .filter(col("place") <= top_n)
    )


def compute_request_results(requests: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per request with its hour and `result`: 'late', 'malformed', 'found' or 'not_found'.

    A request is late if it was logged more than an hour after it was made.
    """
    classified = classify_requests(requests).select(
        "request_id",
        truncate_to_hour(col("requested_at")).alias("hour_start"),
        "visitor_id",
        "application_number",
        expr("logged_at > requested_at + INTERVAL 1 HOUR AS late"),
    )
    listed = (
        semi_join(register, filter_valid_requests(requests), NUMBER_KEY)
        .selectExpr(*NUMBER_KEY, "true AS listed")
        .distinct()
    )
    result_expr = """CASE
        WHEN late THEN 'late'
        WHEN application_number IS NULL THEN 'malformed'
        WHEN listed THEN 'found'
        ELSE 'not_found' END AS result"""
    return join_details(classified.distinct(), listed, NUMBER_KEY, "left").selectExpr(
        "request_id", "hour_start", "visitor_id", result_expr
    )


def compute_hourly_health(results: DataFrame) -> DataFrame:
    """Aggregate `compute_request_results` output by hour. Late requests count only toward `late_requests`."""

    def count_result(result: str) -> Column:
        return count_if(col("result") == result)

    return results.groupBy("hour_start").agg(
        expr("count_if(result != 'late') AS requests"),
        *(
            count_result(result).alias(result)
            for result in ("malformed", "found", "not_found")
        ),
        expr("count(DISTINCT if(result != 'late', visitor_id, NULL)) AS visitors"),
        count_result("late").alias("late_requests"),
    )
