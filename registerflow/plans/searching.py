"""Queries for register lookups and search analytics."""

from pyspark.sql import DataFrame, SparkSession

from registerflow.jobs import index
from registerflow.jobs.publish import publish_responses
from registerflow.operators import inexact_search, quality, search, sessions
from registerflow.plans.inputs import read_register, read_requests_and_register
from registerflow.sources.tables import read_table
from registerflow.sources.warehouse import Warehouse

# The example number that publishers print in their lists.
SAMPLE_APPLICATION_NUMBER = 20481357


def normalize_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each search request's input and parse its application number."""
    classified = search.classify_requests(
        read_table(spark, data_dir, "search_requests")
    )
    return classified.select("request_id", "status", "application_number").distinct()


def lookup_one(
    spark: SparkSession,
    data_dir: str,
    application_number: int = SAMPLE_APPLICATION_NUMBER,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return all listings for one application number, using the warehouse index if it is up to date."""
    register = read_register(spark, data_dir, warehouse_dir)
    if warehouse_dir:
        register = index.prune_by_application_number(
            Warehouse(spark, warehouse_dir), register, application_number
        )
    return search.lookup_listings(register, application_number)


def index_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the register range-partitioned by number for `lookup_one`. Return each row with its file's range."""
    return index.build_index(
        Warehouse(spark, warehouse_dir), read_register(spark, data_dir, warehouse_dir)
    )


def search_responses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export a JSON response for each request, containing all matching listings or a failure message."""
    return publish_responses(
        Warehouse(spark, warehouse_dir),
        *read_requests_and_register(spark, data_dir, warehouse_dir)
    )


def search_result_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Paginate each requested number's listings, 20 per page, to bound page size for frequently listed numbers."""
    return search.paginate_results(
        *read_requests_and_register(spark, data_dir, warehouse_dir)
    )


def lookup_partial(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the listed numbers containing each searched digit sequence and return the first ten matches."""
    return inexact_search.find_partial_matches(
        *read_requests_and_register(spark, data_dir, warehouse_dir)
    )


def lookup_fuzzy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """For each requested number with no exact match, find listed numbers that differ by a single typo."""
    return inexact_search.find_typo_matches(
        *read_requests_and_register(spark, data_dir, warehouse_dir)
    )


def lookup_as_of(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each search's results as of its request time, and the wait time for numbers listed later."""
    return search.get_point_in_time_responses(
        *read_requests_and_register(spark, data_dir, warehouse_dir)
    )


def most_wanted_numbers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each month's top 20 searched numbers missing from the register, ranked by visitor count."""
    return search.get_top_unlisted_numbers(
        *read_requests_and_register(spark, data_dir, warehouse_dir)
    )


def search_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pause_minutes: int = 30,
    scraping_series: int = 10,
) -> DataFrame:
    """Sessionize search requests, summarize their results and flag sessions that enumerate consecutive numbers."""
    return sessions.sessionize_requests(
        *read_requests_and_register(spark, data_dir, warehouse_dir),
        pause_minutes,
        scraping_series
    )


def decision_display(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit how the search page displays each stored decision, flagging those incorrectly shown as refused."""
    return quality.audit_displayed_decisions(
        read_register(spark, data_dir, warehouse_dir)
    )
