"""Extract decision list links from fetched listing pages and derive file and publisher metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    expr,
    inline,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from registerflow.functions.evaluation import evaluate_once
from registerflow.functions.markup import (
    extract_container_hrefs,
    extract_container_outline,
)
from registerflow.functions.urls import base_name, join_url, remove_dot_segments
from registerflow.operators.joins import join_details, semi_join, anti_join
from registerflow.operators.ordering import first_per_key, with_preceding_aggregates
from registerflow.sources.scratch import materialize

# CSS class of the element that contains the decision list links, and the lists' file extension.
CONTAINER_CLASS = "rich_text__summary"
LIST_SUFFIX = ".pdf"

# Result codes of the download step.
NEW_FILES_CODE = 0
ERROR_CODE = 1
NOTHING_NEW_CODE = 2

PAGE_ORDER = ["fetched_at", "page_id"]
LINK_ORDER = [*PAGE_ORDER, "pos"]


def is_successful_response(body_column: str) -> Column:
    """Check whether a response has an HTTP status below 400 and a non-null body. Never evaluates to null."""
    return expr(
        f"http_status IS NOT NULL AND http_status < 400 AND {body_column} IS NOT NULL"
    )


def extract_hrefs(
    pages: DataFrame, container_class: str = CONTAINER_CLASS, suffix: str = LIST_SUFFIX
) -> DataFrame:
    """Replace each fetch's status and body with `hrefs`: its decision list links in document order, or null if it failed."""
    html = when(is_successful_response("html"), col("html"))
    hrefs = F.filter(
        extract_container_hrefs(col("outline")), lambda href: href.endswith(suffix)
    )
    pages_with_outline = pages.withColumn(
        "outline", extract_container_outline(html, container_class)
    )
    return pages_with_outline.withColumn("hrefs", evaluate_once(hrefs)).drop(
        "http_status", "html", "outline"
    )


def explode_links(fetches: DataFrame) -> DataFrame:
    """Explode the output of `extract_hrefs` into one row per link, with a 1-based `pos`, `href` and `file_name`."""
    links = fetches.select("*", posexplode("hrefs").alias("pos", "href")).drop("hrefs")
    return links.withColumns({"pos": expr("pos + 1L"), "file_name": base_name("href")})


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return one row per decision list link on each successfully fetched page, including duplicates."""
    return explode_links(extract_hrefs(pages.filter(is_successful_response("html"))))


def with_absolute_url(links: DataFrame) -> DataFrame:
    """Add `abs_url`. URL resolution dominates the cost of processing a link, so callers should filter first."""
    resolved_links = links.withColumn("abs_url", join_url(col("url"), col("href")))
    return resolved_links.withColumn(
        "abs_url", evaluate_once(remove_dot_segments(col("abs_url")))
    )


def find_new_links(links: DataFrame, downloaded_files: DataFrame) -> DataFrame:
    """Return the first link to each file name not yet downloaded. Later links to that name are never followed."""
    return first_per_key(
        anti_join(links, downloaded_files, ["file_name"], unique=True),
        ["file_name"],
        LINK_ORDER,
    )


def get_file_publishers(pages: DataFrame) -> DataFrame:
    """Map each linked `source_file` to its `publisher`, the URL of the first page that linked to it."""
    links = extract_page_links(pages).selectExpr(
        "file_name AS source_file", "url AS publisher", *PAGE_ORDER
    )
    return first_per_key(links, ["source_file"], PAGE_ORDER).select(
        "source_file", "publisher"
    )


def compute_fetch_outcomes(pages: DataFrame, downloaded_files: DataFrame) -> DataFrame:
    """Compute each fetch's link count, number of newly discovered files and outcome."""
    fetches = materialize(extract_hrefs(pages))
    links = explode_links(fetches).select("file_name", *LINK_ORDER)
    new_counts = (
        find_new_links(links, downloaded_files)
        .groupBy("page_id")
        .agg(count("*").alias("new_count"))
    )
    link_counts = fetches.select(
        "page_id", "url", array_size("hrefs").cast("bigint").alias("link_count")
    )
    result_expr = f"""CASE
        WHEN link_count IS NULL THEN ('error' AS outcome, {ERROR_CODE} AS result_code)
        WHEN link_count = 0 THEN ('no_links' AS outcome, NULL AS result_code)
        WHEN new_count IS NULL THEN ('nothing_new' AS outcome, {NOTHING_NEW_CODE} AS result_code)
        ELSE ('new_files' AS outcome, {NEW_FILES_CODE} AS result_code) END"""
    return (
        link_counts.join(new_counts, "page_id", "left")
        .withColumn("result", expr(result_expr))
        .select("page_id", "url", "link_count", "new_count", "result.*")
        .fillna(0, ["link_count", "new_count"])
    )


def find_shadowed_urls(pages: DataFrame) -> DataFrame:
    """Find URLs that are never downloaded because an earlier URL has the same file name."""
    links = explode_links(materialize(extract_hrefs(pages)))
    # Most file names have a single distinct (url, href) pair and can skip URL resolution.
    variant_counts = (
        links.select("file_name", "url", "href").distinct().groupBy("file_name").count()
    )
    ambiguous_links = semi_join(
        links,
        materialize(variant_counts.filter("count > 1")),
        ["file_name"],
        unique=True,
    )
    # Count a page once per resolved URL, even if it has repeated or differently written hrefs for it.
    page_urls = (
        with_absolute_url(ambiguous_links)
        .groupBy("file_name", "abs_url", *PAGE_ORDER)
        .agg(F.min("pos").alias("pos"))
    )
    url_stats = materialize(
        page_urls.groupBy("file_name", "abs_url").agg(
            F.min(struct(*LINK_ORDER)).alias("first_link"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("page_count"),
        )
    )
    first_urls = url_stats.groupBy("file_name").agg(
        min_by("abs_url", "first_link").alias("kept_url")
    )
    return (
        join_details(url_stats, first_urls, ["file_name"])
        .filter("abs_url != kept_url")
        .withColumn("first_seen", col("first_link.fetched_at"))
        .select(
            "file_name", "abs_url", "kept_url", "first_seen", "last_seen", "page_count"
        )
    )


def diff_page_links(pages: DataFrame) -> DataFrame:
    """Return the file names each fetch added or removed relative to the page's previous fetch that had links."""
    file_names = array_distinct(transform("hrefs", base_name))
    fetches = materialize(
        extract_hrefs(pages)
        .filter("size(hrefs) > 0")
        .select("url", *PAGE_ORDER, file_names.alias("names"))
    )
    predecessors = with_preceding_aggregates(
        fetches.drop("names"),
        ["url"],
        PAGE_ORDER,
        previous=(F.max, struct(*PAGE_ORDER)),
    ).selectExpr("page_id", "previous.page_id AS previous_id")
    previous_fetches = predecessors.join(
        fetches.selectExpr("page_id AS previous_id", "names AS names_before"),
        "previous_id",
    )
    changes_expr = """concat(
        transform(array_except(names, names_before), name -> (name AS file_name, 'added' AS change)),
        transform(array_except(names_before, names), name -> (name AS file_name, 'removed' AS change)))"""
    return (
        fetches.join(previous_fetches, "page_id", "left")
        .withColumn("names_before", coalesce("names_before", array()))
        .select("page_id", "url", "fetched_at", inline(expr(changes_expr)))
        .select("page_id", "file_name", "url", "fetched_at", "change")
    )
