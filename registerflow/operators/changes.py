"""Detect changes to the stored register from a new edition, a full rebuild or re-parsed file names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, exists, expr, isnull, lit

from registerflow.operators.blocks import BLOCK, Blocks
from registerflow.operators.joins import join_details, semi_join, split_by_bloom_filter
from registerflow.operators.ordering import last_per_key
from registerflow.operators.periods import parse_file_periods, with_period
from registerflow.operators.rows import (
    EDITION_ORDER,
    explode_document_rows,
    deduplicate_listings,
    parse_application_number,
)
from registerflow.session import temporary_settings
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import PERIOD_COLUMNS, REGISTER_KEY

# Lets tables that are co-partitioned on a subset of their join keys be joined without another shuffle.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
BLOCKED_LISTING_KEY = ["source_file", BLOCK, "application_number"]


def to_register_rows(listings: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the load timestamp to dated listings. `id` stays null until they are written to a register."""
    return listings.withColumns(
        {"id": lit(None).cast("long"), "processed_date": loaded_at}
    )


def is_usable_document() -> Column:
    """Check whether an extraction succeeded and contains a valid row, short-circuiting on the first match."""

    def table_has_valid_row(table: Column) -> Column:
        return exists(table, lambda cells: parse_application_number(cells).isNotNull())

    has_valid_row = exists("doc_pages", lambda page: exists(page, table_has_valid_row))
    return isnull("error_text") & coalesce(has_valid_row, lit(False))


def get_latest_editions(documents: DataFrame) -> DataFrame:
    """Return the `extracted_at` and `doc_id` of each file's latest usable document."""
    usable_documents = documents.filter(is_usable_document()).select(
        "file_name", *EDITION_ORDER
    )
    return last_per_key(usable_documents, ["file_name"], EDITION_ORDER)


def diff_editions(
    register: DataFrame, documents: DataFrame, editions: DataFrame, loaded_at: Column
) -> DataFrame:
    """Compare the files in `editions` with their stored rows in the register.

    Returns the target register row for each key, with an `action`:
    'inserted', 'updated', 'deleted' or 'unchanged'. Stored rows keep their id and period dates.
    Both sides are co-partitioned by block for the join. The result is materialized and stays clustered by file.
    """
    edition_files = editions.selectExpr("file_name AS source_file")
    edition_documents = documents.join(editions.select("doc_id"), "doc_id", "left_semi")
    stored_names, _ = split_by_bloom_filter(
        register.select("source_file"), edition_files, ["source_file"]
    )
    blocks = Blocks(
        stored_names.union(explode_document_rows(documents).select("file_name"))
    )
    listings = with_period(
        deduplicate_listings(
            explode_document_rows(edition_documents).drop(*EDITION_ORDER), blocks=blocks
        )
    )
    stored = blocks.deal(
        semi_join(register, edition_files, ["source_file"], screened=True)
    )
    action_expr = """CASE
        WHEN stored.decision IS NULL THEN 'inserted'
        WHEN edition.decision IS NULL THEN 'deleted'
        WHEN edition.decision != stored.decision THEN 'updated'
        ELSE 'unchanged' END AS action"""
    changes = (
        stored.alias("stored")
        .join(
            to_register_rows(listings, loaded_at).alias("edition"),
            BLOCKED_LISTING_KEY,
            "full",
        )
        .selectExpr(
            *REGISTER_KEY,
            "coalesce(edition.decision, stored.decision) AS decision",
            *(
                f"if(stored.decision IS NULL, edition.{name}, stored.{name}) AS {name}"
                for name in (*PERIOD_COLUMNS, "id")
            ),
            """if(edition.decision IS NULL OR edition.decision = stored.decision,
                stored.processed_date, edition.processed_date) AS processed_date""",
            action_expr,
        )
    )
    with temporary_settings(changes.sparkSession, COPARTITIONED_JOIN_CONF):
        return materialize(changes)


def summarize_rebuild_changes(
    register: DataFrame, extracted_rows: DataFrame
) -> DataFrame:
    """Count the listings per file that a rebuild from `extracted_rows` would insert, delete, update or leave unchanged."""
    blocks = Blocks(
        register.select("source_file").union(extracted_rows.select("file_name"))
    )
    stored = blocks.deal(register).selectExpr(
        *BLOCKED_LISTING_KEY, "decision AS stored"
    )
    rebuilt = deduplicate_listings(extracted_rows, blocks=blocks).selectExpr(
        *BLOCKED_LISTING_KEY, "decision AS rebuilt"
    )
    counts = (
        stored.join(rebuilt, BLOCKED_LISTING_KEY, "full")
        .groupBy("source_file")
        .agg(
            expr("count_if(stored IS NULL) AS rows_gained"),
            expr("count_if(rebuilt IS NULL) AS rows_lost"),
            expr("count_if(stored != rebuilt) AS rows_changed"),
            expr("count_if(stored = rebuilt) AS rows_same"),
        )
    )
    with temporary_settings(counts.sparkSession, COPARTITIONED_JOIN_CONF):
        return materialize(counts)


def find_period_corrections(register: DataFrame) -> DataFrame:
    """Return rows whose stored period differs from the one in their file name, adding `new_start` and `new_end`."""
    parsed_periods = (
        parse_file_periods(register, "source_file")
        .filter("date_range_end IS NOT NULL")
        .selectExpr(
            "source_file", "date_range_start AS new_start", "date_range_end AS new_end"
        )
    )
    return join_details(register, parsed_periods, ["source_file"]).filter(
        "date_range_start IS DISTINCT FROM new_start OR date_range_end IS DISTINCT FROM new_end"
    )
