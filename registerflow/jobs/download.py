"""Save fetched decision lists to the download folder."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from registerflow.functions.dates import utc_now
from registerflow.functions.urls import base_name
from registerflow.operators.files import get_first_successful_content
from registerflow.operators.harvest import (
    is_successful_response,
    find_new_links,
    extract_page_links,
    with_absolute_url,
)
from registerflow.operators.joins import semi_join
from registerflow.session import task_count
from registerflow.sources.folders import create_folder, create_subfolder, save_files
from registerflow.sources.scratch import materialize
from registerflow.sources.tables import SCHEMAS
from registerflow.sources.warehouse import Table, Warehouse

DOWNLOADS_DIR = "downloads"
MIRROR_DIR = "mirrored_folders"


def manifest_table(warehouse: Warehouse) -> Table:
    """Return the manifest of downloaded files. A file is recorded only after it is fully written."""
    return warehouse.table("held_files", SCHEMAS["held_files"])


def download(
    warehouse: Warehouse,
    pages_df: DataFrame,
    responses_df: DataFrame,
    existing_files_df: DataFrame,
) -> DataFrame:
    """Save linked files not in `existing_files_df` or the manifest, and return one status row per new file name.

    Each file uses the URL of its first link and the content of that URL's earliest successful response.
    The status is 'saved', 'failed' or 'no_response'; a failure does not affect other files.
    """
    known_files_df = existing_files_df.unionByName(manifest_table(warehouse).read())
    new_links_df = materialize(
        with_absolute_url(
            find_new_links(extract_page_links(pages_df), known_files_df)
        ).select("file_name", "page_id", "abs_url")
    )
    matched_responses_df = semi_join(
        responses_df.withColumnRenamed("url", "abs_url"), new_links_df, ["abs_url"]
    )
    bodies_df = get_first_successful_content(
        matched_responses_df, "abs_url"
    ).withColumn("answered", lit(True))
    # Force a sort-merge join: bodies are far larger in memory than on disk, so Spark could wrongly broadcast them.
    files_df = new_links_df.join(bodies_df.hint("merge"), "abs_url", "left")
    results_df = _save_downloads(
        warehouse,
        files_df.select("file_name", "page_id", "abs_url", "answered", "content"),
    )

    saved_df = results_df.filter("sha256 IS NOT NULL").select(
        "file_name", "size_bytes", utc_now().alias("modified_at")
    )
    manifest_table(warehouse).insert_missing(
        existing_files_df.unionByName(saved_df), ["file_name"]
    )
    status_expr = "CASE WHEN sha256 IS NOT NULL THEN 'saved' WHEN answered THEN 'failed' ELSE 'no_response' END AS status"
    return results_df.selectExpr(
        "file_name", "page_id", "abs_url", status_expr, "size_bytes", "sha256"
    )


def unpack_responses(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Restore the download folder from archived responses, and return the `folder` and `file_name` of each file.

    Files are named after the URL's base name, keeping the earliest successful response for each name.
    """
    successful_df = responses_df.filter(is_successful_response("content")).withColumn(
        "file_name", base_name("url")
    )
    bodies_df = get_first_successful_content(successful_df, "file_name").repartition(
        task_count(warehouse.spark), "file_name"
    )
    return _save_downloads(warehouse, bodies_df).select("folder", "file_name")


def mirror_responses(warehouse: Warehouse, responses_df: DataFrame) -> str:
    """Mirror the publishers' folders from archived responses directly under one root, and return its path.

    Write one file per URL with a successful response, using the earliest successful body. The folder
    name is derived from the full URL prefix before the file name.
    """
    root = warehouse.path(MIRROR_DIR)

    @arrow_udf("string")
    def create_mirror_folders(url_prefixes: pa.Array) -> pa.Array:
        encoded = url_prefixes.dictionary_encode()
        return pa.array(
            [create_subfolder(root, name) for name in encoded.dictionary.to_pylist()]
        ).take(encoded.indices)

    bodies_df = get_first_successful_content(
        responses_df.filter(is_successful_response("content")), "url"
    )
    files_df = bodies_df.repartition(task_count(warehouse.spark), "url").withColumn(
        "file_name", base_name("url")
    )
    folder_col = create_mirror_folders(
        expr("left(url, length(url) - length(file_name))")
    ).alias("folder")
    save_files(files_df.select(folder_col, "file_name", "content")).write.format(
        "noop"
    ).mode("append").save()
    return root


def _save_downloads(warehouse: Warehouse, files_df: DataFrame) -> DataFrame:
    create_folder(warehouse.path(DOWNLOADS_DIR))
    return materialize(
        save_files(files_df.withColumn("folder", lit(warehouse.path(DOWNLOADS_DIR))))
    )
