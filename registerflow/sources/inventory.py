"""Warehouse metadata as DataFrames: table versions, the data files they reference, and the files in storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    regexp_replace,
    split,
    struct,
    substring_index,
    url_decode,
)

from registerflow.functions.dates import to_utc
from registerflow.operators.joins import join_details
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import REGISTER_TABLE, Warehouse

# Matches the output folders of table writes. Excludes anything else, such as a download named "data".
_DATA_FILE_PATTERN = "^[^/]+/data/[0-9a-f]{32}/"
_VERSION_SCHEMA = "version BIGINT, files ARRAY<STRING>, folder STRING, notes STRUCT<register_version: BIGINT>"


def build_inventory(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a warehouse's `table_versions`, `version_files` and `data_files`. File ids are warehouse-relative paths.

    An export version references all files in its folder. A table derived from the register needs the files of
    its source register version to update incrementally, so its own version references those too.
    """
    spark = warehouse.spark
    scanned_files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(warehouse.path("*/data"))
    )
    data_files_df = materialize(
        scanned_files_df.select(
            _relative_path_prefix(warehouse, "path").alias("file_id"),
            "path",
            col("length").alias("size_bytes"),
            to_utc("modificationTime").alias("modified_at"),
        ).filter(col("file_id").rlike(_DATA_FILE_PATTERN))
    )
    table_name = url_decode(
        regexp_replace(
            _relative_path_prefix(warehouse, "_metadata.file_path", 1), r"\+", "%2B"
        )
    )
    versions_df = materialize(
        spark.read.json(
            warehouse.path("*/versions/*.json"), _VERSION_SCHEMA, mode="FAILFAST"
        )
        .select(
            "*",
            table_name.alias("table_name"),
            to_utc("_metadata.file_modification_time").alias("committed_at"),
        )
        .withColumn("version_id", struct("table_name", "version"))
    )

    manifest_df = versions_df.withColumn("file", explode("files"))
    manifest_df = manifest_df.selectExpr(
        "version_id", "table_name || '/' || file AS file_id"
    )
    folders_df = versions_df.selectExpr(
        "version_id", "table_name || '/' || folder AS folder"
    ).dropna()
    export_files_df = join_details(
        data_files_df.withColumn("folder", substring_index("file_id", "/", 3)),
        folders_df,
        ["folder"],
    )
    derived_versions_df = versions_df.filter(
        "notes.register_version IS NOT NULL"
    ).selectExpr(
        "version_id",
        f"('{REGISTER_TABLE}' AS table_name, notes.register_version AS version) AS followed",
    )
    upstream_files_df = join_details(
        manifest_df.withColumnRenamed("version_id", "followed"),
        derived_versions_df,
        ["followed"],
    )
    version_files_df = manifest_df.union(
        export_files_df.select(*manifest_df.columns)
    ).union(upstream_files_df.select(*manifest_df.columns))
    return (
        versions_df.select("version_id", "table_name", "committed_at"),
        version_files_df,
        data_files_df,
    )


def _relative_path_prefix(
    warehouse: Warehouse, path_col: str, depth: int = 1 << 16
) -> Column:
    """Return the first `depth` segments of a path relative to the warehouse root."""
    segments = F.filter(split(path_col, "/"), lambda segment: segment != "")
    return array_join(
        F.slice(
            segments,
            len([segment for segment in warehouse.root.split("/") if segment]) + 1,
            depth,
        ),
        "/",
    )
