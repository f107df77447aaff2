"""A copy of the register, range-partitioned by application number so that lookups can prune files."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from registerflow.operators.joins import join_details
from registerflow.sources.pruning import bloom_filter_options
from registerflow.sources.tables import LISTING_COLUMNS
from registerflow.sources.warehouse import Warehouse

INDEX_TABLE = "register_index"
# Cap each file at this many rows or roughly an eighth of the register, whichever is smaller.
ROWS_PER_FILE = 10_000_000
MIN_FILES = 8
ROW_HEADROOM = 1000

_RANGES_SCHEMA = "data_file STRING, first_number BIGINT, last_number BIGINT"


def build_index(warehouse: Warehouse, register_df: DataFrame) -> DataFrame:
    """Rebuild the index and return its rows, each with its `data_file` and that file's application number range.

    The sort uses `id` as a tiebreaker, so a heavily skewed application number can span multiple files.
    """
    listings_df = register_df.select("id", *LISTING_COLUMNS, "processed_date")
    rows_per_file = min(ROWS_PER_FILE, register_df.count() // MIN_FILES + ROW_HEADROOM)

    def write_index(folder: str) -> DataFrame:
        writer = listings_df.orderBy("application_number", "id").write.options(
            **bloom_filter_options("application_number")
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/rows")
        index_df = warehouse.spark.read.schema(listings_df.schema).parquet(
            f"{folder}/rows"
        )
        index_df = index_df.withColumn("data_file", col("_metadata.file_name"))
        ranges_df = index_df.groupBy("data_file").agg(
            F.min("application_number").alias("first_number"),
            F.max("application_number").alias("last_number"),
        )
        ranges_df.write.parquet(f"{folder}/ranges")
        return join_details(
            index_df, _read_file_ranges(warehouse, folder), ["data_file"]
        )

    return warehouse.export(
        INDEX_TABLE, write_index, source=_register_fingerprint(register_df)
    )


def prune_by_application_number(
    warehouse: Warehouse, register_df: DataFrame, application_number: int
) -> DataFrame:
    """Read the index files whose range contains the number. Return `register_df` if the index is missing or stale."""
    if warehouse.export_notes(INDEX_TABLE) != {
        "source": _register_fingerprint(register_df)
    }:
        return register_df
    folder = warehouse.export_folder(INDEX_TABLE)
    in_range = lit(application_number).between(col("first_number"), col("last_number"))
    file_paths = [
        f"{folder}/rows/{row.data_file}"
        for row in _read_file_ranges(warehouse, folder).filter(in_range).collect()
    ]
    return warehouse.spark.read.schema(register_df.schema).parquet(*file_paths)


def _read_file_ranges(warehouse: Warehouse, folder: str) -> DataFrame:
    return warehouse.spark.read.schema(_RANGES_SCHEMA).parquet(f"{folder}/ranges")


def _register_fingerprint(register_df: DataFrame) -> str:
    """Hash the register's input file paths. Data files are immutable, so their paths identify a snapshot."""
    return hashlib.sha256(
        "\n".join(sorted(register_df.inputFiles())).encode()
    ).hexdigest()
