"""Input readers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from registerflow.operators.harvest import get_file_publishers
from registerflow.sources.registers import read_served_listings
from registerflow.sources.tables import read_table
from registerflow.sources.warehouse import REGISTER_TABLE, Warehouse, exists


def read_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all listings in the warehouse. The register in `data_dir` seeds the shared register and is the fallback."""
    if warehouse_dir:
        seed_register = (
            read_register(spark, data_dir)
            if exists(spark, f"{data_dir}/{REGISTER_TABLE}.parquet")
            else None
        )
        if (
            served_listings := read_served_listings(
                Warehouse(spark, warehouse_dir), seed_register
            )
        ) is not None:
            return served_listings
    return read_table(spark, data_dir, REGISTER_TABLE)


def read_register_and_publishers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the register and the mapping of linked files to publishers."""
    return read_register(spark, data_dir, warehouse_dir), get_file_publishers(
        read_table(spark, data_dir, "listing_pages")
    )


def read_requests_and_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the search request log and the register."""
    return read_table(spark, data_dir, "search_requests"), read_register(
        spark, data_dir, warehouse_dir
    )


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open a warehouse seeded with a copy of the register in `data_dir`. The source is never modified."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.register(initial=read_register(spark, data_dir))
    return warehouse
