"""A copy of the register partitioned by month, so that queries by period scan only the matching partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, date_format, lit

from registerflow.operators.joins import semi_join
from registerflow.sources.tables import PERIOD_COLUMNS, SCHEMAS
from registerflow.sources.warehouse import Warehouse

BY_PERIOD_TABLE = "register_by_period"
UNDATED_PARTITION = "undated"
ROWS_PER_FILE = 10_000_000


def partition_by_period(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Overwrite the entire partitioned copy and return its rows, including the `start_month` partition column.

    Rows are rebalanced by period. Adaptive query execution splits large periods and coalesces small ones, so no
    month bottlenecks on one task. Files are sorted by period and source file to keep row group min/max ranges narrow.
    """

    def write(folder: str) -> DataFrame:
        rows = register.hint("rebalance", *PERIOD_COLUMNS).withColumn(
            "start_month", _start_month()
        )
        writer = rows.sortWithinPartitions(
            "start_month", *PERIOD_COLUMNS, "source_file"
        ).write.partitionBy("start_month")
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
        return _read_partitioned(warehouse, folder)

    return warehouse.export(BY_PERIOD_TABLE, write)


def read_periods(warehouse: Warehouse, periods: DataFrame) -> DataFrame:
    """Return the rows of the partitioned copy whose start and end dates both match a row in `periods`.

    `periods` can be any query of any size and is evaluated twice. Duplicate periods are ignored, and dates
    are compared null-safely. Spark computes the months first and uses them for dynamic partition pruning.
    Only the distinct months are broadcast for this, so the broadcast size is bounded.
    """
    # Dynamic partition pruning requires a filter on the other side of the join, so add an always-true predicate.
    months = (
        periods.groupBy(_start_month().alias("start_month")).count().filter("count > 0")
    )
    register = _read_partitioned(warehouse, warehouse.export_folder(BY_PERIOD_TABLE))
    return semi_join(
        register.join(broadcast(months), "start_month", "left_semi").drop(
            "start_month"
        ),
        periods,
        PERIOD_COLUMNS,
    )


def _start_month() -> Column:
    return coalesce(date_format("date_range_start", "yyyy-MM"), lit(UNDATED_PARTITION))


def _read_partitioned(warehouse: Warehouse, folder: str) -> DataFrame:
    return warehouse.spark.read.schema(
        f"{SCHEMAS['decision_register']}, start_month STRING"
    ).parquet(folder)
