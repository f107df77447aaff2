"""Shared helpers for stateful streams: watermarks, state store settings and parameter validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from registerflow.session import task_count
from registerflow.sources.warehouse import ManifestLog, Warehouse
from registerflow.streaming.runner import checkpoint_path


def with_external_watermark(
    events: DataFrame, watermark_source: DataFrame
) -> DataFrame:
    """Set the watermark of `events` to the latest timestamp in the single-column stream `watermark_source`.

    The column of the same name in `events` becomes the event time but does not advance the watermark, so a
    future-dated row cannot close other rows' windows. Rows without the column are never late.

    Filter `events` before calling this: Spark would push a later filter on their columns down to `watermark_source` too.
    """
    (time_column,) = watermark_source.columns
    # This filter drops every row. Because it is on the event time, Spark applies it only after updating the watermark.
    watermark_only = watermark_source.withWatermark(time_column, "0 seconds").filter(
        unix_micros(time_column) < -(1 << 62)
    )
    return watermark_only.unionByName(events, allowMissingColumns=True)


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for state that grows with the input: on-disk RocksDB with changelog checkpointing."""
    return {
        "spark.sql.shuffle.partitions": str(task_count(spark)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def pin_parameters(warehouse: Warehouse, job_name: str, **parameters: int) -> None:
    """Record the parameters that the job's state is built with, and raise ValueError if a later run changes them."""
    manifest_log = ManifestLog(
        warehouse.spark, f"{checkpoint_path(warehouse, job_name)}_parameters"
    )
    pinned = manifest_log.latest()
    if not pinned["version"]:
        manifest_log.commit(pinned, parameters=parameters)
    elif pinned["parameters"] != parameters:
        raise ValueError(
            f"The stream {job_name} began with {pinned['parameters']}. Use a new warehouse for {parameters}."
        )
