"""SparkSession setup, default configuration and task sizing helpers."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Pages and table rows compress up to 30x, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "64k",
}

# Sorting ROWS_PER_TASK listings takes about 200 MB. Below MIN_ROWS_PER_TASK, a task is not worth its overhead.
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 50_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("registerflow").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def filter_lower_size_settings(
    spark: SparkSession, size_settings: dict[str, str]
) -> dict[str, str]:
    """Return the byte-size settings that are lower than the session's current values."""
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: size
        for key, size in size_settings.items()
        if to_bytes(size) < to_bytes(spark.conf.get(key))
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def task_count(spark: SparkSession) -> int:
    """Return the target parallelism. A cluster may still be scaling up, so its shuffle partition count is a minimum."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks for `df` from its row count. Triggers a count action.

    Spark sizes tasks by shuffle bytes. Listings compress 10x or more in a shuffle, so those would not fit in memory.
    """
    row_count = max(df.count(), 1)
    return max(
        ceil(row_count / ROWS_PER_TASK),
        min(task_count(df.sparkSession), ceil(row_count / MIN_ROWS_PER_TASK)),
    )
