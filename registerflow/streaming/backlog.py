"""Process a backlog in event-time order, for streams with a watermark.

Rows in backlogged files are unordered. Reading a few files at a time would advance the watermark past rows
that are still pending. Reading them all at once would load the entire history into the state store before
anything is evicted. Pending rows are therefore range-partitioned by time and fed to the stream one slice of
consecutive ranges at a time. State size then scales with the slice rather than the backlog.
"""

from collections.abc import Callable, Iterator
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from registerflow.session import task_count
from registerflow.sources.warehouse import ManifestLog, Warehouse, exists
from registerflow.streaming.runner import (
    run_available_now_with_batch_id,
    checkpoint_path,
)

ROWS_PER_TASK = 250_000


def process_slices_in_order(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    clock: str,
    process_slice: Callable[[DataFrame], None],
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Call `process_slice` on each slice of `stream_df` that is still pending for `job_name`, earliest first.

    Each slice is a streaming DataFrame with about `rows_per_task` rows per task of the session. Rows with the same
    value in the time column `clock` may span adjacent slices, so a skewed timestamp cannot produce an oversized one.
    `process_slice` must process all available data and use the same checkpoint for every slice.
    After a restart, it is called again with the unfinished slice.

    Ordering applies only to rows pending at the same time. Rows that arrive after a call follow all of its rows.
    """
    for slice_glob in iter_pending_slices(
        warehouse, job_name, stream_df, clock, rows_per_task
    ):
        process_slice(
            warehouse.spark.readStream.schema(stream_df.schema).parquet(slice_glob)
        )


def iter_pending_slices(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    clock: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> Iterator[str]:
    """Yield a Parquet glob per slice for `process_slices_in_order`. Advancing marks the previous slice complete."""
    spark = warehouse.spark
    root = checkpoint_path(warehouse, f"{job_name}_slices")
    progress_log = ManifestLog(spark, root)

    def split_batch(batch_df: DataFrame, batch_id: int) -> None:
        state, folder = progress_log.latest(), uuid4().hex
        if state.get("batch", -1) < batch_id:
            slice_names = _write_slices(
                batch_df, f"{root}/{folder}", clock, task_count(spark), rows_per_task
            )
            pending_slices = [
                *state.get("waiting", []),
                *(f"{folder}/{slice_name}" for slice_name in slice_names),
            ]
            progress_log.commit(state, batch=batch_id, waiting=pending_slices)

    run_available_now_with_batch_id(
        warehouse, f"{job_name}_arrivals", stream_df, split_batch
    )
    while pending_slices := (state := progress_log.latest()).get("waiting"):
        # Use a glob so the file source does not require files from earlier batches to be in this directory.
        yield f"{root}/{pending_slices[0]}/*.parquet"
        progress_log.commit(state, batch=state["batch"], waiting=pending_slices[1:])


def _write_slices(
    rows: DataFrame, folder: str, clock: str, tasks: int, rows_per_task: int
) -> list[str]:
    """Write one partition directory per non-empty slice, and return their names ordered by `clock`."""
    if not (num_slices := ceil(rows.count() / (tasks * rows_per_task))):
        return []
    partitioned_df = rows.repartitionByRange(
        num_slices * tasks, clock, xxhash64(*rows.columns)
    )
    sliced_df = partitioned_df.selectExpr(
        "*", f"spark_partition_id() DIV {tasks} AS time_slice"
    )
    sliced_df.write.partitionBy("time_slice").parquet(folder)
    slice_names = (f"time_slice={index}" for index in range(num_slices))
    return [
        name for name in slice_names if exists(rows.sparkSession, f"{folder}/{name}")
    ]
