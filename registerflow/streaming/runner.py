"""Helpers for running streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from registerflow.session import temporary_settings
from registerflow.sources.warehouse import Table, Warehouse


def run_available_now(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> None:
    """Process all of the job's pending input in micro-batches, then stop.

    The checkpoint is stored in the warehouse alongside the output tables. `settings` apply only to
    this query, which clones the session when it starts.
    """
    run_available_now_with_batch_id(
        warehouse,
        job_name,
        stream,
        lambda batch, _: apply_batch(batch),
        output_mode,
        settings,
    )


def run_available_now_with_batch_id(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> None:
    """Like `run_available_now`, but also pass the batch ID to `apply_batch`. A replayed batch keeps its ID."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_path(warehouse, job_name))
        .trigger(availableNow=True)
    )
    with temporary_settings(stream.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    """Return the checkpoint location for the job's offsets and state."""
    return warehouse.path(f"streams/{job_name}")


def append_idempotent(table: Table, rows: DataFrame, batch_id: int, **metadata) -> None:
    """Append a batch's rows unless the batch is already committed. The batch ID is committed atomically with the rows."""
    if table.notes().get("batch", -1) < batch_id:
        table.append(rows, batch=batch_id, **metadata)
