"""Retry queue for failed downloads: tracks each URL's next retry, or when it recovered or was abandoned.

A URL's status depends only on its earliest failure, its earliest success and the watermark. Those two responses
form its Spark state, and an event-time timeout fires at its deadline. Late responses are included and can
only move either of them earlier, so arrival order does not matter. Individual failures are stored in
a table and counted with a join, so the state stays small however often a URL fails.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from registerflow.functions.dates import to_instant, to_utc
from registerflow.operators.files import RESPONSE_ORDER
from registerflow.operators.harvest import is_successful_response
from registerflow.operators.joins import join_details
from registerflow.operators.schedule import next_check_time
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming.runner import run_available_now
from registerflow.streaming.state import (
    large_state_settings,
    pin_parameters,
    with_external_watermark,
)

RETRY_WINDOW_HOURS = 720
RETRY_QUEUE_SCHEMA = "url STRING, state STRING, failures BIGINT, settled_at TIMESTAMP_NTZ, next_retry_at TIMESTAMP_NTZ"
FAILURES_SCHEMA = "url STRING, fetched_at TIMESTAMP_NTZ, response_id BIGINT"

# Responses are ordered by (timestamp in microseconds, response ID). The sentinel sorts after every response.
_MAX_BIGINT = 2**63 - 1
_NEVER_SENTINEL = (_MAX_BIGINT, _MAX_BIGINT)
_MICROSECONDS_PER_HOUR = 3_600_000_000
_STATE_SCHEMA = (
    "failure_micros BIGINT, failure_id BIGINT, success_micros BIGINT, success_id BIGINT"
)
_RETRY_STATUS_SCHEMA = "url STRING, state STRING, micros BIGINT, response_id BIGINT"


def track_retries(
    warehouse: Warehouse,
    responses: DataFrame,
    retry_window_hours: int = RETRY_WINDOW_HOURS,
) -> DataFrame:
    """Update `retry_queue` with the URLs whose first response failed and return the queue. No URLs are fetched.

    A URL is 'recovered' if it succeeds within `retry_window_hours` of that failure. Otherwise it is 'waiting' for the
    next scheduled check, and becomes 'given_up' once any response in the stream is fetched after that deadline.
    """
    pin_parameters(warehouse, "retry_queue", patience_hours=retry_window_hours)
    failures = warehouse.table("failed_responses", FAILURES_SCHEMA, arranged_by="url")
    queue = warehouse.table("retry_queue", RETRY_QUEUE_SCHEMA, arranged_by="url")

    def apply_batch(batch: DataFrame) -> None:
        events = materialize(batch)
        batch_failures = events.where("state IS NULL").select(*failures.schema.names)
        if not batch_failures.isEmpty():
            failures.insert_missing(
                batch_failures.distinct(),
                ["response_id"],
                within=batch_failures.select("url"),
            )
        statuses = events.where("state IS NOT NULL").select("url", "state", "until")
        if not statuses.isEmpty():
            queue.replace_groups(
                statuses.select("url"),
                _build_queue_rows(statuses, failures.read_near(statuses, "url")),
            )

    failed_responses = responses.where(~is_successful_response("content")).select(
        *failures.schema.names
    )
    events = stream_retry_statuses(responses, retry_window_hours).unionByName(
        failed_responses, allowMissingColumns=True
    )
    run_available_now(
        warehouse,
        "retry_queue",
        events,
        apply_batch,
        settings=large_state_settings(warehouse.spark),
    )
    return queue.read()


def stream_retry_statuses(
    responses: DataFrame, retry_window_hours: int = RETRY_WINDOW_HOURS
) -> DataFrame:
    """Return a stream that emits a failed URL's `state` when it receives a response or reaches its deadline.

    `until` is the inclusive upper bound on the sort key of the responses counted for the URL. The 'first_try'
    state retracts a queued URL when a late response shows that it succeeded before its first failure.
    """
    attempts = responses.select(
        "url",
        is_successful_response("content").alias("good"),
        _fetched_at_micros(),
        "response_id",
    )
    # Watermarks have millisecond precision, so encode microseconds as milliseconds to keep deadlines exact.
    watermark_source = responses.select(
        timestamp_millis(least(_fetched_at_micros(), lit(_MAX_BIGINT // 1000))).alias(
            "clock"
        )
    )
    update_state = partial(
        _update_url_state, retry_window_hours * _MICROSECONDS_PER_HOUR
    )
    cutoff = struct(
        to_utc(timestamp_micros("micros")).alias("fetched_at"), "response_id"
    )
    return (
        with_external_watermark(
            attempts.mapInArrow(_keep_earliest_attempts, attempts.schema),
            watermark_source,
        )
        .groupBy("url")
        .applyInPandasWithState(
            update_state,
            _RETRY_STATUS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select("url", "state", cutoff.alias("until"))
    )


def _fetched_at_micros() -> Column:
    return unix_micros(to_instant(col("fetched_at"))).alias("micros")


def _keep_earliest_attempts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to the earliest failure and success per URL, to limit shuffle skew from hot keys."""
    for batch in batches:
        sorted_table = pa.Table.from_batches([batch]).sort_by(
            [("micros", "ascending"), ("response_id", "ascending")]
        )
        groups = sorted_table.group_by(["url", "good"], use_threads=False)
        earliest = groups.aggregate([("micros", "first"), ("response_id", "first")])
        yield from earliest.rename_columns(
            [name.removesuffix("_first") for name in earliest.column_names]
        ).to_batches()


def _update_url_state(
    patience: int, key: tuple[str], attempts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    failure, success = (
        (state.get[:2], state.get[2:])
        if state.exists
        else (_NEVER_SENTINEL, _NEVER_SENTINEL)
    )
    was_queued = failure < success
    for chunk in () if state.hasTimedOut else attempts:
        for is_success, sort_key in zip(
            chunk["good"].tolist(),
            zip(chunk["micros"].tolist(), chunk["response_id"].tolist()),
        ):
            failure, success = (
                (failure, min(success, sort_key))
                if is_success
                else (min(failure, sort_key), success)
            )
    state.update((*failure, *success))

    deadline = failure[0] + patience
    if success < failure:
        status = ("first_try", *success)
    elif success[0] <= deadline:
        status = ("recovered", *success)
    elif state.getCurrentWatermarkMs() > deadline:
        status = ("given_up", deadline, _MAX_BIGINT)
    else:
        status = ("waiting", deadline, _MAX_BIGINT)
        state.setTimeoutTimestamp(deadline)
    if was_queued or failure < success:
        yield pd.DataFrame(
            [(*key, *status)], columns=["url", "state", "micros", "response_id"]
        )


def _build_queue_rows(statuses: DataFrame, failures: DataFrame) -> DataFrame:
    """Build a queue row for each status. A 'first_try' produces no row because no failure precedes it."""
    is_waiting = col("state") == "waiting"
    return (
        join_details(failures, statuses, ["url"])
        .where(struct(*RESPONSE_ORDER) <= col("until"))
        .groupBy("url", "state", "until")
        .agg(count("*").alias("failures"), F.max("fetched_at").alias("last"))
        .withColumn("settled_at", when(~is_waiting, col("until.fetched_at")))
        .withColumn("next_retry_at", when(is_waiting, next_check_time(col("last"))))
    )
