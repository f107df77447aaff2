"""Tests that a backlog of unordered files is streamed in time order, in slices of bounded size."""

import random

import pytest

from registerflow.sources.tables import stream_table
from registerflow.streaming import backlog, bursts, weeks
from registerflow.streaming.runner import run_available_now
from tests.support import assert_matches_sql, parse_timestamp, sort_rows
from tests.test_timed_streams import (
    MONDAY,
    brute_force_bursts,
    generate_search_requests,
)


@pytest.fixture(autouse=True)
def two_tasks(monkeypatch):
    monkeypatch.setattr(backlog, "task_count", lambda _: 2)


def make_backlog_stream(data, table_name: str, rows: list[tuple]):
    """Split the rows randomly across three files and return the table as a stream."""
    shuffled = random.Random(4).sample(rows, len(rows))
    for start in range(3):
        data.add(table_name, shuffled[start::3])
    return stream_table(data.spark, data.path, table_name, files_per_batch=None)


def test_slices_are_ordered_and_bounded_despite_timestamp_skew_and_restart(
    data, warehouse
):
    rows = [
        (
            n,
            "1",
            1,
            parse_timestamp(MONDAY),
            parse_timestamp(MONDAY, seconds=150 if n % 3 else n),
        )
        for n in range(300)
    ]
    stream_df = make_backlog_stream(data, "search_requests", rows)
    batches = []
    pending_errors = [InterruptedError("stopped on purpose")]

    def apply_batch(batch_df) -> None:
        if batches and pending_errors:
            raise pending_errors.pop()
        batches.append(sort_rows(batch_df))

    def process_backlog() -> None:
        def process_slice(slice_df) -> None:
            run_available_now(warehouse, "job", slice_df, apply_batch)

        backlog.process_slices_in_order(
            warehouse, "job", stream_df, "logged_at", process_slice, rows_per_task=50
        )

    with pytest.raises(Exception, match="stopped on purpose"):
        process_backlog()
    process_backlog()
    process_backlog()
    assert len(batches) == 3 and max(map(len, batches)) <= 120
    assert sort_rows([row for batch in batches for row in batch]) == sort_rows(rows)
    timestamps = [
        timestamp for batch in batches for timestamp in sorted(row[-1] for row in batch)
    ]
    assert timestamps == sorted(timestamps)


def test_weeks_close_incrementally_on_unordered_backlog_without_dropping_on_time_rows(
    data, warehouse
):
    decisions = ["Refused", "Approved", "N/A"]
    rows = [
        (
            n,
            n,
            decisions[n % 3],
            "a.pdf",
            parse_timestamp(MONDAY, days=n).date(),
            None,
            parse_timestamp(MONDAY, days=n + n * 7 % 25),
        )
        for n in range(120)
    ]
    closed_weeks_df = weeks.publish_closed_weeks(
        warehouse,
        make_backlog_stream(data, "decision_register", rows),
        rows_per_task=30,
    )
    assert_matches_sql(closed_weeks_df, data.path, "stream_closed_weeks")
    assert sort_rows(
        warehouse.table("set_aside_listings").read().select("reason").distinct()
    ) == [("late",)]
    output_dirs = {
        file.rpartition("/")[0]
        for file in warehouse.table("final_weekly_figures").read().inputFiles()
    }
    assert len(output_dirs) == 2


def test_bursts_spanning_slices_match_brute_force(data, warehouse):
    rows = generate_search_requests(600)
    bursts_df = bursts.track_bursts(
        warehouse,
        make_backlog_stream(data, "search_requests", rows),
        threshold=4,
        rows_per_task=200,
    )
    assert sort_rows(bursts_df) == sort_rows(brute_force_bursts(rows, 5, 1, 4))


def test_empty_backlog_produces_no_slices(data, warehouse):
    backlog.process_slices_in_order(
        warehouse,
        "job",
        make_backlog_stream(data, "search_requests", []),
        "logged_at",
        pytest.fail,
    )
