"""Test the output, emission timing and state eviction of streams with time-based windows and timeouts."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from registerflow.operators.schedule import next_check_time
from registerflow.plans import streams
from registerflow.session import temporary_settings
from registerflow.streaming import retries
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    parse_date,
    create_df,
    read_state_rows,
    stopping_before_commit,
    sort_rows,
)

MONDAY = "2025-03-03"
ID_COUNTER = count(1)


@pytest.fixture(autouse=True)
def another_time_zone(spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


def test_week_is_emitted_once_at_close_and_state_is_evicted(spark, data, warehouse):
    def process_listings(*listings: tuple) -> list[tuple]:
        rows = [
            (
                next(ID_COUNTER),
                1,
                decision,
                "a.pdf",
                start and parse_date(start),
                None,
                loaded_at,
            )
            for decision, start, loaded_at in listings
        ]
        data.add("decision_register", rows)
        return sort_rows(streams.stream_closed_weeks(spark, data.path, warehouse.root))

    def count_state_rows() -> int:
        return read_state_rows(warehouse, "final_weekly_figures").count()

    close_time = parse_timestamp(MONDAY, days=21)
    just_before_close = parse_timestamp(MONDAY, days=21, microseconds=-1)
    on_time = [
        ("Refused", MONDAY, parse_timestamp(MONDAY)),
        ("Approved", "2025-03-09", just_before_close),
    ]
    assert (
        process_listings(*on_time, ("Refused", "2031-01-01", parse_timestamp(MONDAY)))
        == []
        and count_state_rows() == 2
    )
    assert (
        process_listings(("Refused", None, close_time))
        == [(parse_date(MONDAY), close_time, 2, 1, 50.0, 0)]
        and count_state_rows() == 1
    )

    late_listings = [
        ("Refused", MONDAY, close_time),
        ("Refused", MONDAY, just_before_close),
        ("Refused", "2025-02-24", parse_timestamp(MONDAY)),
    ]
    previous_week = (
        parse_date("2025-02-24"),
        parse_timestamp(MONDAY, days=14),
        0,
        0,
        None,
        1,
    )
    assert (
        process_listings(*late_listings)
        == [previous_week, (parse_date(MONDAY), close_time, 2, 1, 50.0, 2)]
        and count_state_rows() == 1
    )
    assert sort_rows(warehouse.table("final_weekly_figures").read()) == [
        (parse_date(MONDAY), close_time, 2, 1, 50.0)
    ]
    reasons = warehouse.table("set_aside_listings").read().groupBy("reason").count()
    assert dict(reasons.collect()) == {"undated": 1, "late": 1, "overtaken": 2}
    with pytest.raises(ValueError, match="wait_days"):
        streams.stream_closed_weeks(spark, data.path, warehouse.root, wait_days=3)


def test_restatement_includes_late_rows_without_changing_published_stats(
    spark, data, warehouse
):
    loads = [
        ("Approved", "a.pdf", 5),
        ("Refused", "b.pdf", 21),
        ("Refused", "b.pdf", 21),
        ("Refused", "c.pdf", 30),
    ]
    rows = [
        (
            next(ID_COUNTER),
            1,
            decision,
            name,
            parse_date(MONDAY),
            None,
            parse_timestamp(MONDAY, days=days),
        )
        for decision, name, days in loads
    ]
    late_previous_week = (
        next(ID_COUNTER),
        1,
        "Approved",
        "d.pdf",
        parse_date("2025-02-25"),
        None,
        parse_timestamp(MONDAY, days=20, hours=23),
    )
    undated = (
        next(ID_COUNTER),
        1,
        "Refused",
        "e.pdf",
        None,
        None,
        parse_timestamp(MONDAY, days=40),
    )
    data.add("decision_register", [*rows, late_previous_week, undated])
    assert sort_rows(
        streams.stream_restated_weeks(spark, data.path, warehouse.root)
    ) == [
        (parse_date("2025-02-24"), 0, None, 1, 28, 1, 0, 0.0),
        (parse_date(MONDAY), 1, 0.0, 2, 31, 4, 3, 75.0),
    ]
    assert sort_rows(warehouse.table("final_weekly_figures").read()) == [
        (parse_date(MONDAY), parse_timestamp(MONDAY, days=21), 1, 0, 0.0)
    ]
    assert streams.stream_restated_weeks(spark, data.path, wait_days=31).isEmpty()


def test_wait_days_can_be_shorter_than_a_week(spark, data):
    data.add(
        "decision_register",
        [
            (
                n,
                1,
                "Refused",
                "a.pdf",
                parse_date(MONDAY),
                None,
                parse_timestamp(MONDAY, days=n),
            )
            for n in range(4)
        ],
    )
    weeks = streams.stream_closed_weeks(spark, data.path, wait_days=3)
    assert sort_rows(weeks) == [
        (parse_date(MONDAY), parse_timestamp(MONDAY, days=3), 3, 3, 100.0, 1)
    ]


def test_closed_weeks_recover_from_failures_between_table_commits(
    spark, data, warehouse
):
    rows = sorted(
        generate_edge_case_tables(seed=2)["decision_register"], key=lambda row: row[-1]
    )
    batch_size = len(rows) // 3 + 1
    for batch_index, failing_table in enumerate(
        ["set_aside_listings", "final_weekly_figures", None]
    ):
        data.add(
            "decision_register",
            rows[batch_index * batch_size : (batch_index + 1) * batch_size],
        )
        if failing_table:
            with stopping_before_commit(failing_table):
                streams.stream_closed_weeks(spark, data.path, warehouse.root)
    assert_matches_sql(
        streams.stream_closed_weeks(spark, data.path, warehouse.root),
        data.path,
        "stream_closed_weeks",
    )


def test_url_times_out_without_new_attempts_and_late_responses_update_status(
    spark, data, warehouse
):
    def process_responses(*responses: tuple) -> list[tuple]:
        data.add(
            "file_responses",
            [
                (next(ID_COUNTER), url, event_time, status, b"body")
                for url, event_time, status in responses
            ],
        )
        return sort_rows(
            streams.stream_retry_queue(
                spark, data.path, warehouse.root, patience_hours=120
            )
        )

    start = parse_timestamp(MONDAY, microseconds=300)
    deadline = parse_timestamp(MONDAY, hours=120, microseconds=300)
    failures = [
        ("dead", start, 500),
        ("dead", parse_timestamp("2025-03-07 08:00"), None),
        ("flaky", start, 404),
    ]
    assert process_responses(*failures, ("fine", deadline, 200)) == [
        ("dead", "waiting", 2, None, parse_timestamp("2025-03-10 02:00")),
        ("flaky", "waiting", 1, None, parse_timestamp(MONDAY, hours=2)),
    ]
    after_deadline = deadline + timedelta(microseconds=1)
    timed_out = [
        ("dead", "given_up", 2, deadline, None),
        ("flaky", "given_up", 1, deadline, None),
    ]
    assert process_responses(("flaky", after_deadline, 200)) == timed_out
    late_responses = [
        ("dead", parse_timestamp(MONDAY, days=1), 200),
        ("flaky", parse_timestamp(MONDAY), 200),
        ("fine", start, 503),
    ]
    recovered = [
        ("dead", "recovered", 1, parse_timestamp(MONDAY, days=1), None),
        ("fine", "recovered", 1, deadline, None),
    ]
    assert process_responses(*late_responses) == recovered


def test_hot_url_is_preaggregated_to_two_rows_per_batch():
    ids = list(range(3000, 0, -1))
    batch = pa.record_batch(
        {
            "url": ["hot"] * 3000,
            "good": [n > 9 for n in ids],
            "micros": ids,
            "response_id": ids,
        }
    )
    (reduced,) = retries._keep_earliest_attempts([batch])
    assert sort_rows(reduced.to_pylist()) == [
        ("hot", False, 1, 1),
        ("hot", True, 10, 10),
    ]


def test_next_check_time_matches_brute_force_hourly_search(spark):
    timestamps = [
        parse_timestamp("2024-03-04", hours=hours, microseconds=offset)
        for hours in range(170)
        for offset in (-1, 0, 1)
    ]
    hours = [parse_timestamp("2024-03-04", hours=hours) for hours in range(250)]
    checks = [hour for hour in hours if hour.weekday() < 5 and 2 <= hour.hour <= 8]
    df = create_df(spark, [(ts,) for ts in timestamps], "moment TIMESTAMP_NTZ")
    expected = [
        (ts, next(check for check in checks if check > ts)) for ts in timestamps
    ]
    assert sort_rows(df.select("moment", next_check_time(col("moment")))) == sort_rows(
        expected
    )


def generate_search_requests(size: int) -> list[tuple]:
    """Generate three hours of requests in log order, with a third from one crawler and some duplicate rows."""
    rng, rows = random.Random(6), []
    for request_id in range(size):
        visitor = 0 if request_id % 3 == 0 else rng.choice([None, *range(1, 6)])
        requested_at = parse_timestamp(
            "2024-03-10 01:00",
            seconds=rng.randrange(0, 3 * 3600, 10),
            microseconds=rng.choice([0, 0, -1]),
        )
        delay = timedelta(seconds=rng.choice([0, 0, 0, 5, 3600, 3600.000001, -7200]))
        text = rng.choice([str(request_id), "7", " 007", "７", "x", None])
        rows += [
            (request_id, text, visitor, requested_at, requested_at + delay)
        ] * rng.choice([1, 1, 1, 2])
    return sorted(rows, key=lambda row: row[-1])


def brute_force_bursts(
    rows: list[tuple], window_minutes: int, step_minutes: int, threshold: int
) -> list[tuple]:
    windows = defaultdict(list)
    for _, text, visitor, requested_at, logged_at in set(rows):
        starts = (
            requested_at.replace(second=0, microsecond=0) - timedelta(minutes=offset)
            for offset in range(window_minutes)
        )
        for start in (
            starts
            if visitor is not None and logged_at - requested_at <= timedelta(hours=1)
            else ()
        ):
            if start.minute % step_minutes == 0:
                windows[visitor, start].append(
                    int(text) if text and text.strip().isdecimal() else None
                )
    return [
        (*key, len(numbers), len(set(numbers) - {None}))
        for key, numbers in windows.items()
        if len(numbers) >= threshold
    ]


def test_bursts_match_brute_force_after_each_batch_and_expired_windows_are_evicted(
    spark, data, warehouse
):
    def run_stream() -> list[tuple]:
        return sort_rows(streams.stream_search_bursts(spark, data.path, warehouse.root))

    rows = generate_search_requests(6000)
    data.add("search_requests", rows[:4000])
    assert run_stream() == sort_rows(brute_force_bursts(rows[:4000], 5, 1, 20))

    next_day_request = (
        9000,
        "1",
        1,
        parse_timestamp("2024-03-11"),
        parse_timestamp("2024-03-11"),
    )
    data.add("search_requests", [*rows[4000:], *rows[::9], next_day_request])
    with stopping_before_commit("search_bursts"):
        run_stream()
    expected = brute_force_bursts(rows, 5, 1, 20)
    assert (
        run_stream() == sort_rows(expected)
        and len({burst[0] for burst in expected}) == 6
    )
    assert sorted(
        read_state_rows(warehouse, "search_bursts", operator_id).count()
        for operator_id in (0, 1)
    ) == [5, 10]


def test_bursts_support_custom_window_and_threshold(spark, data):
    data.add("search_requests", rows := generate_search_requests(600))
    actual = streams.stream_search_bursts(
        spark, data.path, window_minutes=7, step_minutes=3, threshold=4
    )
    assert sort_rows(actual) == sort_rows(brute_force_bursts(rows, 7, 3, 4))


def test_backlog_skips_state_for_low_volume_visitors_except_in_open_windows(
    spark, data, warehouse
):
    def make_requests(
        visitor: int, ids: range, requested_at, logged_at=None
    ) -> list[tuple]:
        return [
            (
                request_id,
                str(request_id),
                visitor,
                requested_at,
                logged_at or requested_at,
            )
            for request_id in ids
        ]

    noon = parse_timestamp("2024-03-10 12:00")
    tomorrow = parse_timestamp("2024-03-11 12:00")
    low_volume_rows = [
        row
        for n in range(100, 300)
        for row in make_requests(
            n, range(n, n + 1), parse_timestamp("2024-03-10", minutes=n)
        )
    ]
    cross_bucket_rows = make_requests(
        1, range(10), parse_timestamp("2024-03-10 03:04")
    ) + make_requests(1, range(10, 20), parse_timestamp("2024-03-10 03:06"))
    open_window_rows = make_requests(
        2, range(20, 21), parse_timestamp("2024-03-10 11:00")
    ) + make_requests(3, range(21, 40), tomorrow, noon)
    data.add(
        "search_requests",
        first_batch := low_volume_rows + cross_bucket_rows + open_window_rows,
    )
    streams.stream_search_bursts(spark, data.path, warehouse.root)
    state_df = spark.read.load(
        warehouse.path("streams/search_bursts"), "statestore", operatorId=1, batchId=0
    )
    assert {row.visitor_id for row in state_df.select("key.visitor_id").collect()} == {
        1,
        2,
        3,
    }

    second_batch = make_requests(
        2, range(40, 59), parse_timestamp("2024-03-10 11:00"), noon
    ) + make_requests(3, range(59, 60), tomorrow)
    data.add(
        "search_requests",
        second_batch + make_requests(4, range(60, 61), parse_timestamp("2024-03-13")),
    )
    expected = brute_force_bursts(first_batch + second_batch, 5, 1, 20)
    assert {burst[0] for burst in expected} == {1, 2, 3}
    assert sort_rows(
        streams.stream_search_bursts(spark, data.path, warehouse.root)
    ) == sort_rows(expected)
