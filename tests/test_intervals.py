"""Tests for the interval overlap join, checked against brute force, and for matching list periods to outages."""

import random

from pyspark.sql.functions import col, spark_partition_id

from registerflow.operators.intervals import overlap_join
from registerflow.plans.harvesting import outage_affected_lists
from tests.documents import build_listing_page
from tests.support import (
    parse_timestamp,
    parse_date,
    get_executed_plan,
    create_df,
    sort_rows,
)


def run_overlap_join(spark, left_rows: list[tuple], right_rows: list[tuple]):
    input_dfs = [
        create_df(spark, rows, f"key INT, {prefix}0 BIGINT, {prefix}1 BIGINT")
        for rows, prefix in ((left_rows, "a"), (right_rows, "b"))
    ]
    return overlap_join(
        *input_dfs, ["key"], (col("a0"), col("a1")), (col("b0"), col("b1"))
    )


def test_overlap_join_matches_brute_force_without_nested_loop_join(spark):
    rng = random.Random(5)

    def generate_intervals() -> list[tuple]:
        starts = [
            (rng.choice([1, 1, 2, 3, None]), rng.randrange(-70, 70)) for _ in range(250)
        ]
        rows = [
            (key, start, start + rng.choice([-1, 0, 0, 1, 2, 6, 15, 16, 64, 365]))
            for key, start in starts
        ]
        return (
            rows
            + rows[:20]
            + [(1, None, 5), (1, 5, None), (2, -(2**61), 2**61), (2, 2**61, 2**61)]
        )

    left_rows = generate_intervals()
    right_rows = generate_intervals()
    expected = [
        (*left, *right[1:])
        for left in left_rows
        for right in right_rows
        if None not in left + right
        and left[0] == right[0]
        and max(left[1], right[1]) <= min(left[2], right[2])
    ]
    pairs_df = run_overlap_join(spark, left_rows, right_rows)
    assert sort_rows(pairs_df) == sort_rows(expected)
    assert (
        "NestedLoop" not in (plan := get_executed_plan(pairs_df))
        and "Cartesian" not in plan
    )


def test_empty_join_side_returns_no_pairs(spark):
    assert run_overlap_join(spark, [(1, 0, 9)], []).collect() == []


def test_skewed_bin_is_spread_across_partitions(spark):
    pairs_df = run_overlap_join(
        spark, [(1, 0, length) for length in range(64, 128)] * 20, [(1, 5, 5)] * 100
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1280 * 100
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_outage_matches_only_periods_with_nonzero_overlap(spark, data):
    site_url = "https://office.example/"
    failure_times = [
        parse_timestamp("2025-03-03 12:00", minutes=n) for n in range(3)
    ] + [parse_timestamp("2025-03-20", hours=n) for n in range(3)]
    runs = [
        (n, site_url, start, None, 1, None) for n, start in enumerate(failure_times)
    ]
    runs += [
        (7, site_url, parse_timestamp("2025-03-10"), None, 2, None),
        (8, "other", parse_timestamp("2025-03-21", microseconds=5), None, 0, 0),
    ]
    data.add("run_log", runs)
    data.add(
        "listing_pages",
        [
            (
                1,
                site_url,
                parse_timestamp("2025-01-01"),
                200,
                build_listing_page("a.pdf"),
            )
        ],
    )
    day_ranges = [(1, 2), (1, 3), (1, 3), (4, 4), (10, 19), (21, 21), (9, 4)]
    periods = [
        (parse_date(f"2025-03-{start_day:02}"), parse_date(f"2025-03-{end_day:02}"))
        for start_day, end_day in day_ranges
    ]
    periods += [
        (parse_date("0001-01-01"), parse_date("9999-12-31")),
        (parse_date("2025-03-04"), None),
    ]
    listings = [("a.pdf", *period) for period in periods] + [
        ("unlinked.pdf", *periods[3])
    ]
    data.add(
        "decision_register",
        [
            (n, 1, "Refused", *listing, parse_timestamp("2025-04-01"))
            for n, listing in enumerate(listings)
        ],
    )

    assert sort_rows(
        outage_affected_lists(spark, data.path).drop("source_file", "url")
    ) == sort_rows(
        [
            (0, *periods[1], 2, 12 * 3600.0),
            (0, *periods[3], 1, 24 * 3600.0),
            (0, *periods[7], 1, 156 * 3600.0),
            (3, *periods[5], 1, 0.000005),
            (3, *periods[7], 1, 24 * 3600 + 0.000005),
        ]
    )
