"""Test named queries on small synthetic datasets against hand-computed results."""

from itertools import count

import pytest

from registerflow.plans.catalog import discover_queries
from tests.documents import build_listing_page
from tests.support import parse_timestamp, parse_date, sort_rows

NOON = "2025-03-03 12:00"
SITE_URL = "https://office.example/"
ID_COUNTER = count(1)


@pytest.fixture
def expect(spark, data):
    def assert_query_result(
        query_name: str, *expected_rows: tuple, columns: str = "*"
    ) -> None:
        assert sort_rows(
            discover_queries()[query_name](spark, data.path).select(*columns.split())
        ) == sort_rows(list(expected_rows))

    return assert_query_result


def make_listing(
    number,
    decision="Approved",
    file="a.pdf",
    start=None,
    end=None,
    loaded=parse_timestamp(NOON),
) -> tuple:
    return (
        next(ID_COUNTER),
        number,
        decision,
        file,
        start and parse_date(start),
        end and parse_date(end),
        loaded,
    )


def make_request(
    request_id: int, text: str, visitor: int | None = 1, **offset: float
) -> tuple:
    return (
        request_id,
        text,
        visitor,
        parse_timestamp(NOON, **offset),
        parse_timestamp(NOON, **offset),
    )


def test_fuzzy_lookup_classifies_typos(data, expect):
    data.add(
        "decision_register",
        [
            make_listing(number)
            for number in (1235, 1235, 1324, 11234, 234, 4321, -1234, 77)
        ],
    )
    data.add(
        "search_requests",
        [make_request(1, "01234"), make_request(2, "77"), make_request(3, "999999")],
    )
    expect(
        "lookup_fuzzy",
        (1234, 1235, "wrong_digit", 2),
        (1234, 1324, "swapped_digits", 1),
        (1234, 11234, "missing_digit", 1),
        (1234, 234, "extra_digit", 1),
    )


def test_partial_lookup_preserves_leading_zeros_and_counts_distinct_numbers(
    data, expect
):
    data.add(
        "decision_register",
        [
            make_listing(number)
            for number in (12, 12, 1212, 912, 5012, *range(700, 712))
        ],
    )
    search_inputs = [
        (1, "12"),
        (1, "12"),
        (2, " １２"),
        (3, "012"),
        (4, "7"),
        (5, "88"),
        (6, "1x"),
    ]
    data.add("search_requests", [make_request(*row) for row in search_inputs])
    expect(
        "lookup_partial",
        ("12", 2, 4, 2, [12, 912, 1212, 5012]),
        ("012", 1, 1, 0, [5012]),
        ("7", 1, 12, 12, list(range(700, 710))),
        ("88", 1, 0, 0, []),
    )


def test_as_of_lookup_uses_listings_loaded_by_request_time(data, expect):
    loads = [("Refused", 0), ("N/A", 10), ("Approved", 10), ("Refused", 20)]
    data.add(
        "decision_register",
        [
            make_listing(5, decision, loaded=parse_timestamp(NOON, hours=hours))
            for decision, hours in loads
        ],
    )
    requests = [
        make_request(1, "5", seconds=-90.9),
        make_request(2, "5"),
        make_request(3, "5", hours=10),
    ]
    data.add("search_requests", [*requests, make_request(4, "6"), make_request(5, "")])
    expect(
        "lookup_as_of",
        (1, 5, "not_yet", 0, None, 90),
        (2, 5, "known", 1, "Refused", None),
        (3, 5, "known", 3, "Approved", None),
        (4, 6, "never", 0, None, None),
    )


def test_result_pages_sort_undated_listings_last(data, expect):
    dated = [
        make_listing(5, file=f"{number}.pdf", start=f"2025-01-{number}")
        for number in range(10, 31)
    ]
    data.add(
        "decision_register", [make_listing(5, file="0.pdf"), *dated, make_listing(6)]
    )
    data.add("search_requests", [make_request(1, "5"), make_request(2, "5")])
    first_page = [f"{number}.pdf" for number in range(10, 30)]
    expect(
        "search_result_pages",
        (1, first_page),
        (2, ["30.pdf", "0.pdf"]),
        columns="page results.source_file",
    )


def test_sessions_split_on_gaps_over_thirty_minutes(data, expect):
    data.add(
        "decision_register",
        [
            make_listing(7, loaded=parse_timestamp(NOON, minutes=30)),
            make_listing(9, loaded=parse_timestamp(NOON, minutes=31)),
        ],
    )
    user_requests = [
        make_request(2, "7"),
        make_request(1, "007"),
        make_request(3, "9", minutes=30),
        make_request(4, "x", minutes=60, seconds=1),
    ]
    crawler_requests = [
        make_request(10 + step, str(100 + step * 3 % 10), visitor=2, minutes=25 * step)
        for step in range(10)
    ]
    data.add(
        "search_requests",
        [
            *user_requests,
            user_requests[0],
            *crawler_requests,
            make_request(5, "7", visitor=None),
        ],
    )
    expect(
        "search_sessions",
        (
            1,
            1,
            parse_timestamp(NOON),
            parse_timestamp(NOON, minutes=30),
            3,
            2,
            1,
            1,
            False,
        ),
        (
            4,
            1,
            parse_timestamp(NOON, seconds=3601),
            parse_timestamp(NOON, seconds=3601),
            1,
            0,
            0,
            0,
            False,
        ),
        (
            10,
            2,
            parse_timestamp(NOON),
            parse_timestamp(NOON, minutes=225),
            10,
            10,
            0,
            10,
            True,
        ),
    )


def test_refusal_alerts_use_previous_twelve_weeks_as_baseline(data, expect):
    weeks = {"2024-12-30": (100, 0), "2025-01-12": (20, 80), "2025-03-31": (11, 14)}
    decisions = [
        (start, decision)
        for start, (refused, approved) in weeks.items()
        for decision in ["Refused"] * refused + ["Approved"] * approved
    ]
    data.add(
        "decision_register",
        [make_listing(1, decision, start=start) for start, decision in decisions],
    )
    data.add(
        "listing_pages",
        [(1, SITE_URL, parse_timestamp(NOON), 200, build_listing_page("a.pdf"))],
    )
    expect(
        "refusal_rate_alerts", (SITE_URL, parse_date("2025-03-31"), 25, 11, 0.2, 3.0)
    )


def test_coverage_gaps_ignore_implausible_periods(data, expect):
    periods = [
        ("01-01", "01-20"),
        ("01-03", "01-05"),
        ("01-21", "01-27"),
        ("02-01", "02-07"),
        ("01-10", "02-11"),
    ]
    data.add(
        "decision_register",
        [
            make_listing(1, start=f"2025-{start}", end=f"2025-{end}")
            for start, end in periods
        ],
    )
    data.add(
        "listing_pages",
        [(1, SITE_URL, parse_timestamp(NOON), 200, build_listing_page("a.pdf"))],
    )
    expect(
        "coverage_gaps",
        (SITE_URL, parse_date("2025-01-28"), parse_date("2025-01-31"), 4),
    )


def test_publication_lag_uses_lower_median(data, expect):
    lags = {"a": (-1, 0.5), "b": (2, -3), "c": (7, 60), "d": (8, 3600)}
    stored_files = [
        (name, 1, parse_timestamp("2025-01-31 23:00", days=days))
        for name, (days, _) in lags.items()
    ]
    loads = [
        (name, parse_timestamp("2025-01-31 23:00", days=days, seconds=seconds))
        for name, (days, seconds) in lags.items()
    ]
    data.add("held_files", stored_files)
    data.add(
        "decision_register",
        [
            make_listing(1, file=name, end="2025-01-31", loaded=loaded_at)
            for name, loaded_at in loads * 2
        ],
    )
    expect("publication_lag", (parse_date("2025-01-01"), 4, 2, 8, 0.5, 1))


def test_period_stats_and_label_grouping_across_years(data, expect):
    rows = [
        make_listing(1, decision, start="2024-06-01", end="2024-06-07")
        for decision in ("Refused", "refused", "Approved")
    ]
    data.add(
        "decision_register",
        [
            *rows,
            make_listing(2, "Refused", start="2025-06-01", end="2025-06-07"),
            make_listing(3),
        ],
    )
    label = "6月1日-7日"
    undated_label = "None 至 None"
    expect(
        "weekly_stats",
        (
            parse_date("2024-06-01"),
            parse_date("2024-06-07"),
            label,
            3,
            1,
            1,
            33.33,
            33.33,
        ),
        (
            parse_date("2025-06-01"),
            parse_date("2025-06-07"),
            label,
            1,
            1,
            0,
            100.0,
            0.0,
        ),
        (None, None, undated_label, 1, 0, 1, 0.0, 100.0),
    )
    merged = [(label, parse_date(f"{year}-06-01"), 4, 2, 50.0) for year in (2024, 2025)]
    expect("weekly_by_label", *merged, (undated_label, None, 1, 0, 0.0))
    expect("kpi_summary", (5, 2, 44.4, "5", "2", "44.4%"))


def test_weekly_stats_count_only_latest_edition_of_each_list(data, expect):
    editions = {
        "first.pdf": [1, 2, 3],
        "second.pdf": [2, 3, 4],
        "third.pdf": [3, 4],
        "other.pdf": [4, 8, 9],
    }
    rows = [
        make_listing(
            number,
            "Refused" if number < 4 else "Approved",
            name,
            loaded=parse_timestamp(NOON, days=day_offset),
        )
        for day_offset, (name, numbers) in enumerate(editions.items())
        for number in numbers
    ]
    data.add("decision_register", rows)
    expect(
        "weekly_stats_latest_editions",
        (5, 1),
        columns="total_applications refused_count",
    )


def test_load_reports_rejected_duplicate_and_recoverable_rows(data, expect):
    cells = [
        ["1", "Refused"],
        ["01", "Approved"],
        ["", "1", "Refused"],
        ["2 0,0", " "],
        ["3", "Decision late"],
    ]
    rows = [
        ("a.pdf", 1, 1, row_number, row)
        for row_number, row in enumerate([*cells, ["x", "y"]], 1)
    ]
    data.add(
        "extracted_rows",
        [*rows, rows[0], ("1_to_7_May_2024.pdf", 1, 1, 1, ["1", None])],
    )
    expect(
        "recoverable_rows",
        ("a.pdf", 1, 1, 3, 1, "Refused", "shifted", True),
        ("a.pdf", 1, 1, 4, 200, "", "broken_number", False),
        ("a.pdf", 1, 1, 5, 3, "Decision late", "header_word", False),
    )
    expect("ignored_duplicates", ("a.pdf", 1, 1, 2, 1, "Approved", "Refused", True))
    dated_file_report = (
        "1_to_7_May_2024.pdf",
        parse_date("2024-05-01"),
        1,
        1,
        0,
        0,
        1,
        1,
    )
    expect("file_load_report", dated_file_report, ("a.pdf", None, 2, 6, 4, 1, 1, 2))


def test_detects_link_changes_and_basename_collisions(data, expect):
    pages = [
        build_listing_page("a.pdf", "b.pdf"),
        None,
        build_listing_page("new/a.pdf"),
        "<p>Moved</p>",
    ]
    data.add(
        "listing_pages",
        [
            (n, SITE_URL, parse_timestamp(NOON, days=n), 200, html)
            for n, html in enumerate(pages)
        ],
    )
    data.add("held_files", [("b.pdf", 1, parse_timestamp(NOON))])
    changes = [(0, "a.pdf", "added"), (0, "b.pdf", "added"), (2, "b.pdf", "removed")]
    expect("listing_changes", *changes, columns="page_id file_name change")
    expect(
        "basename_collisions",
        (
            "a.pdf",
            f"{SITE_URL}new/a.pdf",
            f"{SITE_URL}a.pdf",
            parse_timestamp(NOON, days=2),
            parse_timestamp(NOON, days=2),
            1,
        ),
    )
    expect(
        "ingest_outcome",
        (0, SITE_URL, 2, 1, "new_files", 0),
        (1, SITE_URL, 0, 0, "error", 1),
        (2, SITE_URL, 1, 0, "nothing_new", 2),
        (3, SITE_URL, 0, 0, "no_links", None),
    )


def test_schedule_reports_across_month_boundary(data, expect):
    runs = [
        (
            1,
            "a",
            parse_timestamp("2025-01-30 07:30"),
            parse_timestamp("2025-01-30 07:30:10"),
            1,
            None,
        ),
        (2, "a", parse_timestamp("2025-01-31 02:00"), None, None, None),
        (
            3,
            "a",
            parse_timestamp("2025-01-31 03:59"),
            parse_timestamp("2025-01-31 03:00"),
            0,
            1,
        ),
        (
            4,
            "a",
            parse_timestamp("2025-01-31 05:00"),
            parse_timestamp("2025-01-31 05:00:20.5"),
            0,
            0,
        ),
        (5, "b", parse_timestamp("2025-02-03 03:10"), None, 2, None),
    ]
    data.add("run_log", [*runs, runs[0]])
    expect(
        "schedule_audit",
        ("a", parse_date("2025-01-01"), 6, 2, 4, 1, 15.25, 20.5),
        ("a", parse_date("2025-02-01"), 2, 2, 0, 0, None, None),
        ("b", parse_date("2025-02-01"), 1, 0, 1, 1, None, None),
    )
    expect("run_failure_streaks", (1, "a", runs[0][2], runs[2][2], 3, runs[3][2]))
    expect("pending_weeks", ("b", "2025-05", 1, runs[4][2]))


def test_decision_alerts_require_search_within_thirty_days_before_listing(data, expect):
    data.add(
        "decision_register",
        [
            make_listing(5),
            make_listing(
                5, "Refused", "b.pdf", loaded=parse_timestamp(NOON, hours=700)
            ),
        ],
    )
    requests = [
        make_request(1, "5", hours=-721),
        make_request(2, "5", hours=-720),
        make_request(3, "5", hours=-1),
    ]
    data.add(
        "search_requests",
        [
            *requests,
            make_request(4, "5", visitor=2),
            make_request(5, "5", visitor=None, hours=-1),
        ],
    )
    expect(
        "stream_decision_alerts",
        (
            1,
            5,
            "a.pdf",
            "Approved",
            parse_timestamp(NOON),
            parse_timestamp(NOON, hours=-720),
        ),
        (
            1,
            5,
            "b.pdf",
            "Refused",
            parse_timestamp(NOON, hours=700),
            parse_timestamp(NOON, hours=-1),
        ),
        (
            2,
            5,
            "b.pdf",
            "Refused",
            parse_timestamp(NOON, hours=700),
            parse_timestamp(NOON),
        ),
    )


def test_append_preserves_existing_rows_with_duplicate_keys(data, expect):
    data.add("decision_register", [make_listing(1), make_listing(1, "Refused")])
    data.add(
        "extracted_docs",
        [
            (
                n,
                "a.pdf",
                parse_timestamp(NOON),
                [[[["1", "N/A"], ["2", f"v{n}"]]]],
                None,
            )
            for n in (1, 2)
        ],
    )
    rows = [(1, "Approved", False), (1, "Refused", False), (2, "v1", True)]
    expect("append_register", *rows, columns="application_number decision is_new")


def test_decision_pivot_and_date_coverage(data, expect):
    expect(
        "date_coverage",
        (None, None, "暂无数据", "暂无数据"),
        columns="min_date max_date start_date end_date",
    )
    data.add("decision_register", [make_listing(1, "N/A", start="2025-01-06")])
    expect("date_coverage", ("数据解析中", "数据解析中"), columns="start_date end_date")
    decisions = ["Approved", "Approved", "Refused", "refused", "", ""]
    data.add(
        "decision_register",
        [
            make_listing(2, decision, start="2025-03-03", end="2025-03-09")
            for decision in decisions
        ],
    )
    formatted_dates = "2025年01月06日", "2025年03月09日"
    expect(
        "date_coverage",
        (
            parse_date("2025-01-06"),
            parse_date("2025-03-09"),
            *formatted_dates,
            " 至 ".join(formatted_dates),
        ),
    )
    expect(
        "decision_pivot",
        (parse_date("2025-01-06"), None, 0, 0, 1, []),
        (
            parse_date("2025-03-03"),
            parse_date("2025-03-09"),
            2,
            1,
            0,
            [("", 2), ("refused", 1)],
        ),
    )


def test_load_order_is_oldest_period_first_and_undated_files_last(data, expect):
    expected_order = [
        "z_30_December_to_5_January_2024.pdf",
        "B_6_to_12_January_2025.pdf",
        "a_6_to_7_January_2025.pdf",
    ]
    expected_order += [".hidden.pdf", "1_to_7_Jan_2020.pdf"]
    ignored = ["1_to_7_May_2020.PDF", "old/1_to_7_May_2020.pdf", "notes.txt"]
    data.add(
        "held_files",
        [(name, 1, parse_timestamp(NOON)) for name in sorted(expected_order + ignored)],
    )
    expect(
        "list_documents", *enumerate(expected_order, 1), columns="load_order file_name"
    )


def test_download_retries_count_failures_before_first_success(data, expect):
    responses = [
        ("a", 200, b""),
        ("a", 500, b"x"),
        ("b", None, None),
        ("b", 200, None),
        ("b", 399, b"x"),
    ]
    responses += [("b", 200, b"y"), ("b", 200, b"x"), ("c", 400, b"x")]
    data.add(
        "file_responses",
        [
            (n, url, parse_timestamp(NOON), *response)
            for n, (url, *response) in enumerate(responses)
        ],
    )
    expect(
        "download_retries",
        ("a", 2, 0, parse_timestamp(NOON), "first_try", 1),
        ("b", 5, 2, parse_timestamp(NOON), "recovered", 2),
        ("c", 1, 1, None, "needs_retry", 0),
    )


def test_sql_reports(data, expect):
    data.add(
        "decision_register",
        [
            make_listing(7, start="2025-03-03", end="2025-03-09"),
            make_listing(7, "N/A", "b.pdf"),
        ],
    )
    data.add(
        "search_requests",
        [
            make_request(1, " 07"),
            make_request(1, " 07"),
            make_request(2, "08"),
            make_request(3, "x"),
        ],
    )
    expect(
        "search_page_lines",
        (1, "a.pdf", "3月3日-9日", "✅ 申请获批"),
        (1, "b.pdf", "None 至 None", "❌ 申请被拒"),
        (2, None, None, "未找到申请号 08 的记录"),
        (3, None, None, "申请号应为数字"),
    )
    name = "3_to_9_March_2025.pdf"
    cells = [["1", "Refused"], ["01", "Approved"], ["2", None], ["3", "Approved"]]
    data.add(
        "extracted_rows",
        [(name, 1, 1, n, row) for n, row in enumerate(cells)]
        + [("b.pdf", 1, 1, 1, ["1"])],
    )
    expect(
        "pending_list_figures",
        (
            name,
            parse_date("2025-03-03"),
            parse_date("2025-03-09"),
            "3月3日-9日",
            3,
            1,
            33.33,
        ),
        ("b.pdf", None, None, "None 至 None", 0, 0, None),
    )


def test_refusal_trend_fills_missing_weeks(data, expect):
    decisions = [
        ("Refused", "2025-03-03"),
        ("Approved", "2025-03-09"),
        *[("Refused", "2025-03-17")] * 3,
    ]
    data.add(
        "decision_register",
        [make_listing(1, decision, start=start) for decision, start in decisions],
    )
    expect(
        "refusal_trend",
        (parse_date("2025-03-03"), 2, 1, 50.0, 50.0, None),
        (parse_date("2025-03-10"), 0, 0, None, 50.0, -2),
        (parse_date("2025-03-17"), 3, 3, 100.0, 80.0, 3),
    )


def test_band_progress_uses_earliest_listing_per_number(data, expect):
    listing_days = [(1000, 1), (1000, 9), (1001, 2), (1500, 3), (1999, 4), (-1, 5)]
    data.add(
        "decision_register",
        [make_listing(number, start=f"2025-03-0{day}") for number, day in listing_days]
        + [make_listing(2000)],
    )
    first_date, median_date, last_date, other_band_date = (
        parse_date(f"2025-03-0{day}") for day in (1, 2, 4, 5)
    )
    expect(
        "number_band_progress",
        (1, 4, first_date, median_date, last_date, last_date),
        (-1, 1, *[other_band_date] * 4),
    )
