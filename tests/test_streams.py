"""Test that streams converge to the batch result with split, out-of-order, duplicate or interrupted input."""

import pytest

from registerflow.plans import streams
from registerflow.sources.warehouse import Table
from tests.awkward import generate_edge_case_tables
from tests.documents import build_listing_page
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    parse_date,
    count_scanned_rows,
    run_sql,
    stopping_before_commit,
    sort_rows,
)

# Stream name -> (source tables, table whose commit is preceded by one injected failure).
STREAMS = {
    "stream_ingest": (["extracted_rows"], "decision_register"),
    "stream_merge_editions": (["extracted_docs"], "applied_editions"),
    "stream_weekly_stats": (["decision_register"], "weekly_figures"),
    "stream_refusal_rate_alerts": (["decision_register"], "refusal_alerts"),
    "stream_new_files": (["listing_pages"], "download_queue"),
    "stream_retry_queue": (["file_responses"], "retry_queue"),
    "stream_weekly_gate": (["run_log"], "week_flags"),
    "stream_stale_sources": (["run_log"], "silence_alerts"),
    "stream_lookup": (["search_requests"], "search_answers"),
    "stream_search_health": (["search_requests"], "search_health"),
    "stream_decision_alerts": (
        ["search_requests", "decision_register"],
        "announced_listings",
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_incremental_load_and_restart(
    spark, data, warehouse, name
):
    source_tables, failing_table = STREAMS[name]
    query = getattr(streams, name)
    tables = generate_edge_case_tables(seed=2)
    for table, rows in tables.items():
        data.add(table, rows[::2] if table in source_tables else rows)
    assert_matches_sql(query(spark, data.path, warehouse.root), data.path, name)

    for table in source_tables:
        data.add(table, tables[table][1::2])
    with stopping_before_commit(failing_table):
        query(spark, data.path, warehouse.root)
    assert_matches_sql(query(spark, data.path, warehouse.root), data.path, name)
    assert_matches_sql(query(spark, data.path, warehouse.root), data.path, name)

    if name == "stream_ingest":
        assert_matches_sql(
            warehouse.table("rejected_rows").read(), data.path, "rejected_rows"
        )
    if name == "stream_merge_editions":
        quarantined = sort_rows(
            warehouse.table("unusable_documents").read().select("doc_id")
        )
        failed = sort_rows(
            run_sql(
                data.path,
                "SELECT doc_id FROM extracted_docs WHERE error_text IS NOT NULL",
            )
        )
        assert set(failed) < set(quarantined) and len(set(quarantined)) == len(
            quarantined
        )


def test_stale_source_alert_is_raised_then_withdrawn_by_late_load(
    spark, data, warehouse
):
    def make_run(run_id: int, url: str, days: int) -> tuple:
        return run_id, url, parse_timestamp("2025-01-01", days=days), None, 0, 0

    def process_runs(*runs: tuple) -> list[tuple]:
        data.add("run_log", list(runs))
        return sort_rows(streams.stream_stale_sources(spark, data.path, warehouse.root))

    assert process_runs(make_run(1, "quiet", 0), make_run(2, "busy", 10)) == []
    assert process_runs(make_run(3, "busy", 12)) == [
        ("quiet", parse_timestamp("2025-01-01"), None, 288)
    ]
    assert process_runs(make_run(4, "quiet", 6)) == []


def test_late_data_withdraws_refusal_alert_and_events_are_logged_exactly_once(
    spark, data, warehouse
):
    def add_decisions(first_id: int, week: str, refused: int, approved: int) -> None:
        decisions = enumerate(["Refused"] * refused + ["Approved"] * approved, first_id)
        data.add(
            "decision_register",
            [
                (n, n, decision, "a.pdf", parse_date(week), None, parse_timestamp(week))
                for n, decision in decisions
            ],
        )

    def run_stream() -> list[tuple]:
        return sort_rows(
            streams.stream_refusal_rate_alerts(spark, data.path, warehouse.root)
        )

    data.add(
        "listing_pages",
        [
            (
                1,
                "office",
                parse_timestamp("2025-01-01"),
                200,
                build_listing_page("a.pdf"),
            )
        ],
    )
    add_decisions(0, "2025-01-06", refused=10, approved=90)
    add_decisions(100, "2025-03-31", refused=25, approved=75)
    assert run_stream() == [("office", parse_date("2025-03-31"), 100, 25, 0.1, 5.0)]
    add_decisions(200, "2025-01-12", refused=40, approved=60)
    with stopping_before_commit("refusal_alerts"):
        run_stream()
    assert run_stream() == []
    log = (
        warehouse.table("refusal_alert_log")
        .read()
        .select("revision", "week_start", "event")
    )
    assert sort_rows(log) == [
        (1, parse_date("2025-03-31"), "raised"),
        (2, parse_date("2025-03-31"), "withdrawn"),
    ]


@pytest.mark.parametrize(
    "name", ["stream_new_files", "stream_stale_sources", "stream_decision_alerts"]
)
def test_small_incremental_batch_avoids_full_state_scan(
    spark, data, warehouse, monkeypatch, name
):
    def add_batch(numbers: range, date_str: str) -> None:
        data.add(
            "listing_pages",
            [
                (
                    n,
                    "https://a.example/",
                    parse_timestamp(date_str),
                    200,
                    build_listing_page(f"{n}.pdf"),
                )
                for n in numbers
            ],
        )
        data.add(
            "run_log",
            [
                (n, f"office {n}", parse_timestamp("2025-01-01", seconds=n), None, 0, 0)
                for n in numbers
            ],
        )
        data.add(
            "search_requests",
            [
                (n, str(n), 1, parse_timestamp(date_str), parse_timestamp(date_str))
                for n in numbers
            ],
        )
        data.add(
            "decision_register",
            [
                (
                    n,
                    n,
                    "Refused",
                    "a.pdf",
                    None,
                    None,
                    parse_timestamp(date_str, days=1),
                )
                for n in numbers
            ],
        )

    add_batch(range(0, 1000, 2), "2024-01-01")
    getattr(streams, name)(spark, data.path, warehouse.root)

    scanned_row_counts = []
    fully_read_tables = set()
    read_within = Table.read_within
    read = Table.read

    def spy_read_within(table, *args):
        scanned_row_counts.append(count_scanned_rows(df := read_within(table, *args)))
        return df

    monkeypatch.setattr(Table, "read_within", spy_read_within)
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: fully_read_tables.add(table.path.rpartition("/")[2])
        or read(table),
    )
    add_batch(range(111, 1000, 700), "2025-01-01")
    getattr(streams, name)(spark, data.path, warehouse.root)
    assert scanned_row_counts and max(scanned_row_counts) <= 2
    assert fully_read_tables <= {"download_queue", "silence_alerts", "notice_outbox"}
