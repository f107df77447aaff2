"""Integration tests for jobs, streams and reports that share one warehouse."""

import json
from itertools import pairwise

import pytest
from registerflow.plans import harvesting, reporting, searching, streams
from tests.documents import build_decision_list_pdf, build_listing_page
from tests.support import (
    parse_timestamp,
    parse_date,
    to_local_path,
    stopping_before_commit,
    sort_rows,
)

MAY = "1_to_7_May_2024.pdf"
JUNE = "1_to_7_June_2024.pdf"
MAY_PERIOD = (parse_date("2024-05-01"), parse_date("2024-05-07"))
JUNE_PERIOD = (parse_date("2024-06-01"), parse_date("2024-06-07"))
PROCESSED_AT = parse_timestamp("2024-07-01")


def test_end_to_end_refresh_recovers_from_interruption_and_is_idempotent(
    spark, data, warehouse
):
    base_url = "https://office.example/"
    existing_rows = [(2, 1, "Approved"), (1, 1, "Refused"), (3, 2, "Approved")]
    data.add(
        "decision_register",
        [(*row, MAY, *MAY_PERIOD, PROCESSED_AT) for row in existing_rows],
    )
    data.add("held_files", [(MAY, 1, PROCESSED_AT)])
    data.add(
        "listing_pages",
        [
            (
                1,
                base_url,
                PROCESSED_AT,
                200,
                build_listing_page(MAY, "dead.pdf", "junk.pdf", JUNE, "plain.pdf"),
            )
        ],
    )
    bodies = {
        JUNE: build_decision_list_pdf((1, "Refused"), (7, "Refused")),
        "plain.pdf": build_decision_list_pdf((9, "Refused")),
    }
    bodies |= {"dead.pdf": None, "junk.pdf": b"<html>"}
    data.add(
        "file_responses",
        [
            (n, base_url + name, PROCESSED_AT, 200, body)
            for n, (name, body) in enumerate(bodies.items())
        ],
    )
    data.add(
        "extracted_docs",
        [(1, JUNE, PROCESSED_AT, [[[["1", "Approved"], ["8", "Approved"]]]], None)],
    )
    data.add(
        "search_requests",
        [
            (n, text, 1, PROCESSED_AT, PROCESSED_AT)
            for n, text in [(1, "1"), (1, "1"), (2, "02"), (3, "7")]
        ],
    )

    with stopping_before_commit("loaded_downloads"):
        harvesting.refresh_and_publish(spark, data.path, warehouse.root)
    register_snapshots = []
    for _ in range(2):
        assert sort_rows(
            harvesting.refresh_and_publish(spark, data.path, warehouse.root)
        ) == [
            (None, None, "None 至 None", 1, 1, 100.0, 0, 0),
            (*MAY_PERIOD, "5月1日-7日", 2, 1, 50.0, 2, 2),
            (*JUNE_PERIOD, "6月1日-7日", 2, 0, 0.0, 0, 1),
        ]
        register_snapshots.append(sort_rows(warehouse.register().read()))
    assert register_snapshots[0] == register_snapshots[1]
    assert sort_rows(warehouse.table("refresh_problems").read()) == [
        ("dead.pdf", "failed"),
        ("junk.pdf", "unreadable"),
    ]
    assert (
        json.loads(to_local_path(warehouse.path("dashboard.json")).read_bytes())[
            "summary"
        ]["total_apps"]
        == 5
    )
    responses_df = searching.search_responses(spark, data.path, warehouse.root).select(
        "request_id", "result_count"
    )
    assert sort_rows(responses_df) == [(1, 2), (2, 1), (3, 0)]
    assert (
        reporting.last_update(spark, data.path, warehouse.root).first().last_processed
        > PROCESSED_AT
    )


def test_index_splits_hot_key_and_serves_lookups_until_register_changes(
    spark, data, warehouse
):
    def lookup(application_number: int):
        return searching.lookup_one(
            spark, data.path, application_number, warehouse.root
        )

    assert (
        searching.index_register(spark, data.path, warehouse.root).collect()
        == lookup(1).collect()
        == []
    )
    rows = [
        (n, 2000 if n % 2 else n, " odd\n", MAY, None, MAY_PERIOD[1], PROCESSED_AT)
        for n in range(8000)
    ]
    register_df = data.add("decision_register", rows)
    indexed_df = searching.index_register(spark, data.path, warehouse.root)
    assert sort_rows(indexed_df.select(*register_df.columns)) == sort_rows(rows)
    file_stats = sorted(
        indexed_df.groupBy("first_number", "last_number", "data_file").count().collect()
    )
    assert all(
        previous.last_number <= current.first_number
        for previous, current in pairwise(file_stats)
    )
    assert max(stats["count"] for stats in file_stats) <= 2000

    assert (lookup(2000).count(), lookup(7000).count(), lookup(-1).count()) == (
        4001,
        1,
        0,
    )
    assert ["register_index" in file for file in lookup(7000).inputFiles()] == [True]
    data.add(
        "decision_register", [(9000, 7000, "Refused", JUNE, *JUNE_PERIOD, PROCESSED_AT)]
    )
    assert lookup(7000).count() == 2
