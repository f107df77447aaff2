"""Tests for the warehouse output of batch jobs, including interrupted and repeated runs."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from registerflow.jobs import load
from registerflow.jobs.download import manifest_table, unpack_responses
from registerflow.operators.statistics import get_freshness
from registerflow.plans import harvesting, loading, reporting, searching
from registerflow.session import temporary_settings
from registerflow.sources.folders import read_file
from tests.documents import build_decision_list_pdf, build_listing_page
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    parse_date,
    create_df,
    to_local_path,
    stopping_before_commit,
    sort_rows,
)

MAY_FILE = "1_to_7_May_2024.pdf"
MAY_PERIOD = parse_date("2024-05-01"), parse_date("2024-05-07")
OVERLONG_FILE_NAME = "名" * 100 + ".pdf"
OLD_TIMESTAMP = parse_timestamp("2024-06-01")


def is_recent(timestamp: datetime) -> bool:
    return abs(datetime.now(UTC).replace(tzinfo=None) - timestamp) < timedelta(
        minutes=10
    )


def stored(
    number: int, decision: str, file_name: str = MAY_FILE, period: tuple = MAY_PERIOD
) -> tuple:
    return number, number, decision, file_name, *period, OLD_TIMESTAMP


def get_decisions_with_recency(warehouse) -> dict[int, tuple[str, bool]]:
    rows = warehouse.register().read().collect()
    assert len({row.application_number for row in rows}) == len(rows)
    return {
        row.application_number: (row.decision, is_recent(row.processed_date))
        for row in rows
    }


def test_downloads_are_complete_and_idempotent(spark, data, warehouse):
    base_url = "https://office.example/"
    bodies = {"a b%20.pdf": bytes(range(256)), "_empty.pdf": b""}
    data.add(
        "listing_pages",
        [
            (
                1,
                base_url,
                OLD_TIMESTAMP,
                200,
                build_listing_page(
                    *bodies, "held.pdf", "untried.pdf", OVERLONG_FILE_NAME
                ),
            )
        ],
    )
    responses = {**bodies, "held.pdf": b"again", OVERLONG_FILE_NAME: b"nameless"}
    data.add(
        "file_responses",
        [
            (n, base_url + name, OLD_TIMESTAMP, 200, body)
            for n, (name, body) in enumerate(responses.items())
        ],
    )
    data.add("held_files", [("held.pdf", 5, OLD_TIMESTAMP)])

    with stopping_before_commit("held_files"):
        harvesting.download_new_files(spark, data.path, warehouse.root)
    assert manifest_table(warehouse).read().isEmpty()
    report_df = harvesting.download_new_files(spark, data.path, warehouse.root)
    saved_statuses = dict.fromkeys([*bodies, OVERLONG_FILE_NAME], "saved")
    unsaved_statuses = {"untried.pdf": "no_response"}
    assert (
        dict(report_df.select("file_name", "status").collect())
        == saved_statuses | unsaved_statuses
    )
    assert {
        file.name: file.read_bytes()
        for file in to_local_path(warehouse.path("downloads")).glob("*.pdf")
    } == bodies
    assert read_file(warehouse.path("downloads"), OVERLONG_FILE_NAME) == b"nameless"

    rerun_df = harvesting.download_new_files(spark, data.path, warehouse.root)
    assert dict(rerun_df.select("file_name", "status").collect()) == unsaved_statuses
    manifest_df = manifest_table(warehouse).read().select("file_name", "size_bytes")
    assert sort_rows(manifest_df) == [
        ("_empty.pdf", 0),
        ("a b%20.pdf", 256),
        ("held.pdf", 5),
        (OVERLONG_FILE_NAME, 8),
    ]


def test_download_replaces_stale_file_and_isolates_directory_conflict(
    spark, data, warehouse
):
    base_url = "https://office.example/"
    file_names = ["a.pdf", "old.pdf", "z.pdf"]
    data.add(
        "listing_pages",
        [(1, base_url, OLD_TIMESTAMP, 200, build_listing_page(*file_names))],
    )
    data.add(
        "file_responses",
        [
            (n, base_url + name, OLD_TIMESTAMP, 200, b"the real body")
            for n, name in enumerate(file_names)
        ],
    )
    download_dir = to_local_path(warehouse.path("downloads"))
    (download_dir / "old.pdf").mkdir(parents=True)
    (download_dir / "a.pdf").write_bytes(b"old")

    report_df = harvesting.download_new_files(spark, data.path, warehouse.root).select(
        "file_name", "status", "size_bytes"
    )
    assert sort_rows(report_df) == [
        ("a.pdf", "saved", 13),
        ("old.pdf", "failed", None),
        ("z.pdf", "saved", 13),
    ]
    assert (download_dir / "a.pdf").read_bytes() == b"the real body"
    assert [file.read_bytes() for file in download_dir.glob(".*.replaced")] == [b"old"]
    assert sort_rows(manifest_table(warehouse).read().select("file_name")) == [
        ("a.pdf",),
        ("z.pdf",),
    ]


def test_load_tolerates_stale_blocked_and_missing_files(spark, warehouse):
    urls = [
        f"https://office.example/{name}.pdf" for name in ("stale", "blocked", "gone")
    ]
    responses = [
        (n, url, OLD_TIMESTAMP, 200, build_decision_list_pdf((n, "Refused")))
        for n, url in enumerate(urls)
    ]
    download_dir = to_local_path(warehouse.path("downloads"))
    (download_dir / "blocked.pdf").mkdir(parents=True)
    (download_dir / "stale.pdf").write_bytes(build_decision_list_pdf((9, "Approved")))
    files_df = unpack_responses(
        warehouse, create_df(spark, responses, "file_responses")
    )
    (download_dir / "gone.pdf").unlink()

    assert sort_rows(
        load.load_files(warehouse, files_df).select("application_number")
    ) == [(0,)]
    assert sort_rows(warehouse.table("unreadable_files").read()) == [
        ("blocked.pdf",),
        ("gone.pdf",),
    ]


def test_rebuild_from_sample_data_uses_utc_and_writes_load_report(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.001")
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        register_df = loading.rebuild_register(spark, data_dir, warehouse.root)
    assert_matches_sql(register_df.drop("processed_date"), data_dir, "stream_ingest")
    assert_matches_sql(
        warehouse.table("rejected_rows").read(), data_dir, "rejected_rows"
    )
    assert is_recent(register_df.first().processed_date)
    totals_df = warehouse.table("load_report").read().groupBy("level").sum("records")
    assert dict(totals_df.collect()) == dict.fromkeys(
        ["file", "decision", "total"], register_df.count()
    )


def test_interrupted_rebuild_preserves_previous_register(spark, warehouse):
    warehouse.register(
        initial=create_df(spark, [stored(1, "Refused")], "decision_register")
    )
    extracted_df = create_df(
        spark, [(MAY_FILE, 1, 1, 1, ["2", "Approved"])], "extracted_rows"
    )
    with stopping_before_commit("decision_register"):
        load.rebuild(warehouse, extracted_df)
    assert get_decisions_with_recency(warehouse) == {1: ("Refused", False)}
    load.rebuild(warehouse, extracted_df)
    assert get_decisions_with_recency(warehouse) == {2: ("Approved", True)}


def test_folder_load_includes_hidden_files_and_skips_subfolders(spark, data, warehouse):
    bodies = [
        (MAY_FILE, build_decision_list_pdf((1, "Approved"), (1, "Refused"), (2, ""))),
        (f"mirror/{MAY_FILE}", build_decision_list_pdf((9, "Approved"))),
        ("._a:b[1].pdf", build_decision_list_pdf((1, "Refused"))),
        (OVERLONG_FILE_NAME, build_decision_list_pdf((1, "Refused"))),
        ("upper.PDF", build_decision_list_pdf((9, "Approved"))),
        ("", build_decision_list_pdf((9, "Approved"))),
        ("empty.pdf", b""),
    ]
    base_url = "https://office.example/"
    data.add(
        "file_responses",
        [
            (n, base_url + name, OLD_TIMESTAMP, 200, body)
            for n, (name, body) in enumerate(bodies)
        ],
    )
    subfolder = to_local_path(warehouse.path("downloads/old.pdf"))
    subfolder.mkdir(parents=True)
    (subfolder / "inner.pdf").write_bytes(build_decision_list_pdf((9, "Approved")))

    register_df = loading.load_pdf_folder(spark, data.path, warehouse.root).drop(
        "processed_date"
    )
    undated_rows = [
        (1, name, "Refused", None, None)
        for name in ("._a:b[1].pdf", OVERLONG_FILE_NAME)
    ]
    assert sort_rows(register_df) == sort_rows(
        [
            (1, MAY_FILE, "Approved", *MAY_PERIOD),
            (2, MAY_FILE, "N/A", *MAY_PERIOD),
            *undated_rows,
        ]
    )
    assert sort_rows(warehouse.table("unreadable_files").read()) == [("empty.pdf",)]
    assert load.load_folder(warehouse, warehouse.path("missing")).isEmpty()


def test_append_preserves_existing_rows_and_is_idempotent(spark, warehouse):
    warehouse.register(
        initial=create_df(spark, [stored(1, "Refused")], "decision_register")
    )
    pages = [[[["1", "Approved"], ["2", "Approved"], ["x", "Approved"]]]]
    docs_df = create_df(
        spark,
        [
            (1, MAY_FILE, OLD_TIMESTAMP, pages, None),
            (2, "b.pdf", OLD_TIMESTAMP, pages, "timeout"),
        ],
        "extracted_docs",
    )
    assert [load.append_documents(warehouse, docs_df).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert get_decisions_with_recency(warehouse) == {
        1: ("Refused", False),
        2: ("Approved", True),
    }
    rejected_df = (
        warehouse.table("rejected_document_rows").read().select("doc_id", "reason")
    )
    assert sort_rows(rejected_df) == [(1, "not_digits"), (2, "failed")]


def test_resume_records_progress_only_after_rows_are_committed(spark, warehouse):
    warehouse.register(
        initial=create_df(spark, [stored(1, "Refused")], "decision_register")
    )
    manifest_df = create_df(spark, [(MAY_FILE, 1, OLD_TIMESTAMP)], "held_files")
    extracted_df = create_df(
        spark,
        [(MAY_FILE, 1, 1, number, [str(number), "Approved"]) for number in (1, 2)],
        "extracted_rows",
    )
    with stopping_before_commit("decision_register"):
        load.resume(warehouse, manifest_df, extracted_df)
    with pytest.raises(LookupError):
        warehouse.table("load_progress")
    assert sort_rows(load.resume(warehouse, manifest_df, extracted_df)) == [
        (MAY_FILE, 1, 1, 2, "resumed")
    ]
    assert sort_rows(load.resume(warehouse, manifest_df, extracted_df)) == [
        (MAY_FILE, 2, 0, 2, "complete")
    ]


def test_dashboard_json_is_fully_overwritten(spark, data, warehouse):
    def publish_and_read_dashboard() -> dict:
        reporting.dashboard_payload(spark, data.path, warehouse.root)
        return json.loads(
            to_local_path(warehouse.path("dashboard.json")).read_text(encoding="utf-8")
        )

    assert publish_and_read_dashboard()["labels"] == []
    data.add("decision_register", [stored(1, "Refused"), stored(2, "N/A")])
    dates = {"start_date": "2024年05月01日", "end_date": "2024年05月07日"}
    assert publish_and_read_dashboard() == {
        "labels": ["5月1日-7日"],
        "total_applications": [2],
        "refused_count": [1],
        "refusal_rate": [50.0],
        "summary": {
            "total_apps": 2,
            "total_refused": 1,
            "avg_refusal_rate": 50.0,
            **dates,
        },
    }


def test_responses_are_exported_as_json_lines(spark, data, warehouse):
    data.add("decision_register", [stored(1, "Refused")])
    data.add(
        "search_requests",
        [
            (1, "01", None, OLD_TIMESTAMP, OLD_TIMESTAMP),
            (2, " 02", None, OLD_TIMESTAMP, OLD_TIMESTAMP),
        ],
    )
    searching.search_responses(spark, data.path, warehouse.root)
    files = to_local_path(warehouse.export_folder("search_responses")).glob("*.json")
    lines = sorted(
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    )
    listing = {
        "application_number": 1,
        "decision": "Refused",
        "week": "5月1日-7日",
        "source_file": MAY_FILE,
    }
    listing["processed_date"] = "2024-06-01T00:00:00.000000"
    assert [json.loads(line) for line in lines] == [
        {"request_id": 1, "success": True, "results": [listing], "count": 1},
        {"request_id": 2, "success": False, "message": "未找到申请号 02 的记录"},
    ]


def test_freshness_uses_row_and_file_timestamps(spark, data, warehouse):
    last_processed, display_text, stored_at = reporting.last_update(
        spark, data.path
    ).first()
    assert (last_processed, display_text) == (None, "无法获取") and is_recent(stored_at)
    assert sort_rows(get_freshness(warehouse.register().read())) == [
        (None, "无法获取", None)
    ]
    data.add("decision_register", [stored(1, "Refused")])
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        last_processed, display_text, stored_at = reporting.last_update(
            spark, data.path
        ).first()
    assert (last_processed, display_text) == (
        OLD_TIMESTAMP,
        "2024年06月01日 00:00:00",
    ) and is_recent(stored_at)
