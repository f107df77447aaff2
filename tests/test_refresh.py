"""Tests for the weekly refresh, using a sequential replay of runs as the reference."""

import hashlib
import random

import pytest

from registerflow.jobs.refresh import WeeklyRefresh
from registerflow.operators.replay import (
    STEP_KEY,
    bundle_links,
    build_step_chains,
    replay_saves,
)
from registerflow.plans import sql
from registerflow.plans.harvesting import weekly_refresh
from registerflow.plans.inputs import read_register
from tests.awkward import generate_edge_case_tables
from tests.documents import build_decision_list_pdf, build_listing_page
from tests.support import (
    parse_timestamp,
    parse_date,
    create_df,
    to_local_path,
    run_sql,
    stopping_before_commit,
    read_stored_rows,
    sort_rows,
)


def replay_in_order(data_dir: str) -> list[tuple]:
    links = run_sql(
        data_dir, f"FROM ({sql.statement('harvest_links')}) ORDER BY pos"
    ).to_pylist()
    existing_files = {
        row["file_name"] for row in read_stored_rows(data_dir, "held_files")
    }
    fetchable_urls = {
        row["url"]
        for row in read_stored_rows(data_dir, "file_responses")
        if is_successful_fetch(row, "content")
    }
    successful_runs = [
        run
        for run in read_stored_rows(data_dir, "run_log")
        if run["download_code"] == run["parse_code"] == 0
    ]
    closed_weeks = {
        (run["url"], f"{run['started_at']:%Y-%U}") for run in successful_runs
    }
    saved_files, ledger = set(), []
    for page in sorted(
        read_stored_rows(data_dir, "listing_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        url = page["url"]
        week = f"{page['fetched_at']:%Y-%U}"
        saved_count_before = len(saved_files)
        page_links = [link for link in links if link["page_id"] == page["page_id"]]
        if (url, week) in closed_weeks:
            outcome = "skipped"
        elif not page_links:
            outcome = "no_links" if is_successful_fetch(page, "html") else "error"
        else:
            outcome = "nothing_new"
            for link in page_links:
                if (
                    link["file_name"] in existing_files
                    or (url, link["file_name"]) in saved_files
                ):
                    continue
                outcome = "loaded" if link["abs_url"] in fetchable_urls else "error"
                if outcome == "error":
                    break
                saved_files.add((url, link["file_name"]))
        if outcome == "loaded":
            closed_weeks.add((url, week))
        ledger.append(
            (page["page_id"], url, week, outcome, len(saved_files) - saved_count_before)
        )
    return ledger


def is_successful_fetch(response: dict, body_column: str) -> bool:
    return (
        response["http_status"] is not None
        and response["http_status"] < 400
        and response[body_column] is not None
    )


def test_refresh_matches_sequential_replay_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert sort_rows(weekly_refresh(spark, data_dir)) == sort_rows(
        replay_in_order(data_dir)
    )


def test_refresh_matches_sequential_replay_on_edge_cases(spark, data):
    for table_name, rows in generate_edge_case_tables(seed=3).items():
        data.add(table_name, rows[:8] if table_name == "run_log" else rows)
    expected = replay_in_order(data.path)
    assert {row[3] for row in expected} == {
        "skipped",
        "error",
        "no_links",
        "loaded",
        "nothing_new",
    }
    assert sort_rows(weekly_refresh(spark, data.path)) == sort_rows(expected)


LINKS_SCHEMA = """url STRING, week_key STRING, fetched_at TIMESTAMP_NTZ, page_id BIGINT, pos BIGINT,
    file_name STRING, fetchable BOOLEAN"""


def test_replay_saves_matches_sequential_replay_on_random_histories(spark):
    rng = random.Random(4)
    links = []
    expected = []
    saved_files = set()
    closed_weeks = set()
    for page_id in range(3000):
        url, week = str(page_id // 60), str(page_id // 4)
        page_links = [
            (pos, str(page_id // 2 + rng.randrange(6)), rng.random() < 0.75)
            for pos in range(rng.randrange(6))
        ]
        links += [
            (url, week, parse_timestamp("2025-01-01"), page_id, *link)
            for link in page_links
        ]
        run_saves, run_succeeded = [], True
        for pos, name, fetchable in page_links if week not in closed_weeks else []:
            if (url, name) not in saved_files and (
                run_succeeded := run_succeeded and fetchable
            ):
                saved_files.add((url, name))
                run_saves.append((page_id, pos, name))
        if run_saves and run_succeeded:
            closed_weeks.add(week)
        expected += [(*save, run_succeeded) for save in run_saves]
    result_df = replay_saves(create_df(spark, links, LINKS_SCHEMA)).select(
        "page_id", "pos", "file_name", "closes_week"
    )
    assert sort_rows(result_df) == sort_rows(expected)


def test_large_growing_page_is_bundled_into_one_step_per_run(spark):
    links_df = spark.range(20 * 10_000).selectExpr(
        "id DIV 10000 AS page_id", "id % 10000 + 1 AS pos"
    )
    links_df = links_df.filter("pos <= 500 * (page_id + 1)").selectExpr(
        "'hot' AS url",
        "string(page_id) AS week_key",
        "TIMESTAMP_NTZ '2025-01-01' AS fetched_at",
        "*",
        "string(pos) AS file_name",
        "true AS fetchable",
    )
    steps = bundle_links(links_df).groupBy(*STEP_KEY).count().collect()
    assert [step["count"] for step in steps] == [500] * 20


def test_publisher_with_dead_link_is_split_into_one_chain_per_week(spark):
    links = [
        ("hot", str(page_id // 2), parse_timestamp("2025-01-01"), page_id, *link)
        for page_id in range(400)
        for link in [(0, f"new {page_id}", True), (1, "dead", False)]
    ]
    chains_df = (
        build_step_chains(bundle_links(create_df(spark, links, LINKS_SCHEMA)))
        .select("week_key", "chain")
        .distinct()
    )
    assert sort_rows(chains_df) == sort_rows(
        [(str(week), week + 1) for week in range(200)]
    )


def test_weeks_with_unresolved_save_dependency_share_one_chain(spark):
    # Whether run 1 saves `b` depends on run 0, so run 3 depends on both.
    runs = [("w1", "a"), ("w1", "b"), ("w2", "c"), ("w3", "b"), ("w4", "d")]
    rows = [
        ("one", week, parse_timestamp("2025-01-01"), page_id, 0, name, True)
        for page_id, (week, name) in enumerate(runs)
    ]
    links_df = create_df(spark, rows, LINKS_SCHEMA)
    chains_df = build_step_chains(bundle_links(links_df)).select("page_id", "chain")
    assert sort_rows(chains_df) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 2)]
    assert sort_rows(replay_saves(links_df).select("page_id", "file_name")) == [
        (0, "a"),
        (2, "c"),
        (3, "b"),
        (4, "d"),
    ]


def test_stale_blocked_and_missing_files_do_not_affect_other_files(
    spark, data, warehouse
):
    base_url = "https://one.example/"
    file_names = ["stale.pdf", "blocked.pdf", "gone.pdf", "good.pdf"]
    data.add(
        "listing_pages",
        [
            (
                1,
                base_url,
                parse_timestamp("2025-01-13"),
                200,
                build_listing_page(*file_names),
            )
        ],
    )
    responses = [
        (
            n,
            base_url + name,
            parse_timestamp("2025-01-01"),
            200,
            build_decision_list_pdf((n, "Refused")),
        )
        for n, name in enumerate(file_names)
    ]
    data.add("file_responses", responses)
    publisher_dir = (
        to_local_path(warehouse.path("publisher_downloads"))
        / hashlib.sha256(base_url.encode()).hexdigest()
    )
    (publisher_dir / "blocked.pdf").mkdir(parents=True)
    (publisher_dir / "stale.pdf").write_bytes(b"old")
    with stopping_before_commit("publisher_registers"):
        weekly_refresh(spark, data.path, warehouse.root)
    (publisher_dir / "gone.pdf").unlink()

    job = WeeklyRefresh(warehouse)
    ledger_df = weekly_refresh(spark, data.path, warehouse.root)
    assert (
        sort_rows(ledger_df.select("outcome", "files_saved")) == [("error", 3)]
        and job.flags.read().isEmpty()
    )
    statuses = dict(job.loaded.read().drop("url").collect())
    assert statuses == {"stale.pdf": "ok", "gone.pdf": "unreadable", "good.pdf": "ok"}
    assert sort_rows(
        read_register(spark, data.path, warehouse.root).select("application_number")
    ) == [(0,), (3,)]


def test_failed_write_leaves_week_open_for_next_run(spark, data, warehouse):
    base_url = "https://one.example/"
    file_names = ["blocked.pdf", "second.pdf", "third.pdf"]
    pages = [
        (
            n,
            base_url,
            parse_timestamp("2025-01-13", days=n),
            200,
            build_listing_page(name),
        )
        for n, name in enumerate(file_names)
    ]
    responses = [
        (
            n,
            base_url + name,
            parse_timestamp("2025-01-01"),
            200,
            build_decision_list_pdf((n, "Refused")),
        )
        for n, name in enumerate(file_names)
    ]
    data.add("listing_pages", pages)
    data.add("file_responses", responses)
    publisher_dir = (
        to_local_path(warehouse.path("publisher_downloads"))
        / hashlib.sha256(base_url.encode()).hexdigest()
    )
    (publisher_dir / "blocked.pdf").mkdir(parents=True)

    job = WeeklyRefresh(warehouse)
    ledger_df = weekly_refresh(spark, data.path, warehouse.root)
    assert sort_rows(ledger_df.drop("url", "week_key")) == [
        (0, "error", 0),
        (1, "loaded", 1),
        (2, "skipped", 0),
    ]
    assert sort_rows(job.flags.read()) == [(base_url, "2025-02", 1)]
    assert sort_rows(job.registers.read().select("source_file")) == [("second.pdf",)]


@pytest.mark.parametrize("stopped_at", ["publisher_registers", "refresh_ledger"])
def test_interrupted_refresh_resumes_without_rewriting_files(
    spark, data, warehouse, stopped_at
):
    first_url = "https://one.example/"
    second_url = "https://two.example/"
    file_name = "6_to_12_January_2025.pdf"
    bodies = {
        first_url: build_decision_list_pdf((1, "Approved"), (1, "Refused")),
        second_url: build_decision_list_pdf((2, "Refused")),
    }
    fetches = [
        (1, first_url, 0, None),
        (2, first_url, 1, build_listing_page(file_name)),
        (3, first_url, 2, build_listing_page("later.pdf")),
    ]
    fetches += [(4, second_url, 0, build_listing_page(file_name, "dead.pdf"))]
    pages = [
        (page_id, url, parse_timestamp("2025-01-13", days=days), 200, html)
        for page_id, url, days, html in fetches
    ]
    data.add("listing_pages", pages)
    responses = [
        (index, url + file_name, parse_timestamp("2025-01-01"), 200, body)
        for index, (url, body) in enumerate(bodies.items())
    ]
    data.add(
        "file_responses",
        [
            *responses,
            (
                9,
                first_url + file_name,
                parse_timestamp("2025-01-02"),
                200,
                b"a later version",
            ),
        ],
    )
    job = WeeklyRefresh(warehouse)
    download_dir = to_local_path(warehouse.path("publisher_downloads"))
    files = {
        url: download_dir / hashlib.sha256(url.encode()).hexdigest() / file_name
        for url in bodies
    }

    with stopping_before_commit(stopped_at):
        weekly_refresh(spark, data.path, warehouse.root)
    assert job.flags.exists() == job.registers.exists()
    original_mtimes = [file.stat().st_mtime_ns for file in files.values()]

    ledger_df = weekly_refresh(spark, data.path, warehouse.root).select(
        "page_id", "outcome", "files_saved"
    )
    assert sort_rows(ledger_df) == [
        (1, "error", 0),
        (2, "loaded", 1),
        (3, "skipped", 0),
        (4, "error", 1),
    ]
    assert {url: file.read_bytes() for url, file in files.items()} == bodies
    assert [file.stat().st_mtime_ns for file in files.values()] == original_mtimes
    assert sort_rows(job.flags.read()) == [(first_url, "2025-02", 2)]
    assert sort_rows(
        job.registers.read().select(
            "url", "application_number", "decision", "date_range_start"
        )
    ) == [
        (first_url, 1, "Approved", parse_date("2025-01-06")),
        (second_url, 2, "Refused", parse_date("2025-01-06")),
    ]
