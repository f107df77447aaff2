"""Tests for fetching with stubbed HTTP responses; no test opens a network connection."""

import io
from urllib.error import HTTPError

from registerflow.jobs.fetch import refresh_live
from registerflow.jobs.refresh import WeeklyRefresh
from registerflow.plans.harvesting import fetch_live_sources
from registerflow.sources import web
from tests.documents import build_decision_list_pdf, build_listing_page
from tests.support import parse_timestamp, create_df, sort_rows

SITE_URL = "https://office.example/"


def make_stub_fetcher(responses_by_url: dict[str, list[tuple]]) -> web.Fetcher:
    """Build a fetcher that returns each URL's responses in order and raises on an unexpected timeout value."""

    def stub_get(url: str, timeout: float) -> tuple:
        if timeout != (30 if url.endswith(".pdf") else 15):
            raise ValueError(f"unexpected timeout for {url}")
        return responses_by_url[url].pop(0)

    return web.Fetcher(stub_get, first_pause_seconds=0)


def test_fetches_only_new_files_and_retries_only_transient_failures(
    spark, data, warehouse
):
    data.add(
        "listing_pages",
        [
            (page_id, SITE_URL, parse_timestamp("2025-01-01"), 200, "")
            for page_id in (1, 2)
        ],
    )
    data.add("held_files", [("held.pdf", 1, parse_timestamp("2025-01-01"))])
    responses_by_url = {
        SITE_URL: [
            (
                200,
                build_listing_page(
                    "held.pdf", "flaky.pdf", "gone.pdf", "silent.pdf"
                ).encode()
                + b"\xff",
            )
        ],
        SITE_URL + "flaky.pdf": [(503, None), (429, None), (200, b"%PDF")],
        SITE_URL + "gone.pdf": [(404, None)],
        SITE_URL + "silent.pdf": [(None, None)] * 3,
    }
    attempts_df = fetch_live_sources(
        spark, data.path, warehouse.root, make_stub_fetcher(responses_by_url)
    )
    expected = [
        (url, status)
        for url, responses in responses_by_url.items()
        for status, _ in responses
    ]
    assert sort_rows(attempts_df.select("url", "http_status")) == sort_rows(expected)
    assert sort_rows(
        warehouse.table("file_responses").read().select("content").dropna()
    ) == [(b"%PDF",)]


def test_live_refresh_loads_once_and_skips_publisher_on_rerun(spark, warehouse):
    job = WeeklyRefresh(warehouse)
    publishers_df = create_df(spark, [(SITE_URL,)], "url STRING")
    responses_by_url = {
        SITE_URL: [(200, build_listing_page("a.pdf").encode())],
        SITE_URL + "a.pdf": [(200, build_decision_list_pdf((7, "Refused")))],
    }
    assert sort_rows(
        refresh_live(job, publishers_df, make_stub_fetcher(responses_by_url)).select(
            "outcome"
        )
    ) == [("loaded",)]
    assert refresh_live(job, publishers_df, make_stub_fetcher({})).isEmpty()
    assert sort_rows(job.registers.read().select("application_number", "decision")) == [
        (7, "Refused")
    ]


def test_http_get_reports_failures_instead_of_raising(monkeypatch):
    class StubResponse(io.BytesIO):
        status = 200

    def stub_urlopen(request, timeout):
        if "gone" in request.full_url:
            raise HTTPError(request.full_url, 404, "Not Found", None, None)
        if timeout < 1:
            raise TimeoutError
        return StubResponse(request.full_url.encode())

    monkeypatch.setattr(web, "urlopen", stub_urlopen)
    assert web.http_get(SITE_URL + "é a%20b.pdf", 30) == (
        200,
        b"https://office.example/%C3%A9%20a%20b.pdf",
    )
    assert web.http_get(SITE_URL + "gone.pdf", 30) == (404, None)
    assert web.http_get(SITE_URL, 0.5) == (None, None)
    assert web.http_get("file:///etc/secret.pdf", 30) == (None, None)
