"""Tests for writing and reading WARC archives, using synthetic pages and corrupt records."""

import gzip
import hashlib
import io
import random
import re
from base64 import b32encode

import pyarrow.parquet as pq
import pytest

from registerflow.llm import queries, warc, warc_records
from tests.llm.corpus import create_documents_df, to_sorted_tuples, generate_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def member(block: bytes, **headers: str) -> bytes:
    return warc_records.compress_record({"WARC-Type": "resource"} | headers, block, 6)


def make_tampered_member(block: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(block)).replace(old, new))


def read_record_problems(archive: bytes) -> list[str | None]:
    return [record.problem for record in warc_records.read_records(io.BytesIO(archive))]


def brute_force_record_metadata(pages: list[tuple]) -> list[tuple]:
    responses, rows = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is None, -(page[0] or 0))
    ):
        payload = (html or "").encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in responses else "response"
        rows.append(
            (page_id, len(payload), digest, record_type, responses.get(payload), None)
        )
        responses.setdefault(payload, page_id)
    return to_sorted_tuples(rows)


@pytest.mark.parametrize("chunk", [1, 7, 1 << 14])
def test_framing_uses_content_length_regardless_of_block_content(monkeypatch, chunk):
    monkeypatch.setattr(warc_records, "CHUNK_BYTES", chunk)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        member(b"nested"),
        random.Random(0).randbytes(40_000),
        b"0" * 70_000,
    ]
    members = list(map(member, blocks))
    records = list(warc_records.read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:count])) for count in range(5)
    ]


def test_very_large_header_round_trips():
    url = "https://example.org/" + "a" * (65 << 20)
    member = warc_records.compress_record({"WARC-Target-URI": url}, b"x", 1)
    (record,) = warc_records.read_records(io.BytesIO(member))
    assert (record.problem, record.payload, len(record.headers["warc-target-uri"])) == (
        None,
        b"x",
        len(url),
    )


def test_corrupt_record_is_reported_and_reading_continues():
    members = [
        make_tampered_member(b"hello", b"hello", b"jello"),
        make_tampered_member(b"hello", b"Length: 5", b"Length: 4"),
        make_tampered_member(b"hello", b"Length: 5", b"Length: 6"),
        make_tampered_member(b"hello", b"Length: 5", b"Length: five"),
        gzip.compress(b"no record"),
        member(b"hello", **{"WARC-Payload-Digest": "sha1:AAAA"}),
        member(
            b"hello",
            **{"WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'hello').hexdigest()}"},
        ),
    ]
    expected = [
        "bad_block_digest",
        "bad_length",
        "bad_length",
        "bad_header",
        "bad_header",
        "bad_payload_digest",
        None,
    ]
    assert read_record_problems(b"".join(members)) == expected


def test_corrupt_gzip_member_stops_reading():
    valid_member = member(b"hello")
    assert read_record_problems(b"") == []
    assert all(
        read_record_problems(valid_member + valid_member[:length])
        == [None, "truncated"]
        for length in range(1, len(valid_member))
    )
    assert read_record_problems(valid_member + b"not gzip" + valid_member) == [
        None,
        "bad_gzip",
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "https://a.example/", "<p>same</p>"),
        (3, "https://a.example/é \r\nWARC-Type: forged", "<p>same</p>"),
        (4, "https://a.example/4", "<p>twice</p>"),
        (4, "https://a.example/4", "<p>twice</p>"),
        (None, None, "漢字\r\n\r\n\0"),
        (5, "https://a.example/long", generate_text(1, 200_000)),
        *(
            (page_id, f"https://hot.example/{page_id}", generate_text(page_id % 2, 50))
            for page_id in range(10, 200)
        ),
    ]
    archives_df = warc.write_archives(
        create_documents_df(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        archive_bytes=10_000,
    )
    records_df = warc.read_archives(archives_df)
    assert to_sorted_tuples(
        warc.resolve_revisits(records_df).collect()
    ) == brute_force_record_metadata(pages)
    assert {row.payload for row in records_df.collect()} == {
        (html or "").encode() for *_, html in pages
    }

    files = list(tmp_path.iterdir())
    assert sorted(file.stat().st_size for file in files) == sorted(
        row.bytes for row in archives_df.collect()
    )
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 3 and len(
        set(re.findall(rb"WARC-Record-ID: (.*)", content))
    ) == len(pages)

    unresolved_df = warc.resolve_revisits(
        records_df.filter("headers['warc-type'] = 'revisit'")
    )
    assert {row.problem for row in unresolved_df.collect()} == {"no_response"}


def test_empty_table(spark, tmp_path):
    archives_df = warc.write_archives(
        create_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        warc.resolve_revisits(warc.read_archives(archives_df)).collect()
        == list(tmp_path.iterdir())
        == []
    )


def test_sample_pages(spark, sample_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert to_sorted_tuples(
        queries.archived_pages(spark, sample_dir).collect()
    ) == brute_force_record_metadata(pages)
