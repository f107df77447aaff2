"""Write web pages to WARC archives with payload deduplication, and read archives back.

Each task streams its own files to and from the shared file system. The manifest returned by
`write_archives` is the authoritative file list: a retried task writes new files, and orphaned
files from failed attempts never appear in a manifest.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, sha1, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from registerflow.llm.arrays import split_batches_by_size
from registerflow.llm.expressions import content_hash, text_or_empty
from registerflow.llm.warc_records import (
    compress_record,
    read_records,
    format_sha1_digest,
)
from registerflow.operators.joins import join_details
from registerflow.operators.ordering import last_per_key
from registerflow.session import task_count
from registerflow.sources.folders import resolve_file_system
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import qualify_path

BATCH_BYTES = 4 << 20
BUFFER_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    archive_bytes: int = 1 << 28,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each archive's `path`, `records` and `bytes`.

    Among rows with identical payloads, the one with the largest id becomes the response record and the rest,
    including exact duplicates of it, become revisit records. Null ids have the lowest priority, and the URL
    breaks ties. The id is stored in the `Page-ID` header. Null HTML is treated as empty, a null URL becomes
    `about:blank`, and characters not allowed in a header are percent-encoded. An archive rolls over once it
    reaches `archive_bytes`; records are never split. Other columns are ignored, and empty input writes no archives.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        content_hash(payload).alias("key"),
        "page_id",
        "url",
        unhex(sha1(payload)).alias("sha1"),
        length(payload).alias("size"),
        payload.alias("payload"),
    )
    # Drop the payload from duplicates before any shuffle, regardless of how many there are.
    page_metadata = hashed_pages.drop("payload")
    order_by = ["page_id", "url"]
    revisits = page_metadata.exceptAll(last_per_key(page_metadata, ["key"], order_by))
    records = last_per_key(hashed_pages, ["key"], order_by).unionByName(
        revisits, allowMissingColumns=True
    )
    crawl_id = uuid4()
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in split_batches_by_size(batches, "payload", BATCH_BYTES)
        )
        members = (
            compress_record(*_build_record(row, crawl_id, warc_date), compression_level)
            for row in rows
        )
        for first_member in members:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_archive(
                        chain([first_member], members), output_dir, archive_bytes
                    )
                ]
            )

    return materialize(
        records.mapInArrow(write_partition, "path STRING, records BIGINT, bytes BIGINT")
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all records from the archives in the `path` column. Each path must include its URI scheme.

    Each record has its archive's `path`, its `offset` in that archive, `headers` keyed by lowercase name,
    a `payload`, and a `problem` that is null if the framing and digests are valid. Null paths are skipped,
    and duplicate paths are read once.
    """
    paths = (
        archives.select("path")
        .dropna()
        .repartition(task_count(archives.sparkSession), "path")
        .distinct()
    )
    return paths.mapInArrow(_read_record_batches, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Summarize records from `read_archives`, resolving each revisit to the response that stores its payload.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, the response's page id as
    `refers_to`, and `problem`. A revisit with no matching response in `records` is flagged as `no_response`.
    """
    record_metadata = records.selectExpr(
        "try_cast(headers['page-id'] AS BIGINT) AS page_id",
        "headers['warc-type'] AS record_type",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "CAST(length(payload) AS BIGINT) AS own_bytes",
        "problem",
    )
    record_metadata = materialize(record_metadata)
    responses = record_metadata.where(
        "record_type = 'response' AND response IS NOT NULL"
    ).groupBy("response")
    responses = responses.agg(
        F.max("page_id").alias("response_id"),
        F.max("own_bytes").alias("response_bytes"),
    )
    return join_details(record_metadata, responses, ["response"], "left").selectExpr(
        "page_id",
        "if(record_type = 'revisit', response_bytes, own_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_id, NULL) AS refers_to",
        "coalesce(problem, if(record_type = 'revisit' AND response_bytes IS NULL, 'no_response', NULL)) AS problem",
    )


def _build_record(
    row: dict, crawl_id: UUID, warc_date: str
) -> tuple[dict[str, object], bytes]:
    """Build a page's headers and content block. Response ids derive from the payload so revisits can reference them."""
    response_id = f"<{uuid5(crawl_id, row['key'].hex()).urn}>"
    is_revisit = row["payload"] is None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid4().urn}>" if is_revisit else response_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=punctuation),
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": response_id if is_revisit else None,
        "WARC-Payload-Digest": format_sha1_digest(row["sha1"]),
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return headers, _HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b"")


def _write_archive(
    members: Iterable[bytes], output_dir: str, archive_bytes: int
) -> dict[str, object]:
    """Write gzip members to a temporary file until it reaches `archive_bytes`, and rename it once complete."""
    file_system, path = resolve_file_system(output_dir)
    file_system.create_dir(path)
    archive_id = uuid4().hex
    record_count = 0
    bytes_written = 0
    with file_system.open_output_stream(
        f"{path}/.{archive_id}.draft", None, BUFFER_BYTES
    ) as stream:
        for member in members:
            record_count, bytes_written = (
                record_count + 1,
                bytes_written + stream.write(member),
            )
            if bytes_written >= archive_bytes:
                break
    file_system.move(f"{path}/.{archive_id}.draft", f"{path}/{archive_id}.warc.gz")
    return {
        "path": f"{output_dir}/{archive_id}.warc.gz",
        "records": record_count,
        "bytes": bytes_written,
    }


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        file_system, path = resolve_file_system(uri)
        with file_system.open_input_stream(path, None, BUFFER_BYTES) as stream:
            for record in read_records(stream):
                rows.append((uri, *record))
                buffered_bytes += (
                    len(record.payload or b"")
                    + sum(map(len, record.headers.values()))
                    + len(uri)
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
