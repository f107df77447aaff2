"""Fetch URLs over HTTP on the executors."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from string import punctuation
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registerflow.session import task_count

USER_AGENT = "Mozilla/5.0 (compatible; registerflow)"

_ATTEMPTS_SCHEMA = (
    "url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, content BINARY"
)


def http_get(url: str, timeout: float) -> tuple[int | None, bytes | None]:
    """Return the HTTP status and body for `url`, or (None, None) if there is no response.

    URLs come from untrusted pages, so non-HTTP schemes such as `file:` are never opened.
    """
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        request = Request(
            quote(url, safe=punctuation), headers={"User-Agent": USER_AGENT}
        )
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


@dataclass(frozen=True)
class Fetcher:
    """An HTTP fetcher with a configurable request function, retry policy and per-host concurrency limit."""

    get: Callable[[str, float], tuple[int | None, bytes | None]] = http_get
    attempts: int = 3
    first_pause_seconds: float = 1.0
    connections_per_host: int = 8

    def fetch(self, urls_df: DataFrame, timeout: float) -> DataFrame:
        """Fetch each distinct `url` and return one row per attempt, with `fetched_at`, `http_status` and `content`.

        Missing responses, server errors (5xx) and rate limiting (429) are retried with exponential backoff.
        Requests are sent every time the result is evaluated, so write it to storage before using it.
        """
        schema = to_arrow_schema(StructType.fromDDL(_ATTEMPTS_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(self._attempt(url, timeout)), schema
                    )

        host = regexp_extract("url", "//([^/?#]*)", 1)
        salt = pmod(xxhash64("url"), lit(self.connections_per_host))
        partitioned_df = (
            urls_df.select("url")
            .distinct()
            .repartition(task_count(urls_df.sparkSession), host, salt)
        )
        return partitioned_df.mapInArrow(fetch_partition, _ATTEMPTS_SCHEMA)

    def _attempt(self, url: str, timeout: float) -> Iterator[dict]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            status, content = self.get(url, timeout)
            yield {
                "url": url,
                "fetched_at": fetched_at,
                "http_status": status,
                "content": content,
            }
            if (
                status not in (None, HTTPStatus.TOO_MANY_REQUESTS)
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                return
