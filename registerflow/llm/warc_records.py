"""Serialize and parse WARC 1.1 records (ISO 28500), one gzip member per record."""

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record and the `offset` of its gzip member. `problem` holds the error code, if any."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{b32encode(digest).decode()}"


def compress_record(
    headers: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length and omitting null headers."""
    fields = headers | {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, keeping one record in memory at a time. Header names are lowercased.

    A record with invalid framing or a digest mismatch is flagged, and reading continues. Corrupt gzip
    data makes the next member impossible to locate, so it is reported as the archive's last record.
    """
    reader = _GzipMemberReader(stream)
    while reader.advance():
        offset = reader.offset
        try:
            record = _read_record(reader, offset)
            reader.skip_rest()
        except (zlib.error, EOFError) as error:
            yield WarcRecord(
                offset,
                {},
                None,
                "truncated" if isinstance(error, EOFError) else "bad_gzip",
            )
            return
        yield record


class _GzipMemberReader:
    """Decompresses consecutive gzip members, at most one chunk at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._input = b""
        self._consumed = 0

    @property
    def offset(self) -> int:
        return self._consumed - len(self._input)

    def advance(self) -> bool:
        """Start the next member, returning False if there is none."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._fill()

    def read(self) -> bytes:
        """Return the next decompressed chunk, or empty bytes at the end of the member."""
        while not self._inflater.eof:
            has_input = self._fill()
            data = self._inflater.decompress(self._input, CHUNK_BYTES)
            self._input = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if data:
                return data
            if not has_input and not self._inflater.eof:
                raise EOFError
        return b""

    def skip_rest(self) -> None:
        while self.read():
            pass

    def _fill(self) -> bool:
        if not self._input:
            self._input = self._stream.read(CHUNK_BYTES)
            self._consumed += len(self._input)
        return bool(self._input)


def _read_record(reader: _GzipMemberReader, offset: int) -> WarcRecord:
    data, search_start = bytearray(), 0
    while (
        (end := data.find(_BLANK_LINE, search_start)) < 0
        and b"WARC/".startswith(data[:5])
        and (chunk := reader.read())
    ):
        search_start = max(len(data) - len(_BLANK_LINE), 0)
        data += chunk
    headers = (
        _parse_headers(data[:end]) if end >= 0 and data.startswith(b"WARC/") else {}
    )
    if not headers.get("content-length", "").isdecimal():
        return WarcRecord(offset, headers, None, "bad_header")

    start = end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(data) <= end + len(_BLANK_LINE) and (chunk := reader.read()):
        data += chunk
    if data[end:] != _BLANK_LINE:
        return WarcRecord(offset, headers, None, "bad_length")

    block = bytes(data[start:end])
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(block, headers.get("warc-block-digest")):
        return WarcRecord(offset, headers, payload, "bad_block_digest")
    # A revisit's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit" and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        return WarcRecord(offset, headers, payload, "bad_payload_digest")
    return WarcRecord(offset, headers, payload, None)


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _matches_digest(data: bytes, digest_header: str | None) -> bool:
    """Check `data` against a base32 or hex digest header. The header is optional, so a missing one passes."""
    if digest_header is None:
        return True
    algorithm, _, expected_digest = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected_digest.rstrip("=") in (
        b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
