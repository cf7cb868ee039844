"""Build, serialise and parse records in the Web ARChive (WARC) 1.1 format (ISO 28500)."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


class Capture(NamedTuple):
    """The record id, URL and timestamp of a single page fetch."""

    record_id: str
    url: str | None
    date: str

    @property
    def target(self) -> str:
        """The target URI, percent-encoded to prevent header injection."""
        return quote(self.url or "about:blank", _URI_SAFE_CHARS)


class WarcRecord(NamedTuple):
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP message body."""
        return self.block.partition(_BLANK_LINE)[2]

    def compressed(self, level: int) -> bytes:
        """Serialise the record as a standalone gzip member, adding its length and block digest."""
        computed = {
            "WARC-Block-Digest": compute_digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = "\r\n".join(
            f"{name}: {value}" for name, value in (self.headers | computed).items()
        )
        record_bytes = b"".join(
            [_VERSION, lines.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )
        return zlib.compress(record_bytes, level, _GZIP_WBITS)


def compute_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def record_id(*parts: object) -> str:
    """Return a deterministic record id derived only from ``parts``."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def build_warcinfo_record(file_name: str, date: str) -> WarcRecord:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(
        headers, b"software: ratewright\r\nformat: WARC File Format 1.1\r\n"
    )


def build_response_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> WarcRecord:
    """Build a response record for a fetched page.

    If ``original``, a capture with the same payload, is given, build a revisit record that refers
    to it and omits the payload.
    """
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": compute_digest(payload),
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if original is None:
        return WarcRecord(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
        "WARC-Truncated": "length",
    }
    return WarcRecord(headers | revisit_headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed stream, verifying each block digest."""
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/1."):
            raise CorruptArchiveError(f"expected a record, found {version_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is cut off"
            )
        if headers.get("WARC-Block-Digest") != compute_digest(block):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} fails its digest"
            )
        yield WarcRecord(headers, block)
