"""WARC records (ISO 28500) to and from bytes, inside tasks."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_records(
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
    crawl: uuid.UUID,
    date: str,
) -> list[bytes]:
    """A page's request, response and metadata records; a revisit if it has an ``original``."""

    def record_id(page: int, role: str) -> str:
        return f"<{uuid.uuid5(crawl, f'{page}/{role}').urn}>"

    def record(
        kind: str, own_id: str, fields: Mapping[str, str], block: bytes
    ) -> bytes:
        common = {"WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Date": date}
        header = {
            **common,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Length": len(block),
        }
        return b"".join([_format_header_block("WARC/1.1", header), block, _BLANK_LINE])

    uri = quote(url or "about:blank", _URI_SAFE_CHARS)
    capture_id = record_id(page_id, "capture")
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    request = _format_header_block(f"GET /{path} HTTP/1.1", {"Host": host})
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = _format_header_block("HTTP/1.1 200 OK", http_fields)
    about = {
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        capture = record("response", capture_id, about, http_head + payload)
    else:
        about |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original, "capture"),
        }
        capture = record("revisit", capture_id, about, http_head)

    def companion(kind: str, content_type: str, block: bytes) -> bytes:
        fields = {"WARC-Concurrent-To": capture_id, "Content-Type": content_type}
        return record(kind, record_id(page_id, kind), fields, block)

    own_id = f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    return [
        companion("request", "application/http; msgtype=request", request),
        capture,
        companion("metadata", "application/warc-fields", own_id),
    ]


def parse_archive(content: memoryview | bytes) -> Iterator[dict]:
    """The records of a plain or gzipped archive. Damage ends it with one row that has ``error``."""
    stream: BinaryIO = io.BytesIO(content)
    if bytes(content[:2]) == _GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError(f"expected a record, found {line[:40]!r}")
    except (
        ValueError,
        OverflowError,
        EOFError,
        gzip.BadGzipFile,
        zlib.error,
    ) as damage:
        yield {"error": str(damage)}


def _format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _fields(lines: bytes) -> list[tuple[str, str]]:
    """Names in lower case with their values. A line that begins with white space continues one."""
    unfolded = lines.replace(b"\r", b"").replace(b"\n ", b" ").replace(b"\n\t", b" ")
    parts = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    return [(name.lower(), value.strip()) for name, colon, value in parts if colon]


def _read_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    listed = _fields(b"".join(lines))
    header = dict(listed)
    stated_length = header.get("content-length", "")
    if not stated_length.isdigit():
        raise ValueError("a record has no Content-Length")
    block = stream.read(int(stated_length))
    if len(block) < int(stated_length):
        raise EOFError("the last record is cut short")

    record = {
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "concurrent_to": [
            value for name, value in listed if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
    }
    content_type = header.get("content-type", "")
    if content_type.startswith("application/warc-fields"):
        return record | {"fields": dict(_fields(block))}
    if content_type.startswith("application/http"):
        head, _, block = block.partition(_BLANK_LINE)
        first_line, _, rest = head.partition(_LINE_END)
        record |= {
            "http_line": first_line.decode(errors="replace"),
            "fields": dict(_fields(rest)),
        }
    if record["record_type"] == "revisit":
        stated_digest = header.get("warc-payload-digest", "").removeprefix("sha1:")
        return record | {"payload_digest": stated_digest or None}
    if not block and record["record_type"] == "request":
        return record
    digest = payload_digest(block)
    return record | {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": digest,
    }
