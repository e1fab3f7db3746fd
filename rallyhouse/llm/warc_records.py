"""Build, serialise and parse web archive records (WARC 1.1, ISO 28500)."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

PAGE_ID = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_MAX_LINE_BYTES = 1 << 24


@dataclass(frozen=True)
class Record:
    """A WARC record: raw header (`head`), content `block` and `fields` keyed by lowercase name."""

    head: bytes
    block: bytes
    fields: dict[str, str]

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> "Record":
        """Build a record, omitting fields whose value is None."""
        all_fields = {**fields, "Content-Length": len(block)}
        headers = {
            name: str(value) for name, value in all_fields.items() if value is not None
        }
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in headers.items()),
            "",
            "",
        ]
        return cls(
            "\r\n".join(lines).encode(),
            block,
            {k.lower(): v for k, v in headers.items()},
        )

    def to_bytes(self) -> bytes:
        """Serialise the record in WARC format."""
        return b"".join([self.head, self.block, b"\r\n\r\n"])

    @property
    def payload_start(self) -> int:
        """The offset of the payload in the block, after any HTTP headers."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return 0
        separator = _END_OF_HEAD.search(self.block)
        return separator.end() if separator else len(self.block)


def response(
    place: str, page_id: int | None, url: str | None, payload: bytes, date: str
) -> Record:
    """Build a response record for a fetched page.

    `place` is the page's position in the crawl, which makes the record id unique and deterministic.
    """
    digest = hashlib.sha256(payload).hexdigest()
    uri = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{uri} {date} {place} {page_id} {digest}"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_uuid.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    return Record.of(fields, _HTTP_HEAD % len(payload) + payload)


def revisit(record: Record, original_id: str) -> Record:
    """Convert a response to a revisit record that omits the payload and refers to `original_id`."""
    copied_headers = (
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Target-URI",
        "WARC-Payload-Digest",
        PAGE_ID,
    )
    fields = {
        name: record.fields.get(name.lower())
        for name in (*copied_headers, "Content-Type")
    }
    reference = {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id}
    http_headers = record.block[: record.payload_start]
    return Record.of({"WARC-Type": "revisit", **fields, **reference}, http_headers)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed archive, raising `ValueError` if it is corrupt.

    Records are delimited by their Content-Length, so payloads may contain arbitrary bytes.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        lines = [line]
        while line.strip(b"\r\n"):
            lines.append(line := stream.readline(_MAX_LINE_BYTES))
        header = b"".join(lines)
        fields = _parse_header_fields(header)
        content_length = fields.get("content-length", "")
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield Record(header, block, fields)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")
    parts = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r") for name, colon, value in parts if colon}
