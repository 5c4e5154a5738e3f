"""Serialize and parse WARC 1.1 response and revisit records, one gzip member per record."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = 31

RECORD_SCHEMA = (
    "page_id long, url string, date string, record_id string, record_type string, "
    "refers_to long, refers_to_record string, payload_bytes long, payload_digest string, "
    "payload binary"
)


class Capture(NamedTuple):
    """A page to archive. For a duplicate payload, ``refers_to`` is the original page's id."""

    id: int
    url: bytes | None
    payload: bytes
    refers_to: int | None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(capture: Capture, date: str, level: int) -> bytes:
    """Serialize a capture as one gzip member, computing all headers from its content.

    The output does not depend on the system clock or host. The page id, and a revisit's original
    page id and payload length, are stored in extension headers that other readers ignore.
    """
    payload_digest = digest(capture.payload)
    is_revisit = capture.refers_to is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(capture.payload)
    ) + (b"" if is_revisit else capture.payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture.id, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            capture.url or f"urn:page:{capture.id}", string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": capture.id,
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(capture.refers_to, payload_digest),
            "X-Refers-To-Page-ID": capture.refers_to,
            "X-Payload-Length": len(capture.payload),
        }
    header_bytes = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items()
    ).encode()
    record = b"".join([VERSION, header_bytes, BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, level, GZIP_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse a decompressed WARC stream into ``RECORD_SCHEMA`` rows, verifying digests."""
    while version_line := stream.readline():
        if version_line != VERSION:
            raise ValueError(f"Expected a WARC record, found {version_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        is_revisit = headers["WARC-Type"] == "revisit"
        payload = None if is_revisit else block.partition(BLANK_LINE)[2]
        payload_digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if (
            stream.read(len(BLANK_LINE)) != BLANK_LINE
            or headers["WARC-Block-Digest"] != f"sha1:{digest(block)}"
            or not (is_revisit or payload_digest == digest(payload))
        ):
            raise ValueError(f"Record {headers['WARC-Record-ID']} is damaged")
        yield {
            "page_id": int(headers["X-Page-ID"]),
            "url": headers["WARC-Target-URI"],
            "date": headers["WARC-Date"],
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "refers_to": int(headers["X-Refers-To-Page-ID"]) if is_revisit else None,
            "refers_to_record": headers.get("WARC-Refers-To"),
            "payload_bytes": (
                int(headers["X-Payload-Length"]) if is_revisit else len(payload)
            ),
            "payload_digest": payload_digest,
            "payload": payload,
        }


def _record_id(page_id: int, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{payload_digest}')}>"
