"""Serialise and parse WARC 1.1 records, each compressed as a separate gzip member."""

import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31

# A page is a mapping with the keys page_id and url.
Page = dict[str, Any]


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(page: Page) -> str:
    """Percent-encode the page URL so that it cannot terminate a header line."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _build_gzip_member(headers: dict[str, Any], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        warc_header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tabflow\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Page, payload: bytes, date: str, copy_index: int, original: Page | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` is given.

    ``copy_index`` gives duplicate rows distinct record ids.
    """
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], digest, date, copy_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if not original:
        return _build_gzip_member(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date, 0
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers | revisit_headers, http_header)


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_pages(compressed: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of a file, raising an error if it is corrupted."""
    stream = gzip.GzipFile(fileobj=compressed, mode="rb")
    while stream.readline():
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _parse_header_fields(lines)
        block = stream.read(int(headers["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != headers["warc-block-digest"]
        ):
            raise ValueError(
                f"record {headers['warc-record-id']} does not match its digest"
            )
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict[str, Any]:
    http_header, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] == "response":
        size, digest = len(payload), _digest(payload)
    else:
        size = int(_parse_header_fields(http_header.splitlines())["content-length"])
        payload = None
        digest = headers["warc-payload-digest"]
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha256:"),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
    }
