"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

# Standard profile URI for a revisit whose payload is identical to that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def format_record(capture: dict, compression_level: int) -> bytes:
    """Serialize a capture as one gzip member: a revisit if it has an ``original``, else a response with its payload."""
    original = capture["original"]
    block = capture["http_headers"] + (b"" if original else capture["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": f"sha256:{capture['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": capture["page_id"],
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {_escape_header_value(str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compression_level,
        mtime=0,
    )


def _escape_header_value(value: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive.

    On corrupt input, parsing stops with a final record that contains only the error message, under ``problem``.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("A record does not start with its WARC version.")
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}


def _parse_record(stream: io.BufferedIOBase) -> dict:
    fields = _parse_header_fields(stream)
    if not re.fullmatch(r"[0-9]{1,10}", length := fields.get("content-length", "")):
        raise ValueError("A record has no usable Content-Length.")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError("The archive ends within a record.")
    separator = (
        _BLANK_LINE.search(block)
        if fields.get("content-type", "").startswith("application/http")
        else None
    )
    payload_start = separator.end() if separator else 0
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest"),
        "refers_to_record": fields.get("warc-refers-to"),
        "http_headers": block[:payload_start],
        "payload": (
            None if fields.get("warc-type") == "revisit" else block[payload_start:]
        ),
    }


def _parse_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Lines starting with whitespace are continuations."""
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
        if name and line[0] in " \t":
            value = f"{fields[name]} {line.lstrip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    return fields
