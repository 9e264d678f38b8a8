"""Encode and decode WARC/1.1 records, one gzip member each to allow random access by offset."""

import gzip
import hashlib
import string
from collections.abc import Mapping
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 4


class CorruptRecordError(ValueError):
    """Raised when the bytes at an indexed offset do not match the record written there."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and compress a record, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION, *lines]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, _GZIP_LEVEL, mtime=0
    )


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record, verify its digest, and return its header fields and content block."""
    header, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    if version != _VERSION or fields["WARC-Block-Digest"] != _labelled_digest(block):
        raise CorruptRecordError(f"record {fields.get('WARC-Record-ID')} is damaged")
    return fields, block


def http_head(content_length: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML payload."""
    content_type = "Content-Type: text/html; charset=utf-8"
    return (
        f"HTTP/1.1 200 OK\r\n{content_type}\r\nContent-Length: {content_length}".encode()
        + _BLANK_LINE
    )


def http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_BLANK_LINE)[2]


def header_uri(url: str | None) -> str:
    """Percent-encode any URL characters that are unsafe in a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _labelled_digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
