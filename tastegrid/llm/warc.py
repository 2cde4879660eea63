"""Serialization and parsing of WARC 1.1 records and their CDXJ index lines."""

import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from tastegrid.llm.zip_directory import GZIP_WINDOW, BrokenArchiveError

_BLANK_LINE = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"[^:/]*://(?:www\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def record_id(*key_parts: object) -> str:
    """Return a deterministic id that is stable across task retries and can be recomputed by referring records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters for use in a header. A missing URL becomes `about:blank`."""
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) if url else "about:blank"
    )


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member to allow random access. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, GZIP_WINDOW)


def parse_record(raw_record: bytes) -> Record:
    """Parse a single, optionally gzipped record. HTTP transfer and content encodings are not decoded."""
    content = (
        zlib.decompress(raw_record, GZIP_WINDOW)
        if raw_record.startswith(_GZIP_SIGNATURE)
        else raw_record
    )
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise BrokenArchiveError("the index does not point at a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(
        fields, body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    )


def format_index_line(uri: str, timestamp: str, metadata: Mapping[str, object]) -> str:
    """Format a CDXJ line. Its SURT-style sort key reverses the host labels so that a site's URLs sort together."""
    parts = _HOST_AND_REST.match(uri.lower())
    sort_key = (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else uri.lower()
    )
    return f"{sort_key} {timestamp} {json.dumps({'url': uri, **metadata})}\n"


def parse_index_entries(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the JSON metadata of each CDXJ line, handling lines that span chunk boundaries."""
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            json.loads(line.split(b" ", 2)[2])
            for line in lines
            if line.strip() and not line.startswith(b"!")
        )
