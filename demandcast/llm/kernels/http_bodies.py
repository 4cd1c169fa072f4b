"""Decode captured HTTP response bodies to text, handling chunking, compression and charset detection."""

from __future__ import annotations

import codecs
import re
import zlib
from typing import NamedTuple

import pyarrow as pa

_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_META_TAG = re.compile(r"<meta\b[^>]*", re.IGNORECASE)
# HTML requires a page to declare its charset within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode using a superset encoding.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
}
# Content-Encoding values mapped to Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_ZLIB_OR_GZIP, _BARE_DEFLATE = 47, -15


class DecodedBody(NamedTuple):
    """A response's status, media type and text. If there is no text, ``fault`` gives the reason."""

    status: int | None = None
    media_type: str | None = None
    html: str | None = None
    fault: str | None = None


def decode_body(
    http_head: bytes | None, payload: bytes | None, max_bytes: int
) -> DecodedBody:
    """Dechunk and decompress a response body, then decode it using its detected charset."""
    if payload is None:
        return DecodedBody(fault="lost")
    status_line, *header_lines = http_head.decode("latin-1").split("\n")
    headers = {
        name.strip().lower(): value.strip().lower()
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    status_match = _STATUS_LINE.match(status_line)
    media_type = headers.get("content-type", "").partition(";")[0].strip()
    body = DecodedBody(status_match and int(status_match[1]), media_type or None)
    if media_type and not (
        media_type.startswith("text/") or media_type.endswith("xml")
    ):
        return body._replace(fault="not_text")
    if "chunked" in headers.get("transfer-encoding", ""):
        payload = _decode_chunked(payload)
    for encoding in reversed(
        headers.get("content-encoding", "").replace(",", " ").split()
    ):
        if (payload := _decompress(payload, encoding, max_bytes + 1)) is None:
            return body._replace(fault="coding")
        if len(payload) > max_bytes:
            return body._replace(fault="too_large")
    return body._replace(html=_text(payload, headers.get("content-type", "")))


def _decode_chunked(data: bytes) -> bytes:
    """Join all readable chunks, or return ``data`` if there are none. Some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER.match(data, position):
        position = min(chunk_header.end() + int(chunk_header[1], 16), len(data))
        chunks.append(data[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else data


def _decompress(data: bytes, encoding: str, limit: int) -> bytes | None:
    """Decompress up to ``limit`` bytes of output. Return None if the encoding is unsupported or the data is corrupt."""
    is_gzip = encoding in ("gzip", "x-gzip")
    if (
        encoding == "identity"
        or not data
        or (is_gzip and not data.startswith(b"\x1f\x8b"))
    ):
        return data
    try:
        if is_gzip or encoding == "deflate":
            has_header = is_gzip or (
                data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
            )
            return zlib.decompressobj(
                _ZLIB_OR_GZIP if has_header else _BARE_DEFLATE
            ).decompress(data, limit)
        if encoding in _ARROW_CODECS:
            return pa.CompressedInputStream(
                pa.BufferReader(data), _ARROW_CODECS[encoding]
            ).read(limit)
    except (zlib.error, OSError):
        return None
    return None


def _text(data: bytes, content_type: str) -> str:
    """Decode with the first usable charset from the BOM, header or meta tags. Fall back to UTF-8, then cp1252."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if data.startswith(bom)
    ]
    declarations = " ".join(
        [
            content_type,
            *_META_TAG.findall(data[:_CHARSET_SNIFF_BYTES].decode("latin-1")),
        ]
    )
    for label in (*bom_charsets, *_CHARSET.findall(declarations)):
        try:
            charset = codecs.lookup(label).name
            # Some Python codecs emit lone surrogates, which cannot be stored in a string column.
            return (
                data.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    try:
        return codecs.getincrementaldecoder("utf-8")().decode(data)
    except UnicodeDecodeError:
        return data.decode("cp1252", "replace")
