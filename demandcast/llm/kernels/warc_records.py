"""Encode WARC records (ISO 28500) and recover valid records from a byte range of a possibly corrupt archive."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Generator, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
# Flags in a gzip header (RFC 1952).
_HAS_EXTRA, _HAS_NAME_OR_COMMENT = 0x04, 0x18
# Larger than zlib's input read-ahead, but smaller than any record.
_READ_AHEAD = 32
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
# A NUL byte, a line feed without a carriage return, or a second version line.
_INVALID_HEADER_BYTES = re.compile(rb"\x00|[^\r]\n|\nWARC/")
_FIELD_NAME = re.compile(r"[!-9;-~]+:")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
# Fields that must appear exactly once in every record.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
# Maximum size of a single value in a Spark row.
_MAX_BLOCK_BYTES = 2**31 - 64
_PAGE_BYTES = 1 << 20
_CHUNK_BYTES = 8 << 10


class WarcRecord(NamedTuple):
    """A valid record with lowercase field names. ``start`` is the file offset of the record or its gzip member."""

    start: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range that could not be parsed as records, and the first check that failed."""

    start: int
    end: int
    fault: str


class _CorruptRecordError(Exception):
    """A record failed validation. The message names the failed check."""


class _CorruptMemberError(Exception):
    """A gzip member cannot be decompressed any further. The message names the failed check."""


def encode_record(
    fields: Mapping[str, str | None], block: bytes, level: int | None
) -> bytes:
    """Encode a record with its length and digest, as one gzip member unless ``level`` is None. Null fields are omitted."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    )
    record = b"".join(
        [b"WARC/1.1", header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
    )
    return record if level is None else zlib.compress(record, level, _GZIP_WBITS)


class TolerantWarcReader:
    """Iterate over the records and corrupt ranges that begin in ``[start, stop)`` of a plain or gzipped archive.

    After a failed check, the reader scans from the next byte for a gzip member or version line that passes all checks,
    so an incorrect length cannot hide later records. ``position`` ends up past the last record read.

    A member may contain many records, and a record may span several members. In that case the scan also continues
    inside the members, and a corrupt range covers all affected members. Once corruption is found in a member that
    fails its own checksum, only records with a verified digest are accepted from it.
    """

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.position, self._stop = start, stop
        self._file, self._size = file, file.size()
        self._page_start, self._page = 0, b""

    def __iter__(self) -> Iterator[WarcRecord | CorruptRange]:
        corrupt_range = None
        while self.position < self._stop:
            for result in (
                self._compressed()
                if self._read(self.position, 3) == _GZIP_MAGIC
                else [self._plain()]
            ):
                if isinstance(result, WarcRecord):
                    yield result
                elif corrupt_range and corrupt_range.end < result.start:
                    yield corrupt_range
                    corrupt_range = result
                else:
                    corrupt_range = (corrupt_range or result)._replace(end=result.end)
        if corrupt_range:
            yield corrupt_range

    def _plain(self) -> WarcRecord | CorruptRange:
        stream = _GzipMemberStream(start := self.position, self._chunks(start))
        try:
            fields, header_size, content_length = _read_header(stream)
            end = start + header_size + content_length + len(HEADER_TERMINATOR)
            # Check the terminator before buffering the block so that an incorrect length cannot exhaust memory.
            if (
                self._read(end - len(HEADER_TERMINATOR), len(HEADER_TERMINATOR))
                != HEADER_TERMINATOR
            ):
                raise _CorruptRecordError("truncated" if end > self._size else "length")
            self.position = end
            return _checked(start, fields, stream.peek(content_length, header_size))
        except _CorruptRecordError as error:
            self.position = self._next_start(start + 1)
            return CorruptRange(start, self.position, str(error))

    def _compressed(self) -> Iterator[WarcRecord | CorruptRange]:
        """Yield the records and corrupt ranges of the next gzip member and its continuation members."""
        stream = _GzipMemberStream(
            start := self.position, self._taken(start), self._sequel
        )
        # While a corrupt range is still open, its ``end`` is the start of the last corrupt member.
        corrupt_range = None
        require_digest = False
        last_record_end = 0
        while stream.peek(1):
            try:
                record = _read_next_record(stream, require_digest)
            except _CorruptRecordError as error:
                if corrupt_range is None:
                    corrupt_range = CorruptRange(
                        stream.member, stream.member, str(error)
                    )
                    require_digest = self.position == start and not self._is_intact(
                        start
                    )
                stream.skip_to_version_line()
                corrupt_range = corrupt_range._replace(end=stream.member)
                continue
            if corrupt_range and record.start > corrupt_range.end:
                yield corrupt_range._replace(end=record.start)
                corrupt_range = None
            last_record_end = stream.passed
            yield record
        if stream.broken:
            # Deflate may store records uncompressed, so resume past those already read to avoid duplicates.
            self.position = self._next_start(
                max(start + 1, self._input_for(start, last_record_end) - _READ_AHEAD)
            )
            corrupt_range = CorruptRange(start, start, stream.broken)
        if corrupt_range:
            yield corrupt_range._replace(end=self.position)

    def _inflated(self, start: int) -> Generator[bytes, None, int]:
        """Yield a member's decompressed chunks and return its end offset. Raise if the member is corrupt."""
        if not self._name_ends(start):
            raise _CorruptMemberError("gzip")
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        end = start
        for chunk in self._chunks(start):
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                raise _CorruptMemberError("gzip") from None
            end += len(chunk) - len(decompressor.unused_data)
            if decompressor.eof:
                return end
        raise _CorruptMemberError("truncated")

    def _taken(self, start: int) -> Iterator[bytes]:
        self.position = yield from self._inflated(start)

    def _sequel(self) -> tuple[int, Iterator[bytes]] | None:
        """Return the next member's offset and content, or None if it is corrupt or starts a new record."""
        start = self.position
        if (
            self._is_intact(start)
            and not _GzipMemberStream(start, self._inflated(start)).at_version_line()
        ):
            return start, self._taken(start)
        return None

    def _is_intact(self, start: int) -> bool:
        try:
            deque(self._inflated(start), maxlen=0)
        except _CorruptMemberError:
            return False
        return True

    def _name_ends(self, start: int) -> bool:
        """Check that a member's name or comment, if any, ends within one chunk. zlib would otherwise scan to EOF."""
        header = self._read(start, 12)
        if len(header) < 12 or not header[3] & _HAS_NAME_OR_COMMENT:
            return True
        extra_size = (
            2 + int.from_bytes(header[10:], "little") if header[3] & _HAS_EXTRA else 0
        )
        return b"\0" in self._read(start + 10 + extra_size, _CHUNK_BYTES)

    def _input_for(self, start: int, size: int) -> int:
        """Return the file offset reached by decompressing a member's first ``size`` bytes, which must be readable."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = self._chunks(start)
        while size:
            size -= len(decompressor.decompress(chunk := next(chunks), size))
            start += len(chunk) - len(decompressor.unconsumed_tail)
        return start

    def _next_start(self, offset: int) -> int:
        for chunk_start in range(offset, self._stop, _CHUNK_BYTES):
            if match := _RECORD_START.search(
                self._read(chunk_start, _CHUNK_BYTES + _MAX_RECORD_START_BYTES)
            ):
                return min(chunk_start + match.start(), self._stop)
        return self._stop

    def _chunks(self, offset: int) -> Iterator[bytes]:
        return (
            self._read(chunk_start, _CHUNK_BYTES)
            for chunk_start in range(offset, self._size, _CHUNK_BYTES)
        )

    def _read(self, offset: int, size: int) -> bytes:
        if (size := min(size, self._size - offset)) <= 0:
            return b""
        if not self._page_start <= offset <= self._page_start + len(self._page) - size:
            self._page_start, self._page = offset, self._file.read_at(
                min(_PAGE_BYTES, self._size - offset), offset
            )
        return self._page[offset - self._page_start : offset - self._page_start + size]


class _GzipMemberStream:
    """A buffered stream over the content of the member at ``member_offset``, extended with continuations on demand.

    If a member fails a check, the stream ends without raising and ``broken`` names the failed check.
    """

    def __init__(
        self,
        member_offset: int,
        chunks: Iterator[bytes],
        get_continuation: Callable[
            [], tuple[int, Iterator[bytes]] | None
        ] = lambda: None,
    ):
        self.member = member_offset
        self.passed = 0
        self.broken = None
        self._chunks = chunks
        self._sequel = get_continuation
        self._buffer = bytearray()
        # The (content offset, file offset) at which each continuation member starts.
        self._borders: deque[tuple[int, int]] = deque()

    def peek(self, size: int, offset: int = 0) -> bytes:
        """Return up to ``size`` bytes starting ``offset`` bytes ahead, without consuming them or opening new members."""
        try:
            while (
                len(self._buffer) < offset + size
                and (chunk := next(self._chunks, None)) is not None
            ):
                self._buffer += chunk
        except _CorruptMemberError as error:
            self.broken = str(error)
        return bytes(memoryview(self._buffer)[offset : offset + size])

    def reach(self, size: int) -> bool:
        """Open continuation members until ``size`` bytes are buffered. Return False if there is not enough data."""
        while not self.peek(1, size - 1):
            if self.broken or (continuation := self._sequel()) is None:
                return False
            member_offset, self._chunks = continuation
            self._borders.append((self.passed + len(self._buffer), member_offset))
        return True

    def skip(self, size: int) -> None:
        """Consume ``size`` bytes that are already buffered."""
        del self._buffer[:size]
        self.passed += size
        while self._borders and self._borders[0][0] <= self.passed:
            _, self.member = self._borders.popleft()

    def at_version_line(self) -> bool:
        """Return whether the stream is positioned at a version line."""
        self.reach(_MAX_RECORD_START_BYTES)
        return bool(_VERSION_LINE.match(self._buffer))

    def skip_to_version_line(self) -> None:
        """Advance at least one byte to the next version line, or to the end of the stream if there is none."""
        window_size = _CHUNK_BYTES + _MAX_RECORD_START_BYTES
        while not (
            match := _VERSION_LINE.search(lookahead := self.peek(window_size), 1)
        ):
            if len(lookahead) == window_size:
                self.skip(_CHUNK_BYTES)
            elif not self.reach(len(lookahead) + 1):
                break
        self.skip(match.start() if match else len(lookahead))


def _read_next_record(stream: _GzipMemberStream, require_digest: bool) -> WarcRecord:
    """Read one record from a gzip stream. A member's last (usually only) record also needs a valid member checksum."""
    fields, header_size, content_length = _read_header(stream)
    stream.reach(header_size + content_length + len(HEADER_TERMINATOR))
    trailer = stream.peek(len(HEADER_TERMINATOR) + 1, header_size + content_length)
    if not trailer.startswith(HEADER_TERMINATOR) or (
        stream.broken and trailer == HEADER_TERMINATOR
    ):
        raise _CorruptRecordError("length")
    record = _checked(
        stream.member, fields, stream.peek(content_length, header_size), require_digest
    )
    stream.skip(header_size + content_length + len(HEADER_TERMINATOR))
    return record


def _read_header(stream: _GzipMemberStream) -> tuple[dict[str, str], int, int]:
    """Parse the next header without consuming it. Return its fields, its size and the content length."""
    if not stream.at_version_line():
        raise _CorruptRecordError("no_record")
    peek_size = 1 << 10
    while (end := (lookahead := stream.peek(peek_size)).find(HEADER_TERMINATOR)) < 0:
        if _INVALID_HEADER_BYTES.search(lookahead) or not stream.reach(
            len(lookahead) + 1
        ):
            raise _CorruptRecordError("header")
        peek_size = max(peek_size, 4 * len(lookahead))
    fields = {}
    header_text = (
        lookahead[: end + len(HEADER_TERMINATOR)]
        .decode(errors="replace")
        .partition("\n")[2]
    )
    for line in _LINE_CONTINUATION.sub(" ", header_text).split("\r\n")[:-2]:
        name, _, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next one. Only a URI field may legitimately end like a version line.
        is_truncated = _VERSION_LINE.search(
            f"{line}\r\n".encode()
        ) and not name.endswith("-uri")
        if (
            is_truncated
            or not _FIELD_NAME.match(line)
            or (name in fields and name in _REQUIRED_FIELDS)
        ):
            raise _CorruptRecordError("header")
        fields.setdefault(name, value.strip(" \t"))
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("header")
    if int(fields["content-length"]) > _MAX_BLOCK_BYTES:
        raise _CorruptRecordError("length")
    return fields, end + len(HEADER_TERMINATOR), int(fields["content-length"])


def _checked(
    start: int, fields: dict[str, str], block: bytes, require_digest: bool = False
) -> WarcRecord:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(HEADER_TERMINATOR) if is_http else (b"", b"", block)
    )
    digest_matches = None
    if "warc-block-digest" in fields:
        digest_matches = _verify_digest(fields["warc-block-digest"], block)
    elif (
        fields["warc-type"] != "revisit"
        and "warc-truncated" not in fields
        and b"chunked" not in http_head.lower()
    ):
        digest_matches = _verify_digest(fields.get("warc-payload-digest", ""), payload)
    if digest_matches is False or (require_digest and not digest_matches):
        raise _CorruptRecordError("digest")
    return WarcRecord(start, fields, http_head, payload)


def _verify_digest(expected_digest: str, data: bytes) -> bool | None:
    """Check ``data`` against a hex or base32 digest. Return None if the algorithm is unknown."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
