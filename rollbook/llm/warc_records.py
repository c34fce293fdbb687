"""The WARC record format (ISO 28500): encode a single record, and recover all valid records from a file."""

import base64
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Header fields that must appear exactly once in every record.
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START_PATTERN = re.compile(GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len(b"WARC/0.18\r\n")
_CHUNK_BYTES = 2**14
# A gzip member with more content than this is decompressed twice: once to validate it and once to read it.
_MAX_BUFFERED_MEMBER_BYTES = 2**22
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DIGEST_PREFIXES = tuple(f"{algorithm}:" for algorithm in _DIGEST_ALGORITHMS)
_GZIP_WBITS = zlib.MAX_WBITS | 16


class CorruptRecordError(Exception):
    """Raised when a gzip member or a record fails validation."""


@dataclass(frozen=True)
class RecordLimits:
    """Per-record size limits for the reader. They prevent a corrupt length from exhausting a task's memory."""

    header_bytes: int = 2**20
    block_bytes: int = 2**28


@dataclass(frozen=True)
class Record:
    """A validated record. Field names are in lower case."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes


@dataclass(frozen=True)
class FileSegment:
    """The byte range ``[start, end)`` of a file: either a record, or an unreadable gap with its first error."""

    start: int
    end: int
    record: Record | None = None
    problem: str | None = None


def sha1_base32(data: bytes) -> str:
    """Return the base32 SHA-1 digest commonly used in archives, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(record: bytes, compression_level: int | None) -> bytes:
    """Compress a record into its own gzip member, or return it unchanged if the level is None."""
    return (
        record
        if compression_level is None
        else zlib.compress(record, compression_level, _GZIP_WBITS)
    )


def encode_record(
    fields: Mapping[str, str], block: bytes, compression_level: int | None = None
) -> bytes:
    """Serialise a record with its length and block digest, as its own gzip member unless the level is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()]]
    )
    return compress_record(
        b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE]), compression_level
    )


def scan_warc_file(
    file: BinaryIO, size: int, limits: RecordLimits
) -> Iterator[FileSegment]:
    """Yield segments covering every byte of a seekable file, keeping one record in memory at a time.

    The file may be uncompressed or consist of gzip members of any size. After a validation failure, the search
    for the next gzip member or version line resumes one byte after the failed record's start, so a wrong length
    can't cause later records to be skipped. A member's content is scanned in the same way. Its records, plus
    one gap if any were lost, all have the member's start and end offsets.
    """
    return _iter_segments(file, size, limits, _read_at)


class _GzipMemberReader:
    """A reader that lazily decompresses a gzip member. Seeking discards all content before the new position.

    ``end`` is the file offset consumed so far, and ``problem`` is the error that ended the content early, if any.
    """

    def __init__(self, file: BinaryIO, start: int):
        self.end, self.problem = start, None
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._held = bytearray()
        self._forgotten = 0
        self._taken = 0

    def tell(self) -> int:
        return self._forgotten + self._taken

    def seek(self, at: int) -> int:
        while self._forgotten < at and (
            self._held or self._inflate(at - self._forgotten)
        ):
            count = min(at - self._forgotten, len(self._held))
            del self._held[:count]
            self._forgotten += count
        self._taken = 0
        return self._forgotten

    def read(self, count: int) -> bytes:
        while (
            bytes_needed := self._taken + count - len(self._held)
        ) > 0 and self._inflate(bytes_needed):
            pass
        data = bytes(memoryview(self._held)[self._taken : self._taken + count])
        self._taken += len(data)
        return data

    def readline(self, limit: int) -> bytes:
        stop = self._taken + limit
        while (newline_index := self._held.find(b"\n", self._taken, stop)) < 0:
            if len(self._held) >= stop or not self._inflate(_CHUNK_BYTES):
                return self.read(limit)
        return self.read(newline_index + 1 - self._taken)

    def _inflate(self, max_bytes: int) -> bool:
        """Decompress up to ``max_bytes`` more bytes into the buffer. Return False if the content has ended."""
        if self._inflater.eof or self.problem:
            return False
        self._file.seek(self.end)
        chunk = self._file.read(_CHUNK_BYTES)
        while True:
            inflater = self._inflater.copy()
            try:
                data = inflater.decompress(
                    chunk, min(max_bytes, _MAX_BUFFERED_MEMBER_BYTES)
                )
                break
            except zlib.error:
                # A failed call returns no data, so retry with smaller chunks to recover what precedes the corruption.
                if not (chunk := chunk[: len(chunk) // 2]):
                    self.problem = "gzip member corrupt"
                    return False
        if not (chunk or data or inflater.eof):
            self.problem = "gzip member cut short"
        self._inflater = inflater
        self._held += data
        self.end += len(chunk) - len(inflater.unused_data or inflater.unconsumed_tail)
        return True


def _iter_segments(
    file: BinaryIO,
    size: int,
    limits: RecordLimits,
    read_at: Callable[[BinaryIO, int, int], Iterator[FileSegment]],
) -> Iterator[FileSegment]:
    """Yield records and gaps. Seek offsets never decrease, so the file may be a ``_GzipMemberReader``."""
    offset, gap_start, problem = 0, 0, None
    while offset < size:
        try:
            for segment in read_at(file, offset, limits):
                if problem:
                    yield FileSegment(gap_start, offset, problem=problem)
                yield segment
                offset, gap_start, problem = segment.end, segment.end, None
        except CorruptRecordError as error:
            problem = problem or str(error)
            offset = _find_next_start(file, offset + 1, size)
    if problem:
        yield FileSegment(gap_start, size, problem=problem)


def _find_next_start(file: BinaryIO, at: int, size: int) -> int:
    for chunk_start in range(at, size, _CHUNK_BYTES):
        file.seek(chunk_start)
        match = _RECORD_START_PATTERN.search(
            file.read(_CHUNK_BYTES + _MAX_RECORD_START_BYTES)
        )
        if match and match.start() < _CHUNK_BYTES:
            return chunk_start + match.start()
    return size


def _read_at(file: BinaryIO, at: int, limits: RecordLimits) -> Iterator[FileSegment]:
    """Read the uncompressed record, or the records of the gzip member, at the given offset."""
    file.seek(at)
    is_member = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    return (_read_member if is_member else _read_plain)(file, at, limits)


def _read_plain(file: BinaryIO, at: int, limits: RecordLimits) -> Iterator[FileSegment]:
    file.seek(at)
    record = _read_record(file, limits)
    yield FileSegment(at, file.tell(), record)


def _read_member(
    file: BinaryIO, at: int, limits: RecordLimits
) -> Iterator[FileSegment]:
    member = _GzipMemberReader(file, at)
    head, length = member.read(_MAX_BUFFERED_MEMBER_BYTES), member.seek(sys.maxsize)

    def open_content() -> BinaryIO:
        return io.BytesIO(head) if length <= len(head) else _GzipMemberReader(file, at)

    if gzip_error := member.problem:
        length = _get_verified_length(open_content(), limits)
        member = _GzipMemberReader(file, at)
        member.seek(length)
    has_records, problem = False, None
    for segment in _iter_segments(open_content(), length, limits, _read_plain):
        problem = problem or segment.problem
        if segment.record:
            has_records = True
            yield FileSegment(at, member.end, segment.record)
    if gzip_error or not has_records:
        raise CorruptRecordError(gzip_error or problem or "no version line")
    if problem:
        yield FileSegment(at, member.end, problem=problem)


def _get_verified_length(content: BinaryIO, limits: RecordLimits) -> int:
    """Return the byte length of a corrupt member's leading records that are verified by their own block digests.

    If the member holds only one record, that record is rejected along with the member.
    """
    length = 0
    with suppress(CorruptRecordError):
        while (
            _read_record(content, limits)
            .fields.get("warc-block-digest", "")
            .lower()
            .startswith(_DIGEST_PREFIXES)
        ):
            end = content.tell()
            if not length and not _VERSION_LINE.match(
                content.read(_MAX_RECORD_START_BYTES)
            ):
                break
            length = content.seek(end)
    return length


def _read_record(file: BinaryIO, limits: RecordLimits) -> Record:
    fields = _read_header(file, limits.header_bytes)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("length unreadable")
    if int(fields["content-length"]) > limits.block_bytes:
        raise CorruptRecordError("record too large")
    block = file.read(int(fields["content-length"]))
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("length wrong")
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("block digest wrong")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, b"", block)
    http_headers, _, payload = block.partition(BLANK_LINE)
    return Record(fields, http_headers, payload)


def _read_header(file: BinaryIO, bytes_left: int) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(file.readline(_MAX_RECORD_START_BYTES)):
        raise CorruptRecordError("no version line")
    fields, name = {}, None
    while (raw_line := file.readline(bytes_left)) != b"\r\n":
        if not raw_line.endswith(b"\r\n"):
            raise CorruptRecordError(
                "header too large"
                if len(raw_line) == bytes_left
                else "header cut short"
            )
        bytes_left -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
        if not colon or (name in fields and name in MANDATORY_FIELDS):
            raise CorruptRecordError("header malformed")
        fields[name] = value.strip()
    if not all(name in fields for name in MANDATORY_FIELDS):
        raise CorruptRecordError("header incomplete")
    return fields


def _matches_digest(data: bytes, labelled_digest: str) -> bool:
    """Return whether the data matches a base32 or hex digest. A missing digest or unknown algorithm passes."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
