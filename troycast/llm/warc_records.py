"""Encode and parse WARC 1.1 records, and recover valid records from corrupt files.

Files and gzip members are streamed, so they can be any size. Only one record, or the part of a
member since its last valid record, is buffered at a time.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import deque
from collections.abc import Generator, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any, NamedTuple

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_LINE_END = re.compile(b"\r\n")
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
# A compressed chunk of this size decompresses to at most 16 MB.
_STEP_BYTES = 1 << 14
_CUT_SHORT = "gzip member is cut short"
_CORRUPT = "gzip member is corrupt"


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record; the message names the failed check."""


@dataclass(frozen=True)
class Record:
    """A valid record read from the byte range ``[start, stop)``, with lowercase field names."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding the headers if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


@dataclass(frozen=True)
class Gap:
    """A skipped byte range ``[start, stop)`` and the first validation check it failed."""

    start: int
    stop: int
    reason: str


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to None are omitted."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def recover_records(
    chunks: Iterable[bytes], size: float = math.inf
) -> Iterator[Record | Gap]:
    """Yield every valid record in a plain or gzipped file, and a gap for each invalid byte range.

    After a validation failure, reading resumes at the next gzip member or version line that passes
    all checks. Records in a corrupt member are kept if they pass their own checks, except that a gzip
    checksum failure invalidates a record that is alone in its member. Entries inside a member are
    reported from the member's start to the current read offset. Passing the file ``size`` avoids
    reading ahead for a record whose declared length extends past the end of the file.
    """
    return _merge_adjacent_gaps(_scan(_BufferedStream(chunks, size), inflate=True))


class _BufferedStream:
    """Buffered reader over byte chunks that discards data before the last released position."""

    def __init__(self, chunks: Iterable[bytes], size: float = math.inf) -> None:
        self.size = size
        self._chunks = iter(chunks)
        self._held = bytearray()
        self._start = 0

    def read(self, start: int, stop: int) -> bytes:
        """Return the bytes in ``[start, stop)``, or fewer if the stream ends first."""
        while self._start + len(self._held) < stop and self._pull():
            pass
        return bytes(memoryview(self._held)[start - self._start : stop - self._start])

    def find(
        self, pattern: re.Pattern[bytes], start: int, *, releasing: bool = False
    ) -> int:
        """Return the offset of the next match, or the end of the stream if there is none."""
        while not (match := pattern.search(self._held, start - self._start)):
            end = self._start + len(self._held)
            start = max(start, end - _MAX_MARKER_BYTES)
            if releasing:
                self.release(start)
            if not self._pull():
                return end
        return self._start + match.start()

    def release(self, position: int) -> None:
        """Discard buffered bytes before ``position``; they must not be read again."""
        del self._held[: position - self._start]
        self._start = position

    def _pull(self) -> bool:
        chunk = next(self._chunks, None)
        self._held += chunk or b""
        return chunk is not None


class _InflateCheckpoint(NamedTuple):
    """Compressed and decompressed offsets, with a snapshot of the decompressor state."""

    packed: int
    inflated: int
    inflater: Any


class _GzipMember:
    """Streaming decompressor for one gzip member. ``stop`` is the current file offset."""

    def __init__(self, stream: _BufferedStream, start: int) -> None:
        self.stop = start
        self.damage: str | None = None
        self._file = stream
        self._steps: deque[_InflateCheckpoint] = deque()

    def content(self) -> Iterator[bytes]:
        """Yield decompressed chunks, setting ``damage`` if the member is truncated or corrupt."""
        decompressor = zlib.decompressobj(wbits=31)
        decompressed_offset = 0
        while not (decompressor.eof or self.damage):
            self._steps.append(
                _InflateCheckpoint(self.stop, decompressed_offset, decompressor.copy())
            )
            compressed = self._file.read(self.stop, self.stop + _STEP_BYTES)
            try:
                chunk, self.damage = decompressor.decompress(compressed), (
                    None if compressed else _CUT_SHORT
                )
            except zlib.error:
                chunk, self.damage = b"".join(self._bytewise(self._steps[-1])), _CORRUPT
            self.stop += len(compressed) - len(decompressor.unused_data)
            decompressed_offset += len(chunk)
            yield chunk

    def confirm(self, decompressed_offset: int) -> None:
        """Mark content up to ``decompressed_offset`` as valid so its compressed bytes can be released."""
        while len(self._steps) > 1 and self._steps[1].inflated < decompressed_offset:
            self._steps.popleft()
        self._file.release(self._steps[0].packed)

    def packed_end_of(self, decompressed_offset: int) -> int:
        """Return the file offset at which the content up to ``decompressed_offset`` ends."""
        self.confirm(decompressed_offset)
        checkpoint = self._steps[0]
        offsets = accumulate(
            map(len, self._bytewise(checkpoint)), initial=checkpoint.inflated
        )
        return checkpoint.packed + sum(
            offset < decompressed_offset for offset in offsets
        )

    def _bytewise(self, checkpoint: _InflateCheckpoint) -> Iterator[bytes]:
        """Decompress the chunk at ``checkpoint`` one input byte at a time, stopping on error."""
        decompressor = checkpoint.inflater.copy()
        with suppress(zlib.error):
            for byte in self._file.read(
                checkpoint.packed, checkpoint.packed + _STEP_BYTES
            ):
                yield decompressor.decompress(bytes([byte]))


def _scan(stream: _BufferedStream, inflate: bool) -> Iterator[Record | Gap]:
    position = 0
    while prefix := stream.read(position, position + len(_GZIP_MAGIC)):
        stream.release(position)
        if inflate and prefix == _GZIP_MAGIC:
            position = yield from _scan_member(stream, position)
            continue
        try:
            entry = _parse_record(stream, position)
        except CorruptRecordError as error:
            stop = stream.find(_RECORD_START, position + 1, releasing=True)
            entry = Gap(position, stop, str(error))
        yield entry
        position = entry.stop


def _scan_member(
    stream: _BufferedStream, start: int
) -> Generator[Record | Gap, None, int]:
    """Yield a gzip member's records and gaps, and return the offset at which to resume reading.

    The latest record is buffered until the next record or the end of the member determines whether
    to keep it.
    """
    member, pending, last_record, is_only_record = (
        _GzipMember(stream, start),
        [],
        None,
        True,
    )
    for entry in _merge_adjacent_gaps(
        _scan(_BufferedStream(member.content()), inflate=False)
    ):
        if isinstance(entry, Record):
            if last_record:
                yield from (
                    replace(pending_entry, start=start, stop=member.stop)
                    for pending_entry in pending
                )
                member.confirm(last_record.stop)
                pending, is_only_record = [], False
            last_record = entry
        pending.append(entry)
    if not member.damage:
        yield from (replace(entry, start=start, stop=member.stop) for entry in pending)
        return member.stop
    valid_end = start
    if last_record and not (is_only_record and member.damage == _CORRUPT):
        valid_end = member.packed_end_of(last_record.stop)
        recovered = (entry for entry in pending if entry.stop <= last_record.stop)
        yield from (replace(entry, start=start, stop=valid_end) for entry in recovered)
    stop = stream.find(_RECORD_START, max(valid_end, start + 1), releasing=True)
    yield Gap(valid_end, stop, member.damage)
    return stop


def _merge_adjacent_gaps(entries: Iterable[Record | Gap]) -> Iterator[Record | Gap]:
    gap = None
    for entry in entries:
        if isinstance(entry, Gap):
            gap = replace(gap, stop=entry.stop) if gap else entry
        else:
            yield from filter(None, (gap, entry))
            gap = None
    if gap:
        yield gap


def _parse_record(stream: _BufferedStream, start: int) -> Record:
    version = _VERSION_LINE.match(stream.read(start, start + _MAX_MARKER_BYTES))
    if not version:
        raise CorruptRecordError("no version line")
    fields, block_start = _parse_fields(stream, start + version.end())
    block_end = block_start + int(fields["content-length"])
    stop = block_end + len(BLANK_LINE)
    if stop > stream.size or stream.read(block_end, stop) != BLANK_LINE:
        raise CorruptRecordError("block does not end at its stated length")
    block = stream.read(block_start, block_end)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("block digest differs")
    return Record(start, stop, fields, block)


def _parse_fields(stream: _BufferedStream, position: int) -> tuple[dict[str, str], int]:
    """Parse a header of any length and return its fields and end offset."""
    fields: dict[str, str] = {}
    while (line_end := stream.find(_LINE_END, position)) > position:
        line = stream.read(position, line_end).decode(errors="replace")
        position = line_end + len(_LINE_END.pattern)
        if fields and line[0] in " \t":
            name, previous_value = fields.popitem()
            value = previous_value + " " + line.lstrip(" \t")
        else:
            name, colon, value = line.partition(":")
            name = name.strip().lower()
            # A truncated header runs into the next one, which produces duplicate fields.
            if not colon or (
                fields.pop(name, None) is not None and name in _MANDATORY_FIELDS
            ):
                raise CorruptRecordError("header is malformed")
        fields[name] = value.strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("header lacks a mandatory field")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("length is no number")
    return fields, position + len(_LINE_END.pattern)


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Return True if the digest matches the block, is missing, or uses an unsupported algorithm."""
    algorithm, _, value = expected_digest.upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return True
    digest = hashlib.new(algorithm.lower(), block).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return value.rstrip("=") in encoded_digests
