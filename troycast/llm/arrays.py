"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Digits, capitals, small letters and non-ASCII bytes are one kind each; other bytes are their own.
_BYTE_KINDS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"09", b"AZ", b"az", b"\x80\xff"):
    _BYTE_KINDS[_first : _last + 1] = _first


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text, to bound memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
        yield from (
            batch.slice(begin, end - begin)
            for begin, end in pairwise(cuts)
            if end > begin
        )


def to_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each begins and the last ends."""
    _, offsets, data = texts.cast(pa.string()).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The reverse of ``utf8_buffers``."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of groups of these sizes: its group, and its number within it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values + _GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive hashes, in their order."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


class TokenizedTexts:
    """The words between ASCII whitespace of several texts, numbered through all of them."""

    def __init__(self, texts: pa.StringArray) -> None:
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        self._data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
        inside = (self._data != 0x20) & ((self._data < 0x09) | (self._data > 0x0D))
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts = edges[0::2]
        self._ends = edges[1::2]
        self.first = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, taken eight bytes at a time."""
        lengths = self._ends - self._starts
        hashes = mix64(self._eight_bytes(self._starts, lengths)) + lengths.astype(
            np.uint64
        )
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        owner, number = enumerate_groups(further)
        word, skipped = long[owner], 8 * (number + 1)
        chunks = self._eight_bytes(
            self._starts[word] + skipped, lengths[word] - skipped
        )
        placed = mix64(chunks ^ mix64(skipped.astype(np.uint64)))
        hashes[long] += np.add.reduceat(placed, counts_to_offsets(further)[:-1])
        return mix64(hashes)

    def shapes(self) -> np.ndarray:
        """A number for the look of every word: how it begins and ends, and roughly its length."""
        first = _BYTE_KINDS[self._data[self._starts]]
        last = _BYTE_KINDS[self._data[self._ends - 1]]
        return (
            np.log2(self._ends - self._starts).astype(np.uint64) << 16
            | first << 8
            | last
        )

    def excerpts(self, start: np.ndarray, stop: np.ndarray) -> pa.StringArray:
        """The text from each word ``start`` up to, but without, the word ``stop``."""
        data = self._data.tobytes()
        ranges = zip(self._starts[start].tolist(), self._ends[stop - 1].tolist())
        return pa.array([data[begin:end] for begin, end in ranges], pa.binary()).view(
            pa.string()
        )

    def _eight_bytes(self, positions: np.ndarray, available: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return unaligned[positions] & _LOW_BYTE_MASKS[np.minimum(available, 8)]


def _doubling_steps(width: int) -> Iterator[int]:
    """Shifts by which runs of one grow to ``width``, at most doubling each time."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        yield step
        reached += step
