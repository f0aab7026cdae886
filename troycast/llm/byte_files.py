"""Stream the raw bytes of arbitrarily large files to tasks using Spark's text reader.

Spark's binary reader loads a whole file into memory and is limited to 2 GB. The text reader streams
and preserves the bytes between line feeds. Hadoop's passthrough codec disables decompression and
splitting, so each file is read in order by a single task, from any storage backend and with the
session's configuration. A task holds one batch of lines at a time. The codec is selected by file
extension, so a file without one is loaded whole instead. A leading byte-order mark in a streamed
file is skipped and not counted.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from troycast.operators.frames import project

_LINE_FEED = b"\n"
_BOM_BYTES = len(codecs.BOM_UTF8)
# Spark's bundled Hadoop client uses a shaded prefix for this key; other clients use the plain key.
_PASSTHROUGH_EXTENSION_KEYS = [
    f"{prefix}io.compress.passthrough.extension"
    for prefix in ("", "org.apache.hadoop.shaded.")
]


class ByteFile(NamedTuple):
    """A file streamed within a task. Consume its ``chunks`` before advancing to the next file."""

    path: str
    size: int
    chunks: Iterator[bytes]


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as rows to be passed directly from the scan to ``iter_files``."""

    def read_lines(suffix: str, files: Iterable[str]) -> DataFrame:
        codec = {
            "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"
        }
        reader = spark.read.options(
            **codec, **dict.fromkeys(_PASSTHROUGH_EXTENSION_KEYS, suffix)
        )
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        return project(
            reader.text(
                escaped_paths, not suffix, _LINE_FEED.decode(), recursiveFileLookup=True
            ),
            path="_metadata.file_path",
            size="_metadata.file_size",
            line="binary(value)",
        )

    file_paths = map(unquote, spark.read.format("binaryFile").load(path).inputFiles())
    scans = [
        read_lines(*group)
        for group in groupby(sorted(file_paths, key=_suffix), _suffix)
    ]
    return reduce(DataFrame.union, scans or [read_lines("", [])])


def iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[ByteFile]:
    """Yield one ``ByteFile`` per file in a task's batches of ``scan_files`` rows."""
    for (path, size), chunks in groupby(_iter_joined_lines(batches), itemgetter(0)):
        yield ByteFile(
            unquote(path), size, _restore_line_feeds(map(itemgetter(1), chunks), size)
        )


def _suffix(path: str) -> str:
    return PurePosixPath(path).suffix.lower()


def _iter_joined_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            file_key = batch["path"][end - 1].as_py(), batch["size"][end - 1].as_py()
            yield file_key, _LINE_FEED.join(
                batch["line"][start:end].to_numpy(zero_copy_only=False)
            )


def _restore_line_feeds(chunks: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Reinsert line feeds between chunks, using the file size to detect a trailing line feed."""
    remaining, separator = size, b""
    for chunk in chunks:
        yield separator + chunk
        remaining -= len(separator) + len(chunk)
        separator = _LINE_FEED
    if remaining not in (0, 1, _BOM_BYTES, _BOM_BYTES + 1):
        raise OSError(
            f"Spark handed over {size - remaining} bytes of a file that has {size}"
        )
    if remaining % _BOM_BYTES:
        yield _LINE_FEED
