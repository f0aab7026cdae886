"""Write web pages to WARC archives, and read archives with recovery from corruption.

Among pages with identical payloads, the one with the largest ``page_id`` is stored as a response and
the others as revisit records that refer to it. I/O uses Spark's own writer and reader, so any storage
backend works and task retries leave no partial files. The reader validates every record, resumes at
the next valid one after a failure, and reports the skipped bytes as a quarantined gap.

Edge cases: null html becomes an empty payload, and a null url becomes ``about:blank``. Whitespace and
control characters in URLs are percent-encoded. Pages and URLs are never truncated. Every row produces
a record; rows that tie for the largest id are all responses, and a null id is treated as the
smallest. Empty input produces no records. Other columns are ignored.
"""

from __future__ import annotations

import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from troycast.llm.arrays import slice_text_batches
from troycast.llm.byte_files import iter_files, scan_files
from troycast.llm.partitioning import with_group_totals
from troycast.llm.staging import staging
from troycast.llm.warc_records import (
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from troycast.operators.frames import derive, project, summarize
from troycast.operators.joins import salted_join
from troycast.sources.folders import list_names, rename, write_json

ARCHIVE_BYTES = 128 << 20

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_MAX_CONCURRENT_RENAMES = 32
_CHUNK_BYTES = 2 << 20
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new ``output_dir``.

    Payloads smaller than ``min_revisit_bytes`` are never deduplicated. Each file holds at most about
    ``archive_bytes`` of payload data, and each record is a separate gzip member. The ``_SUCCESS``
    marker is written only after all files have been renamed to their final names.
    """
    spark = pages.sparkSession
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunk_bytes = min(_CHUNK_BYTES, archive_bytes)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "payload", chunk_bytes):
            chunk = _gzip_for_text_writer(
                _encode_page_record(page, warc_date) for page in batch.to_pylist()
            )
            yield pa.record_batch({"chunk": [chunk]})

    payloads = project(
        pages,
        page_id="bigint(page_id)",
        url="make_valid_utf8(coalesce(url, 'about:blank'))",
        payload="binary(coalesce(html, ''))",
    )
    payloads = derive(payloads, content="unhex(sha2(payload, 256))")
    with staging(spark, "revisits") as stage:
        revisits = stage(
            _find_revisits(payloads.where(f"length(payload) >= {min_revisit_bytes}"))
        )
        join_condition = F.expr(
            "page.content = revisit.content AND page.page_id <=> revisit.page_id"
        )
        joined = payloads.alias("page").join(
            revisits.alias("revisit"), join_condition, "left"
        )
        records = joined.select("page.page_id", "url", "payload", "original")
        chunks = records.mapInArrow(compress, "chunk binary").selectExpr(
            "string(chunk)"
        )
        writer = chunks.write.options(
            maxRecordsPerFile=archive_bytes // chunk_bytes, **_NO_SUCCESS_MARKER_OPTIONS
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    _rename_archive_files(spark, output_dir)


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read plain or gzipped archives at ``path`` into one row per valid record or quarantined gap.

    Every row has a file ``path`` and a byte range. Gaps add only a ``gap_reason``. Records include
    their header ``fields``, and a size and digest computed from the payload actually stored.
    Each file is streamed by a single task, so files can be any size.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_files(batches):
            yield from _iter_entry_batches(
                file.path, recover_records(file.chunks, file.size), with_payloads
            )

    return scan_files(spark, path).mapInArrow(
        read_entries, from_arrow_schema(_ENTRY_SCHEMA)
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges skipped by ``read_archives``, with the reason for each."""
    return entries.where("isnotnull(gap_reason)").select(
        "path", "start", "stop", "gap_reason"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return responses and revisits, filling in each revisit's payload from its original response.

    A revisit whose response is missing gets a null payload. ``entries`` is scanned three times.
    """
    payload_columns = ("payload_bytes", "payload_digest", "payload")
    pages = project(
        entries.where("record_type IN ('response', 'revisit')"),
        "record_type",
        "record_id",
        "url",
        *payload_columns,
        page_id="try_cast(fields['page-id'] AS bigint)",
        response_id="if(record_type = 'revisit', fields['warc-refers-to'], record_id)",
    )
    responses = pages.where("record_type = 'response'")
    payload_aggs = {name: f"first({name})" for name in payload_columns}
    originals = summarize(
        responses, ["response_id"], refers_to="max(page_id)", **payload_aggs
    )
    revisits = pages.where("record_type = 'revisit'").drop(*payload_columns)
    resolved = salted_join(revisits, originals, ["response_id"], "record_id")
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select(
        "page_id", "url", "record_type", "refers_to", *payload_columns
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find duplicate pages by ``content``, treating the page with the largest id as ``original``."""
    page_digests = pages.select("content", "page_id", "url")
    original_expr = "max(struct(page_id, url))"
    grouped = with_group_totals(
        page_digests,
        ["content"],
        "page_id",
        "copies > 1",
        copies="count(*)",
        original=original_expr,
    )
    revisits = grouped.where("NOT page_id <=> original.page_id")
    return revisits.select("content", "page_id", "original").distinct()


def _encode_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    return encode_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _make_record_id(page: dict, digest: str, warc_date: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    capture_key = f"{page['url']} {page['page_id']} {digest} {warc_date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, capture_key)}>"


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _gzip_for_text_writer(records: Iterable[bytes]) -> bytes:
    """Gzip the records and drop the final zero byte, which the text writer restores as a line separator.

    A gzip member ends with the high byte of its uncompressed size. If the last member is large enough
    for that byte to be nonzero, an empty member is appended.
    """
    members = b"".join(zlib.compress(record, level=3, wbits=31) for record in records)
    return (members + zlib.compress(b"", wbits=31) if members[-1] else members)[:-1]


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename ``.txt`` files to ``.warc.gz`` concurrently, since each rename blocks on storage I/O."""

    def rename_file(name: str) -> None:
        rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )

    part_files = [
        name for name in list_names(spark, output_dir) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, part_files))
    write_json(spark, f"{output_dir}/_SUCCESS", {"archives": len(part_files)})


def _iter_entry_batches(
    path: str, entries: Iterable[Record | Gap], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in entries:
        row = {"path": path, "start": entry.start, "stop": entry.stop}
        if isinstance(entry, Gap):
            logging.getLogger(__name__).warning("quarantined in %s: %s", path, entry)
            row["gap_reason"] = entry.reason
        else:
            payload = entry.payload
            row |= {
                "record_type": entry.fields["warc-type"],
                "record_id": entry.fields["warc-record-id"],
                "url": entry.fields.get("warc-target-uri"),
                "fields": entry.fields,
                "payload_bytes": len(payload),
                "payload_digest": sha1_base32(payload),
                "payload": payload if with_payloads else None,
            }
        rows.append(row)
        buffered_bytes += (
            1024
            + row.get("payload_bytes", 0)
            + sum(map(len, row.get("fields", {}).values()))
        )
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
