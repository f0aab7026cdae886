"""WARC writing, reading and recovery tests. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.corpora import SCHEMAS, documents, sort_rows, read_rows, write_corpus
from troycast.llm import byte_files, jobs, warc, warc_records
from troycast.llm.warc_records import Gap, Record, encode_record

CRAWL_TIMESTAMP = datetime(2024, 5, 1, 12, tzinfo=UTC)
PAGES = [
    *((i, f"http://example.com/{i}", "<p>same é</p>") for i in range(1000, 1200)),
    (-1, None, None),
    (-2, "http://example.com/a b\r\nWARC-Type: x", ""),
    (-3, "", "\r\n\r\nWARC/1.1\r\n\x00\x1f"),
    (-4, "http://example.com/long", "long " * 3_500_000),
    (None, "http://example.com/none", "<p>same é</p>"),
    (None, "http://example.com/alone", "alone"),
    (1200, "http://example.com/" + "u" * 2_100_000 + "WARC/1.1", "thrice"),
    *((i, "http://example.com/short", "thrice") for i in (-6, -7)),
    *[(-5, "http://example.com/twice", "twice")] * 2,
]


def record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024",
    }
    return encode_record(fields, block or random.Random(record_id).randbytes(60))


def recover_from_chunks(data, chunk_bytes=5000):
    chunks = (
        data[start : start + chunk_bytes] for start in range(0, len(data), chunk_bytes)
    )
    return warc_records.recover_records(chunks)


def ids(items):
    return [
        int(item.fields["warc-record-id"][7:-1])
        for item in items
        if isinstance(item, Record)
    ]


def test_job_round_trips_pages(spark, tmp_path, tiny_dir):
    pages = PAGES + read_rows(tiny_dir, "pages", "page_id", "url", "html")

    def build_expected_row(page_id, _, html):
        matching_ids = {
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        }
        canonical_id = max(matching_ids - {None}, default=None)
        payload = (html or "").encode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, len(payload), digest, *type_and_ref

    actual = jobs.archived_pages(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert sort_rows(actual) == sort_rows(build_expected_row(*page) for page in pages)


def test_payloads_round_trip_through_standard_gzip_files(spark, tmp_path):
    pages_df = documents(spark, PAGES, SCHEMAS["pages"])
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        pages_df,
        str(archive_dir),
        CRAWL_TIMESTAMP,
        min_revisit_bytes=1,
        archive_bytes=400,
    )
    entries_df = warc.read_archives(spark, str(archive_dir))
    actual = warc.resolve_revisits(entries_df).collect()
    expected = ((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert sort_rows((row.page_id, row.payload) for row in actual) == sort_rows(
        expected
    )
    assert sum(row.record_type == "revisit" for row in actual) == 202
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20x"} < {
        x.url for x in actual
    }
    assert warc.get_quarantined_gaps(entries_df).isEmpty()
    files = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert len(files) > 3 and str(len(files)) in (archive_dir / "_SUCCESS").read_text()
    assert sum(content.count(b"\r\nWARC-Record-ID: ") for content in files) == len(
        PAGES
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncation_at_any_offset_drops_only_the_truncated_record(pack):
    first, second, third = (pack(record(i)) for i in range(3))
    for prefix_len in range(1, len(second)):
        items = list(recover_from_chunks(first + second[:prefix_len] + third))
        assert ids(items) == [0, 2]
        assert [(gap.start, gap.stop) for gap in items[1:-1]] == [
            (len(first), len(first) + prefix_len)
        ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (record(1, b"abc").replace(b"abc", b"abd"), "block digest differs"),
        (
            record(1).replace(b"th: 60", b"th: 99"),
            "block does not end at its stated length",
        ),
        (record(1).replace(b"Length: 60", b"Length: -1"), "length is no number"),
        (record(1).replace(b"WARC-Date", b"Date"), "header lacks a mandatory field"),
        (gzip.compress(record(1))[:-8] + bytes(8), "gzip member is corrupt"),
        (b"junk WARC/1.0\r\n more \x1f\x8b\x08 junk", "no version line"),
        (gzip.compress(b"junk"), "no version line"),
    ],
    ids=[
        "digest",
        "length",
        "sign",
        "field",
        "checksum",
        "false starts",
        "other content",
    ],
)
def test_each_validation_failure_is_reported_as_one_gap(damaged, reason):
    items = list(
        recover_from_chunks(record(0) + damaged + gzip.compress(record(2) + record(3)))
    )
    assert ids(items) == [0, 2, 3]
    assert items[1:-2] == [Gap(len(record(0)), len(record(0) + damaged), reason)]


def test_record_nested_in_valid_record_is_treated_as_payload():
    assert ids(recover_from_chunks(record(0, record(1)) + record(2))) == [0, 2]


def test_reader_reports_gaps_alongside_recovered_records(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"??" + record(0) + record(1)[:-9])
    entries_df = warc.read_archives(spark, str(tmp_path))
    record_end = 2 + len(record(0))
    gaps = warc.get_quarantined_gaps(entries_df).select("start", "stop").collect()
    assert sorted(gaps) == [(0, 2), (record_end, record_end + len(record(1)) - 9)]
    assert [row.record_id for row in entries_df.collect()] == [None, "<urn:x:0>", None]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_record_is_recovered_after_garbage_of_any_length(pack):
    for garbage_len in range(15_000 - 12, 15_000 + 14):
        gap, recovered = recover_from_chunks(b"?" * garbage_len + pack(record(0)))
        assert (gap.start, gap.stop, recovered.start) == (0, garbage_len, garbage_len)


@pytest.mark.parametrize("chunk_bytes", [1, 100, 50_000])
def test_chunked_read_matches_whole_file_read(chunk_bytes):
    rng = random.Random(chunk_bytes)
    blocks = (rng.randbytes(rng.choice([5, 900, 40_000])) for _ in range(60))
    parts = [
        rng.choice([bytes, gzip.compress])(record(*args)) for args in enumerate(blocks)
    ]
    data = b"".join(
        part[: len(part) // 2] if i % 3 else part for i, part in enumerate(parts)
    )
    items = list(recover_from_chunks(data, chunk_bytes))
    assert items == list(recover_from_chunks(data, len(data)))
    assert ids(items) == list(range(0, 60, 3))


def count_with_peak_memory(items):
    tracemalloc.start()
    count = sum(1 for _ in items)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    return count, peak


def test_file_is_streamed_in_bounded_memory():
    data = (record(0, b"x" * 50_000) * 100 + b"?" * 2_000_000) * 3
    count, peak = count_with_peak_memory(recover_from_chunks(data, 100_000))
    assert count == 303 and peak < 1_000_000


def test_gzip_member_over_one_gibibyte_is_read_in_bounded_memory():
    def iter_member_chunks():
        compressor = zlib.compressobj(0, wbits=31)
        large_record = record(0, b"x" * 2**20)
        yield from (compressor.compress(large_record) for _ in range(1030))
        yield compressor.flush()

    records = (
        item
        for item in warc_records.recover_records(iter_member_chunks())
        if isinstance(item, Record)
    )
    count, peak = count_with_peak_memory(records)
    assert count == 1030 and peak < 20 * 2**20


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("lost", [1, 8, 500, 40_000])
@pytest.mark.parametrize(
    "following", [b"", gzip.compress(record(5000))], ids=["last", "followed"]
)
def test_intact_records_are_recovered_from_truncated_gzip_member(
    level, lost, following
):
    parts = [record(i) for i in range(1000)]
    member = gzip.compress(b"".join(parts), level)[:-lost]
    decompressed = zlib.decompressobj(wbits=31).decompress(member)
    intact_ids = [i for i, part in enumerate(parts) if part in decompressed]
    items = list(recover_from_chunks(member + following))
    assert len(intact_ids) > 500 and ids(items) == intact_ids + [5000] * bool(following)
    (gap,) = (item for item in items if isinstance(item, Gap))
    assert len(member) - 300 < gap.start <= gap.stop == len(member)


def test_multiline_header_field_is_unfolded():
    folded = record(0).replace(b"WARC-Date: 2024", b"WARC-Date: 20\r\n \t24")
    assert [item.fields["warc-date"] for item in recover_from_chunks(folded)] == [
        "20 24"
    ]


def test_reads_files_of_any_name_and_size_from_session_configured_filesystem(
    spark, tmp_path
):
    rng = random.Random(0)
    contents = {
        "large [100%].warc.gz": rng.randbytes(3_000_000),
        "plain.warc": b"\n\r\n\xff\xfe\r" * 9000 + b"\n",
        "UPPER.WARC": rng.randbytes(90_000),
        "part-7": rng.randbytes(90_000) + b"\n\n",
        "not really.bz2": rng.randbytes(90_000),
        "one.txt": b"\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.archives.link./store", tmp_path.as_uri())
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    batches = (
        byte_files.scan_files(session, "viewfs://archives/store")
        .toArrow()
        .to_batches(999)
    )
    actual = {
        file.path: b"".join(file.chunks) for file in byte_files.iter_files(batches)
    }
    assert actual == {
        f"viewfs://archives/store/{name}": data for name, data in contents.items()
    }

    (tmp_path / "real.warc.gz").write_bytes(
        gzip.compress(record(1, rng.randbytes(500_000)))
    )
    (entry,) = warc.read_archives(
        session, "viewfs://archives/store/real.warc.gz"
    ).collect()
    assert entry.payload_bytes == 500_000


def test_job_fails_when_written_archive_is_truncated(spark, tmp_path, monkeypatch):
    def write_with_truncated_archive(pages, archive_dir, **options):
        warc.write_archives(pages, archive_dir, **options)
        (tmp_path / "archives" / "torn.warc.gz").write_bytes(
            gzip.compress(record(0))[:40]
        )

    monkeypatch.setattr(jobs, "write_archives", write_with_truncated_archive)
    data_dir = write_corpus(tmp_path / "tables", pages=PAGES[:2])
    with pytest.raises(OSError, match="cut short"):
        jobs.archived_pages(spark, data_dir, str(tmp_path / "archives"))
