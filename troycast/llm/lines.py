"""Deduplicate lines across documents, using an index that supports inserts and deletes.

A line's key is the line with whitespace trimmed and A to Z lowercased. A key that meets the minimum
length and document count is *repeated*, and its lines are kept only in the document with the
largest ``doc_id`` that contains it. The index stores three tables, with keys as 128-bit digests:

- ``references``: a log of which document has which key. Changes append; ``compact`` rewrites it.
- ``counts``: the exact document count of each repeated key, and the document that keeps it.
- ``filters``: one cuckoo filter of the repeated keys per shard. A key is inserted when its count
  reaches the threshold and deleted when it falls below, so a deletion never affects another key.

Lines probe the filters, and only the hits are joined with the counts. The index never modifies a
text, so deleting documents and reapplying it restores the lines dropped because of them.

Edge cases: a null or empty text counts as one empty line and is left unchanged. Texts and lines are
never truncated. Rows with the same id are one document, so duplicate rows count once, and each gets
a result. A row with a null id is not counted and keeps no repeated line. An empty index drops
nothing. Other columns pass through, unless overwritten by an output column of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from troycast.llm.arrays import enumerate_groups, slice_text_batches
from troycast.llm.cuckoo import CuckooFilter
from troycast.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    prepare_shuffle_hash_join,
    rewrite_documents,
)
from troycast.llm.partitioning import estimate_shard_count
from troycast.llm.staging import materialize, staging, write_table
from troycast.operators.frames import derive, project, summarize
from troycast.operators.joins import salted_join
from troycast.sources.folders import (
    list_names,
    read_json,
    rename,
    make_unique_name,
    write_json,
)

SHARD_LINES = 1 << 20

_KEY_COLUMNS = ("key_high", "key_low")
_LINES_SCHEMA = (
    "doc_id bigint, text_hash bigint, line_no int, key_high bigint, key_low bigint"
)
_SCHEMAS = {
    "references": "key_high bigint, key_low bigint, doc_id bigint, revision int, holds boolean",
    "counts": "key_high bigint, key_low bigint, n_docs bigint, keeper bigint",
    "filters": "shard int, filter binary",
}


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds for a repeated key: ``min_chars`` code points and ``min_docs`` documents."""

    min_chars: int = 20
    min_docs: int = 3


class LineIndex:
    """The line index in ``folder`` at its latest revision. Concurrent writers are not supported.

    A change writes its tables first and its revision file last, so an interrupted write leaves the
    index unchanged. Inserts and deletes are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        revisions = list_names(spark, f"{folder}/revisions")
        if not revisions:
            raise FileNotFoundError(f"{folder} holds no line index")
        state = read_json(spark, f"{folder}/revisions/{revisions[-1]}")
        self.rules = LineDedupRules(**state["rules"])
        self.shards: int = state["shards"]
        self.changes: list[str] = state["changes"]
        self.revision = int(revisions[-1].removesuffix(".json"))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        folder: str,
        expected_lines: int,
        rules: LineDedupRules = LineDedupRules(),
    ) -> LineIndex:
        """Create an empty index sharded for about ``expected_lines``. Filters grow as needed."""
        if list_names(spark, f"{folder}/revisions"):
            raise FileExistsError(f"{folder} already holds a line index")
        num_shards = estimate_shard_count(spark, expected_lines, SHARD_LINES)
        state = {"rules": asdict(rules), "shards": num_shards, "changes": []}
        write_json(spark, _revision_path(folder, 0), state)
        return cls(spark, folder)

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of these documents. To replace a document, delete it first."""
        references = extract_line_keys(
            docs.filter("isnotnull(doc_id)"), self.rules.min_chars
        )
        self._record(references, holds=True)

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``; their texts are not needed."""
        references = self.table("references").join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        self._record(_get_active_references(references), holds=False)

    def compact(self) -> None:
        """Compact the log to its active references, so that later changes read no stale entries.

        Results are unaffected. Folders that ``changes`` no longer lists can then be expired.
        """
        change_id = make_unique_name("change")
        path = f"{self.folder}/{change_id}"
        write_table(
            self._entries(_get_active_references(self.table("references")), True),
            f"{path}/references",
        )
        for name in ("counts", "filters"):
            write_table(self.table(name), f"{path}/{name}")
        self._commit([change_id])

    def find_dropped(self, docs: DataFrame) -> DataFrame:
        """Return one row per affected document, with zero-based line numbers in ``dropped``."""
        with staging(self.spark, "line-probes") as stage:
            hits = stage(
                self._probe(stage(extract_line_keys(docs, self.rules.min_chars)))
            )
            confirmed_hits = salted_join(
                hits, self.table("counts"), _KEY_COLUMNS, "doc_id, text_hash", "inner"
            )
            dropped_lines = confirmed_hits.filter("NOT doc_id <=> keeper")
            findings = summarize(
                dropped_lines, DOCUMENT_KEY, dropped="sort_array(collect_set(line_no))"
            )
            return materialize(findings, "dropped-lines")

    def table(self, name: str) -> DataFrame:
        """Read the current ``references``, ``counts`` or ``filters`` table."""
        change_ids = self.changes if name == "references" else self.changes[-1:]
        paths = (f"{self.folder}/{change_id}/{name}" for change_id in change_ids)
        return self.spark.read.schema(_SCHEMAS[name]).parquet(*paths)

    def _record(self, references: DataFrame, holds: bool) -> None:
        """Log references as added or removed, and recount only the affected keys."""
        change_id = make_unique_name("change")
        path = f"{self.folder}/{change_id}"
        entries = write_table(self._entries(references, holds), f"{path}/references")
        old_counts = self.table("counts")
        if self.changes:
            affected_keys = entries.select(*_KEY_COLUMNS).distinct()
            old_entries = salted_join(
                self.table("references"), affected_keys, _KEY_COLUMNS, "doc_id", "inner"
            )
            unchanged_counts = old_counts.join(
                affected_keys, list(_KEY_COLUMNS), "left_anti"
            )
            counts = unchanged_counts.unionByName(
                self._recount(entries.unionByName(old_entries))
            )
        else:
            counts = self._recount(entries)
        counts = write_table(counts, f"{path}/counts")
        write_table(self._updated_filters(old_counts, counts), f"{path}/filters")
        self._commit([*self.changes, change_id])

    def _entries(self, references: DataFrame, holds: bool) -> DataFrame:
        return project(
            references,
            *_KEY_COLUMNS,
            "doc_id",
            revision=str(self.revision + 1),
            holds=str(holds),
        )

    def _commit(self, change_ids: list[str]) -> None:
        """Atomically commit the changes as the next revision. Their tables must already exist."""
        state = {
            "rules": asdict(self.rules),
            "shards": self.shards,
            "changes": change_ids,
        }
        temp_path = f"{self.folder}/{change_ids[-1]}/revision.json"
        write_json(self.spark, temp_path, state)
        rename(self.spark, temp_path, _revision_path(self.folder, self.revision + 1))
        self.changes, self.revision = change_ids, self.revision + 1

    def _recount(self, references: DataFrame) -> DataFrame:
        counts = summarize(
            _get_active_references(references),
            _KEY_COLUMNS,
            n_docs="count(*)",
            keeper="max(doc_id)",
        )
        return counts.filter(f"n_docs >= {self.rules.min_docs}")

    def _updated_filters(
        self, old_counts: DataFrame, new_counts: DataFrame
    ) -> DataFrame:
        combined = derive(old_counts, is_new="false").unionByName(
            derive(new_counts, is_new="true")
        )
        keys = summarize(
            self._sharded(combined),
            ["shard", "key_low"],
            was="any(NOT is_new)",
            stays="any(is_new)",
        )
        cogrouped = keys.groupBy("shard").cogroup(
            self.table("filters").groupBy("shard")
        )
        return cogrouped.applyInArrow(_update_filter, _SCHEMAS["filters"])

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the lines that pass their shard's cuckoo filter.

        A very common line skews its shard, so each filter is replicated in proportion to its
        probes, which are hashed across the replicas. Only the per-shard replica counts are
        broadcast.
        """
        sharded = self._sharded(lines)
        probes_per_replica = min(SHARD_LINES, 1 + lines.count() // self.shards)
        replica_counts = summarize(
            sharded, ["shard"], copies=f"int(ceil(count(*) / {probes_per_replica}))"
        )
        filters = derive(
            self.table("filters").join(replica_counts.hint("broadcast"), "shard"),
            copy="explode(sequence(0, copies - 1))",
        )
        probes = derive(
            sharded.join(replica_counts.hint("broadcast"), "shard"),
            copy="int(pmod(xxhash64(doc_id, text_hash, line_no), copies))",
        )
        combined = filters.unionByName(probes, allowMissingColumns=True).drop("copies")
        partitioned = combined.repartition(2 * self.shards, "shard", "copy")
        filter_first = partitioned.sortWithinPartitions("shard", "copy", "line_no")
        return filter_first.mapInArrow(_probe_filters, _LINES_SCHEMA)

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return derive(keys, shard=f"int(pmod(key_high, {self.shards}))")


def drop_lines(
    docs: DataFrame, findings: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Remove the lines listed in ``findings``, optionally adding ``n_lines`` and ``n_dropped``."""
    lines_expr = r"split(coalesce(doc.text, ''), '\n')"
    kept_indices_expr = "array_except(sequence(0, size(lines) - 1), found.dropped)"
    kept_lines_expr = f"transform(array({lines_expr}), lines -> transform({kept_indices_expr}, no -> lines[no]))[0]"
    count_exprs = {
        "n_lines": f"bigint({line_count('doc.text')})",
        "n_dropped": "bigint(coalesce(array_size(found.dropped), 0))",
    }
    text_expr = (
        rf"if(isnull(found.dropped), doc.text, array_join({kept_lines_expr}, '\n'))"
    )
    return rewrite_documents(
        docs,
        prepare_shuffle_hash_join(findings),
        text=text_expr,
        **(count_exprs if with_counts else {}),
    )


def line_count(text_expr: str) -> str:
    """Return a SQL expression that counts the lines in a text."""
    return rf"1 + coalesce(octet_length({text_expr}) - octet_length(replace({text_expr}, '\n')), 0)"


def extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, line number and key digest of each line whose key is long enough."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
            keys = pc.ascii_trim_whitespace(lines.flatten())
            is_long = pc.utf8_length(keys).to_numpy() >= min_chars
            row_idx, line_no = enumerate_groups(lines.value_lengths().to_numpy())
            long_keys = (
                keys.filter(is_long).cast(pa.binary()).to_numpy(zero_copy_only=False)
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, long_keys)), "<i8"
            )
            doc_keys = batch.select(DOCUMENT_KEY).take(row_idx[is_long])
            columns = line_no[is_long].astype(np.int32), digests[0::2], digests[1::2]
            yield pa.record_batch(
                [*doc_keys.columns, *columns], [*DOCUMENT_KEY, "line_no", *_KEY_COLUMNS]
            )

    return select_keyed_text(docs).mapInArrow(hash_lines, _LINES_SCHEMA)


def _revision_path(folder: str, revision: int) -> str:
    return f"{folder}/revisions/{revision:08}.json"


def _get_active_references(references: DataFrame) -> DataFrame:
    latest = summarize(
        references, [*_KEY_COLUMNS, "doc_id"], holds="max_by(holds, revision)"
    )
    return latest.filter("holds")


def _update_filter(
    shard: tuple[pa.Scalar, ...], keys: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply a shard's deletes and inserts. A missing or full filter is built from all its keys."""
    digests = keys["key_low"].to_numpy()
    was_repeated, is_repeated = (
        keys[name].to_numpy().astype(bool) for name in ("was", "stays")
    )
    cuckoo = CuckooFilter(stored["filter"][0].as_py()) if len(stored) else None
    if cuckoo:
        cuckoo.delete(digests[was_repeated & ~is_repeated])
    if not (cuckoo and cuckoo.insert(digests[is_repeated & ~was_repeated])):
        cuckoo = CuckooFilter.holding(digests[is_repeated])
    return pa.table({"shard": pa.repeat(shard[0], 1), "filter": [cuckoo.to_bytes()]})


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that pass their filter. Each filter row must directly precede its lines."""
    shard, cuckoo = None, None
    for batch in batches:
        filter_indices = pc.indices_nonzero(batch["filter"].is_valid()).to_pylist()
        for start, end in zip([-1, *filter_indices], [*filter_indices, len(batch)]):
            if start >= 0:
                shard = batch["shard"][start]
                cuckoo = CuckooFilter(batch["filter"][start].as_py())
            if cuckoo:
                lines = batch.slice(start + 1, end - start - 1)
                lines = lines.filter(pc.equal(lines["shard"], shard))
                hits = lines.filter(
                    pa.array(cuckoo.contains(lines["key_low"].to_numpy()))
                )
                yield hits.select([*DOCUMENT_KEY, "line_no", *_KEY_COLUMNS])
