"""Deduplicate substrings by removing long word sequences that occur in a document with a smaller id.

Each shard builds an FM-index over text from earlier documents, queries it with text from later ones
and reports the intervals whose matching statistics reach the window length. Querying every shard
with every document would take quadratic time, so text is sharded by content. A window's *anchor*
(minimizer) is the smallest hash among its n-grams of ``anchor_words`` words, so equal windows have
equal anchors. Consecutive windows with the same anchor form a *passage*, which is sent to that
anchor's shard if another document shares the anchor. Hashes are used only for routing: every removal
is an exact word-for-word match found by an index.

An anchor with very many passages would skew its shard. These passages are distributed evenly
instead, and the few passages containing the first occurrences of their windows are replicated to
the same shards.

Words are split on ASCII whitespace and compared without normalization. Windows are matched against
the original input, not the deduplicated text, and repeats within a document are ignored.

Edge cases: null or empty text has no words and is left unchanged. Texts are never truncated. Rows
with the same id are not deduplicated against each other, and each gets a result. A null id is
treated as the largest. Empty input returns no rows. Other columns pass through, unless an output
column with the same name overwrites them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from troycast.llm.arrays import (
    TokenizedTexts,
    enumerate_groups,
    rolling_hashes,
    rolling_min,
    run_start_mask,
    slice_text_batches,
)
from troycast.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE,
    select_keyed_text,
    prepare_shuffle_hash_join,
    rewrite_documents,
    join_findings,
)
from troycast.llm.fm_index import FMIndex, find_maximal_matches
from troycast.llm.partitioning import (
    group_by_shard,
    estimate_shard_count,
    with_group_totals,
)
from troycast.llm.spans import remove_spans_sql, merge_spans
from troycast.llm.staging import Stage, materialize, staging
from troycast.operators.frames import derive, project, summarize

_OWNER_EXPR = "coalesce(doc_id, 9223372036854775807)"
_SHARD_COLUMNS = (
    *DOCUMENT_KEY,
    "owner",
    "start",
    "text",
    "shard",
    "is_indexed",
    "is_streamed",
)
_WINDOW_OWNER_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("owner", "<i8"),
        ("id", "<i8"),
        ("last_owner", "<i8"),
        ("shard", "<i4"),
    ]
)


@dataclass(frozen=True)
class SubstringSettings:
    """``window_words`` is the minimum match length to remove. Other settings only affect performance."""

    window_words: int = 50
    anchor_words: int = 12
    shard_words: int = 1 << 20
    crowded_passages: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.window_words:
            raise ValueError("an anchor must have from one word to as many as a window")


def find_duplicate_spans(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Return the word ``spans`` and ``n_covered`` for each document that repeats earlier text."""
    spark = docs.sparkSession
    texts = select_keyed_text(docs)

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, settings.window_words)

    with staging(spark, "substring-search") as stage:
        candidates = stage(
            _filter_shared_anchors(
                stage(_extract_anchored_passages(texts, settings)), settings
            )
        )
        passages = stage(_attach_passage_text(texts, candidates))
        stats = summarize(
            passages, [], words="sum(stop - start)", crowds="any(is_crowded)"
        ).first()
        num_shards = estimate_shard_count(spark, stats.words, settings.shard_words)
        sharded = _assign_shards(
            passages.filter("NOT is_crowded"), "anchor", num_shards
        ).select(*_SHARD_COLUMNS)
        if stats.crowds:
            sharded = sharded.union(
                _shard_skewed_passages(
                    passages.filter("is_crowded"), num_shards, settings, stage
                )
            )
        schema = "doc_id bigint, text_hash bigint, start int, stop int"
        matches = group_by_shard(sharded, num_shards).applyInArrow(search, schema)
        return materialize(merge_spans(matches), "repeated-substrings")


def remove_duplicate_spans(
    docs: DataFrame, findings: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Remove duplicate spans from the documents, optionally adding the word count ``n_removed``."""
    count_columns = {"n_removed": "coalesce(found.n_covered, 0)"} if with_counts else {}
    text_expr = remove_spans_sql("doc.text", "found.spans", WHITESPACE)
    return rewrite_documents(
        docs, prepare_shuffle_hash_join(findings), text=text_expr, **count_columns
    )


def _extract_anchored_passages(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Return one row per passage, with its ``anchor`` and word range ``[start, stop)``."""
    ngrams_per_window = settings.window_words - settings.anchor_words + 1

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            row, start = _enumerate_windows(words, settings.window_words)
            minima = rolling_min(
                rolling_hashes(words.hashes(), settings.anchor_words), ngrams_per_window
            )
            anchors = minima[words.first[row] + start].view(np.int64)
            run_starts = np.flatnonzero(run_start_mask(anchors) | (start == 0))
            # Repetitive text can keep the same anchor indefinitely, so also cap the passage length.
            _, run_offsets = enumerate_groups(np.diff(run_starts, append=len(anchors)))
            boundaries = np.flatnonzero(run_offsets % ngrams_per_window == 0)
            stop = (
                start[boundaries]
                + np.diff(boundaries, append=len(anchors))
                + settings.window_words
                - 1
            )
            columns = anchors[boundaries], np.int32(start[boundaries]), np.int32(stop)
            key_columns = batch.select(DOCUMENT_KEY).take(row[boundaries]).columns
            yield pa.record_batch(
                [*key_columns, *columns], [*DOCUMENT_KEY, "anchor", "start", "stop"]
            )

    schema = "doc_id bigint, text_hash bigint, anchor bigint, start int, stop int"
    return texts.mapInArrow(extract_passages, schema)


def _filter_shared_anchors(
    passages: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Collect and flag each document's ``passages`` whose anchor also occurs in another document."""
    shared = with_group_totals(
        passages,
        ["anchor"],
        "doc_id, text_hash",
        "first < last",
        first=f"min({_OWNER_EXPR})",
        last=f"max({_OWNER_EXPR})",
        is_crowded=f"count(*) > {settings.crowded_passages}",
    )
    flagged = derive(
        shared, is_indexed=f"{_OWNER_EXPR} < last", is_streamed=f"{_OWNER_EXPR} > first"
    )
    passage_expr = "struct(anchor, start, stop, is_indexed, is_streamed, is_crowded)"
    return summarize(flagged, DOCUMENT_KEY, passages=f"collect_set({passage_expr})")


def _attach_passage_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per candidate passage, with its ``text`` and ``owner``."""

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = TokenizedTexts(batch["text"])
            row, _ = enumerate_groups(batch["passages"].value_lengths().to_numpy())
            passages = batch["passages"].flatten()
            bounds = (
                words.first[row] + passages.field(name).to_numpy()
                for name in ("start", "stop")
            )
            columns = [
                *batch.select(DOCUMENT_KEY).take(row).columns,
                passages,
                words.excerpts(*bounds),
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "passage", "text"])

    joined = join_findings(texts, prepare_shuffle_hash_join(candidates)).filter(
        "isnotnull(passages)"
    )
    schema = project(
        joined, *DOCUMENT_KEY, passage="get(passages, 0)", text="text"
    ).schema
    return project(
        joined.mapInArrow(extract_text, schema),
        *DOCUMENT_KEY,
        "passage.*",
        "text",
        owner=_OWNER_EXPR,
    )


def _shard_skewed_passages(
    passages: DataFrame, num_shards: int, settings: SubstringSettings, stage: Stage
) -> DataFrame:
    """Shard skewed passages by id, and index their windows' first occurrences in the same shards.

    Each shard deduplicates its windows, then serializes their ownership records and shuffles them by
    window hash. The receiving shards resolve which passage contains each window's first occurrence.
    """

    def partition_window_owners(
        key: tuple[pa.Scalar, ...], shard: pa.Table
    ) -> pa.Table:
        window_owners = _compute_window_owners(shard, settings.window_words)
        window_owners["shard"] = key[0].as_py()
        # The records are sorted by hash, so they are also sorted by target shard.
        target_shards = np.int32((window_owners["hash"] >> 32) * num_shards >> 32)
        starts = np.flatnonzero(run_start_mask(target_shards))
        packets = [packet.tobytes() for packet in np.split(window_owners, starts[1:])]
        return pa.table({"shard": target_shards[starts], "claims": packets})

    sharded = _assign_shards(
        derive(passages, id="xxhash64(doc_id, text_hash, start)"), "id", num_shards
    )
    grouped = group_by_shard(sharded.select("shard", "owner", "id", "text"), num_shards)
    packets = group_by_shard(
        grouped.applyInArrow(partition_window_owners, "shard int, claims binary"),
        num_shards,
    )
    first_occurrences = packets.applyInArrow(
        _resolve_first_occurrences, "shard int, owner bigint, id bigint"
    )
    sources = sharded.drop("shard").join(
        stage(first_occurrences.distinct()), ["owner", "id"]
    )
    indexed = derive(sources, is_indexed="true", is_streamed="false")
    streamed = derive(sharded.filter("is_streamed"), is_indexed="false")
    return indexed.select(*_SHARD_COLUMNS).union(streamed.select(*_SHARD_COLUMNS))


def _compute_window_owners(passages: pa.Table, window_words: int) -> np.ndarray:
    """Return the first passage and last owner of each distinct window in ``passages``."""
    words = TokenizedTexts(passages["text"].combine_chunks())
    row, start = _enumerate_windows(words, window_words)
    windows = np.zeros(len(row), _WINDOW_OWNER_DTYPE)
    windows["hash"] = rolling_hashes(words.hashes(), window_words)[
        words.first[row] + start
    ]
    windows["owner"], windows["id"] = (
        passages[name].to_numpy()[row] for name in ("owner", "id")
    )
    windows, is_first = _sort_by_window_hash(windows)
    window_owners = windows[is_first]
    window_owners["last_owner"] = np.maximum.reduceat(
        windows["owner"], np.flatnonzero(is_first)
    )
    return window_owners


def _resolve_first_occurrences(packets: pa.Table) -> pa.Table:
    """For each shard, return the earlier passages in which its windows first occur."""
    windows, is_first = _sort_by_window_hash(
        np.frombuffer(b"".join(packets["claims"].to_pylist()), _WINDOW_OWNER_DTYPE)
    )
    first = windows[is_first][np.cumsum(is_first) - 1]
    is_duplicate = windows["last_owner"] > first["owner"]
    source_keys = {name: first[name][is_duplicate] for name in ("owner", "id")}
    sources = pa.table({"shard": windows["shard"][is_duplicate], **source_keys})
    return sources.group_by(sources.column_names, use_threads=False).aggregate([])


def _sort_by_window_hash(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows sorted by hash, owner and id, and a mask marking the first of each hash."""
    sorted_windows = windows[
        np.lexsort((windows["id"], windows["owner"], windows["hash"]))
    ]
    return sorted_windows, run_start_mask(sorted_windows["hash"])


def _assign_shards(passages: DataFrame, key: str, num_shards: int) -> DataFrame:
    return derive(passages, shard=f"int(pmod(xxhash64({key}), {num_shards}))")


def _enumerate_windows(
    words: TokenizedTexts, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word offset of every window."""
    return enumerate_groups(np.maximum(words.counts - window_words + 1, 0))


def _search_shard(shard: pa.Table, window_words: int) -> pa.Table:
    indexed = shard.filter(shard["is_indexed"])
    streamed = shard.filter(shard["is_streamed"])
    row = start = stop = np.empty(0, np.int64)
    if len(indexed) and len(streamed):
        distinct = indexed.group_by("text", use_threads=False).aggregate(
            [("owner", "min")]
        )
        words, lengths = _split_words(distinct["text"])
        encoded = words.dictionary_encode()
        index = FMIndex(
            encoded.indices.to_numpy() + 1, lengths, distinct["owner_min"].to_numpy()
        )
        words, lengths = _split_words(streamed["text"])
        symbols = pc.index_in(words, encoded.dictionary).fill_null(-1).to_numpy() + 1
        statistics = index.matching_statistics(
            symbols, lengths, streamed["owner"].to_numpy()
        )
        row, start, stop = find_maximal_matches(statistics, lengths, window_words)
    matched = streamed.select([*DOCUMENT_KEY, "start"]).take(row)
    offset = matched["start"].to_numpy()
    bounds = np.int32(offset + start), np.int32(offset + stop)
    return pa.table(
        [*matched.select(DOCUMENT_KEY).columns, *bounds],
        [*DOCUMENT_KEY, "start", "stop"],
    )


def _split_words(passages: pa.ChunkedArray) -> tuple[pa.StringArray, np.ndarray]:
    words = pc.ascii_split_whitespace(passages.combine_chunks())
    return words.flatten(), words.value_lengths().to_numpy()
