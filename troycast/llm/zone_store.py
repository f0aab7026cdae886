"""Store labelled integer vectors in Parquet blocks with zone maps and search them by score range.

The vectors of each label are sorted along a Hilbert curve, so nearby vectors share a block. A
block's *zone map* holds the min and max of its labels and of each dimension. Each query vector
(*anchor*) has inclusive score ranges (*windows*) to search. Interval arithmetic on a zone map
bounds every inner product with the block, so a search scans the zone maps first and skips files
that no window overlaps. In the remaining files, a block is decoded and scored only for the windows
that overlap it, and a window's lower bound tightens as its top-k fills.

Pruning is effective for clustered or low-dimensional vectors, and weak for vectors spread uniformly
over many dimensions. It affects performance only, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from troycast.llm.hilbert import compute_hilbert_keys
from troycast.llm.partitioning import estimate_shard_count
from troycast.llm.searching import (
    BLOCK_COMPONENTS,
    NO_SCORE,
    TopKAccumulator,
    run_query_blocks,
    get_top_k_per_key,
    filter_by_files,
)
from troycast.llm.staging import LARGE_ROW_WRITE_OPTIONS, staging, write_table
from troycast.llm.vectors import (
    group_by_length,
    iter_chunks,
    compute_exact_inner_products,
    vectors_to_matrix,
    pack,
    unpack,
)
from troycast.operators.frames import summarize

BLOCK_ROWS = 256
FILE_COMPONENTS = 1 << 24

_ZONE_MAP_COLUMNS = ("lows", "highs", "lowest_label", "highest_label", "distinct_ids")
BLOCK_SCHEMA = """
    lows array<bigint>, highs array<bigint>, lowest_label bigint, highest_label bigint,
    distinct_ids bigint, ids binary, labels binary, vectors binary"""
_CURVE_ORDER = ("length", "label", "curve_key", "vec_id")
# Chunk sizes that limit the size of the matrices in each task.
_KEYS_AT_ONCE = 8192
_ZONES_AT_ONCE = 32
_WINDOWS_AT_ONCE = 1024


def write_blocks(df: DataFrame, path: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Write non-null integer ``vec_id``, ``label`` and ``embedding`` as blocks to a new ``path``.

    Ids break ties between Hilbert keys, so a skewed label or a heavily duplicated vector is spread
    across partitions.
    """
    spark = df.sparkSession
    df = df.select("vec_id", "label", "embedding")
    stats = summarize(
        df,
        [],
        lowest="coalesce(min(array_min(embedding)), 0)",
        highest="coalesce(max(array_max(embedding)), 0)",
        components="sum(size(embedding) + 4)",
    ).first()
    min_value, max_value = stats.lowest, stats.highest

    def add_hilbert_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _KEYS_AT_ONCE):
            keys = compute_hilbert_keys(
                vectors_to_matrix(chunk["embedding"]), min_value, max_value
            )
            yield from chunk.append_column(
                "curve_key", [list(map(bytes, keys))]
            ).to_batches()

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_block_row, iter_chunks(batches, block_rows))

    with staging(spark, "curve-order") as stage:
        keyed_df = df.mapInArrow(
            add_hilbert_keys, f"{df.schema.toDDL()}, curve_key binary"
        )
        staged_df = stage(keyed_df.selectExpr("*", "size(embedding) AS length"))
        num_files = estimate_shard_count(spark, stats.components, FILE_COMPONENTS)
        partitioned_df = staged_df.repartitionByRange(num_files, *_CURVE_ORDER)
        blocks_df = partitioned_df.sortWithinPartitions(*_CURVE_ORDER).mapInArrow(
            build_blocks, BLOCK_SCHEMA
        )
        return write_table(blocks_df, path, **LARGE_ROW_WRITE_OPTIONS)


@dataclass(frozen=True)
class ZoneStore:
    """Searches ``write_blocks`` output, with anchors in batches of ``anchor_components`` values."""

    blocks: DataFrame
    anchor_components: int = BLOCK_COMPONENTS

    def sure_scores(self, anchors_df: DataFrame, k: int, path: str) -> DataFrame:
        """Compute a lower bound on each anchor's k-th best same-label score from the zone maps.

        At least ``k`` other rows with the anchor's label score ``sure_score`` or higher. Anchors
        for which no single block guarantees a bound are omitted. The result is written to ``path``.
        """

        def run_query(anchors_bc: Broadcast[pa.Table]) -> DataFrame:
            bounds_df = self.blocks.select(*_ZONE_MAP_COLUMNS).mapInArrow(
                lambda batches: _compute_score_lower_bounds(
                    batches, anchors_bc.value, k
                ),
                "vec_id bigint, sure_score bigint",
            )
            return summarize(bounds_df, ["vec_id"], sure_score="max(sure_score)")

        return run_query_blocks(anchors_df, run_query, path, 1, self.anchor_components)

    def search(
        self, anchors_df: DataFrame, k: int, path: str, *, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` matches per window as anchor_id, tag, rank, vec_id and score.

        Anchors must be unique by ``vec_id`` and have a ``label``, an ``embedding`` and a few
        ``windows``: structs of an integer ``tag`` and inclusive bounds ``low`` and ``high``. If
        ``same_label`` is true, candidates are the other rows with the anchor's label; otherwise
        they are the rows with a different label. The result is written to ``path``.
        """

        def run_query(anchors_bc: Broadcast[pa.Table]) -> DataFrame:
            candidates_df = filter_by_files(
                self.blocks, self.files_to_read(anchors_bc, same_label)
            ).mapInArrow(
                lambda batches: _search_blocks(
                    batches, anchors_bc.value, k, same_label
                ),
                "anchor_id bigint, tag bigint, score bigint, vec_id bigint",
            )
            return get_top_k_per_key(candidates_df, ["anchor_id", "tag"], k)

        max_windows = (
            summarize(anchors_df, [], most="coalesce(max(size(windows)), 0)")
            .first()
            .most
        )
        return run_query_blocks(
            anchors_df, run_query, path, max_windows * (k + 2), self.anchor_components
        )

    def files_to_read(
        self, anchors_bc: Broadcast[pa.Table], same_label: bool
    ) -> list[str]:
        """Return the names of the files with a block that overlaps at least one window."""

        def select_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows_by_length = {
                n: Windows(rows, same_label)
                for n, rows in group_by_length(anchors_bc.value)
            }
            for length, zones in _iter_zone_chunks(batches):
                if length in windows_by_length:
                    overlaps = (
                        windows_by_length[length].ceilings(zones) > NO_SCORE
                    ).any(axis=0)
                    yield from zones.filter(overlaps).select(["file_name"]).to_batches()

        zones_df = self.blocks.select(*_ZONE_MAP_COLUMNS, "_metadata.file_name")
        files_df = zones_df.mapInArrow(select_files, "file_name string").distinct()
        return [row.file_name for row in files_df.collect()]


class Anchors:
    """Task-local arrays for anchors with the same vector length."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = vectors_to_matrix(rows["embedding"])

    def score_bounds(self, zones: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each (anchor, zone) pair."""
        lows = vectors_to_matrix(zones["lows"])
        highs = vectors_to_matrix(zones["highs"])
        by_sign = np.hstack([self.vectors.clip(min=0), self.vectors.clip(max=0)])
        return (
            compute_exact_inner_products(by_sign, np.hstack([lows, highs])),
            compute_exact_inner_products(by_sign, np.hstack([highs, lows])),
        )

    def label_bounds(self, zones: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return two (anchor, zone) masks: all rows match the anchor's label, and any row may."""
        min_labels = zones["lowest_label"].to_numpy()
        max_labels = zones["highest_label"].to_numpy()
        in_range = (min_labels <= self.labels[:, None]) & (
            self.labels[:, None] <= max_labels
        )
        return in_range & (min_labels == max_labels), in_range


class Windows:
    """Task-local score windows for anchors with the same vector length."""

    def __init__(self, rows: pa.Table, same_label: bool) -> None:
        self.anchors = Anchors(rows)
        self.same_label = same_label
        window_lists = rows["windows"].combine_chunks()
        self.owners = pc.list_parent_indices(window_lists).to_numpy()
        self.tags, self.lows, self.highs = (
            window_lists.flatten().field(name).to_numpy()
            for name in ("tag", "low", "high")
        )

    def ceilings(self, zones: pa.Table) -> np.ndarray:
        """Return the upper score bound per (window, zone), or ``NO_SCORE`` if no row can match."""
        lower, upper = (
            bound[self.owners] for bound in self.anchors.score_bounds(zones)
        )
        all_same_label, may_have_label = self.anchors.label_bounds(zones)
        overlaps = (may_have_label if self.same_label else ~all_same_label)[self.owners]
        overlaps &= (lower <= self.highs[:, None]) & (upper >= self.lows[:, None])
        return np.where(overlaps, upper, NO_SCORE)

    def read(
        self, block: pa.Table, active_windows: np.ndarray, top_k: TopKAccumulator
    ) -> None:
        """Score a block for ``active_windows`` and pass the in-range matches to ``top_k``."""
        ids, labels, vectors = (
            unpack(block[name][0]) for name in ("ids", "labels", "vectors")
        )
        for start in range(0, len(active_windows), _WINDOWS_AT_ONCE):
            windows = active_windows[start : start + _WINDOWS_AT_ONCE]
            anchor_idx, inverse_idx = np.unique(
                self.owners[windows], return_inverse=True
            )
            is_same_label = self.anchors.labels[anchor_idx, None] == labels
            is_not_self = self.anchors.ids[anchor_idx, None] != ids
            is_candidate = (
                is_same_label & is_not_self if self.same_label else ~is_same_label
            )
            products = compute_exact_inner_products(
                self.anchors.vectors[anchor_idx], vectors
            )
            scores = np.where(is_candidate, products, NO_SCORE)[inverse_idx]
            min_scores = np.maximum(self.lows[windows], top_k.floors[windows]).clip(
                min=NO_SCORE + 1
            )
            in_range = (scores >= min_scores[:, None]) & (
                scores <= self.highs[windows, None]
            )
            window_idx, row_idx = np.nonzero(in_range)
            top_k.offer(windows[window_idx], scores[in_range], ids[row_idx])


def _build_block_row(rows: pa.Table) -> pa.RecordBatch:
    ids = rows["vec_id"].to_numpy()
    labels = rows["label"].to_numpy()
    vectors = vectors_to_matrix(rows["embedding"])
    zone_map = (
        vectors.min(axis=0),
        vectors.max(axis=0),
        labels.min(),
        labels.max(),
        len(set(ids)),
    )
    fields = dict(
        zip(_ZONE_MAP_COLUMNS, zone_map),
        ids=pack(ids),
        labels=pack(labels),
        vectors=pack(vectors),
    )
    return pa.record_batch({name: [value] for name, value in fields.items()})


def _iter_zone_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    return (
        (len(zones["lows"][0]), zones)
        for zones in iter_chunks(batches, _ZONES_AT_ONCE, "lows")
    )


def _compute_score_lower_bounds(
    batches: Iterator[pa.RecordBatch], anchors: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    anchors_by_length = {
        length: Anchors(rows) for length, rows in group_by_length(anchors)
    }
    best_bounds = {
        length: np.full(len(group.ids), NO_SCORE)
        for length, group in anchors_by_length.items()
    }
    for length, zones in _iter_zone_chunks(batches):
        if length in anchors_by_length:
            lower, _ = anchors_by_length[length].score_bounds(zones)
            all_same_label, _ = anchors_by_length[length].label_bounds(zones)
            # Require more than k distinct ids, since one of them may be the anchor itself.
            has_k_matches = all_same_label & (zones["distinct_ids"].to_numpy() > k)
            best_bounds[length] = np.maximum(
                best_bounds[length],
                np.where(has_k_matches, lower, NO_SCORE).max(axis=1),
            )
    for length, scores in best_bounds.items():
        has_bound = scores > NO_SCORE
        yield pa.record_batch(
            {
                "vec_id": anchors_by_length[length].ids[has_bound],
                "sure_score": scores[has_bound],
            }
        )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], anchors: pa.Table, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    windows_by_length = {
        length: Windows(rows, same_label) for length, rows in group_by_length(anchors)
    }
    top_k = {
        length: TopKAccumulator(len(windows.owners), k)
        for length, windows in windows_by_length.items()
    }
    for length, blocks in _iter_zone_chunks(batches):
        if length not in windows_by_length:
            continue
        for block_idx, upper_bounds in enumerate(
            windows_by_length[length].ceilings(blocks).T
        ):
            active_windows = np.flatnonzero(
                (upper_bounds > NO_SCORE) & (upper_bounds >= top_k[length].floors)
            )
            if len(active_windows):
                windows_by_length[length].read(
                    blocks.slice(block_idx, 1), active_windows, top_k[length]
                )
    for length, windows in windows_by_length.items():
        window_idx, scores, ids = top_k[length].entries()
        anchor_ids = windows.anchors.ids[windows.owners[window_idx]]
        tags = windows.tags[window_idx]
        yield pa.record_batch(
            {"anchor_id": anchor_ids, "tag": tags, "score": scores, "vec_id": ids}
        )
