"""Exact top-k search by integer inner product, on an impact-ordered index (Anh and Moffat, 2006).

Each task splits its input rows into shards, so indexing needs no shuffle and duplicates cannot skew
a shard. A shard groups each dimension's postings into *segments* of equal quantised impact. A query
scans the segments of all dimensions in descending impact order (score-at-a-time) and accumulates an
upper bound for each row. It terminates early once the bounds prune all but a few rows, regardless
of the unread segments, and the remaining candidates are scored exactly.

Edge cases: rows with a null id, a null vector, or a null or non-finite component are excluded. Zero
and empty vectors score 0, and only vectors of the same length are compared. Ties go to the smaller
id. Every indexed row, including duplicates, is a candidate unless it has the query's id. Queries
with the same id are deduplicated, keeping the smallest vector. A query with fewer than ``k``
candidates returns them all, and empty tables return no rows. Other columns are ignored. Scores that
could exceed 62 bits raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from troycast.llm.arrays import counts_to_offsets, run_start_mask
from troycast.llm.index_folder import INITIAL_LOAD, IndexFolder
from troycast.llm.searching import (
    BLOCK_COMPONENTS,
    TopKAccumulator,
    run_query_blocks,
    get_top_k_per_key,
)
from troycast.llm.staging import LARGE_ROW_WRITE_OPTIONS, write_table
from troycast.llm.vectors import (
    group_by_length,
    iter_chunks,
    vectors_to_matrix,
    quantize_vectors,
    pack,
    compute_inner_product_bound,
    unpack,
)
from troycast.operators.frames import summarize
from troycast.sources.folders import make_unique_path

SHARD_ROWS = 1 << 14
IMPACT_LEVELS = 32

# Number of pruning attempts per query, spaced evenly over its postings.
_PRUNING_ATTEMPTS = 8
# Stop early once the candidates number at most a few per top-k slot plus this fraction of the shard.
_MEMBERS_PER_PLACE, _MEMBER_SHARE = 4, 1 / 64


class ImpactIndex:
    """An index persisted in ``folder`` that later sessions can open, append to and search."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._stored = IndexFolder(spark, folder)
        self.scale = self._stored.settings["scale"]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str,
        scale: int,
        levels: int = IMPACT_LEVELS,
        shard_rows: int = SHARD_ROWS,
    ) -> ImpactIndex:
        """Index ``vec_id`` and ``embedding`` in a new folder, quantising x to ``floor(scale * x)``.

        Impacts have ``levels`` steps on either side of zero. Both ``levels`` and ``shard_rows``
        affect performance only, never results.
        """
        spark = vectors.sparkSession
        IndexFolder.create(
            spark, folder, scale=scale, levels=levels, shard_rows=shard_rows
        )
        index = cls(spark, folder)
        index.add(vectors, INITIAL_LOAD)
        return index

    def add(self, vectors: DataFrame, load_name: str) -> None:
        """Append rows as new shards, unless a load named ``load_name`` is already active."""
        levels = self._stored.settings["levels"]
        shard_rows = self._stored.settings["shard_rows"]

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, shard_rows):
                shard = Shard.of(
                    chunk["vec_id"].to_numpy(),
                    vectors_to_matrix(chunk["embedding"]),
                    levels,
                )
                yield pa.record_batch(
                    {name: [pack(array)] for name, array in vars(shard).items()}
                )

        shards = _quantize_valid_vectors(vectors, self.scale).mapInArrow(
            build_shards, Shard.schema()
        )
        self._stored.add(
            load_name, lambda path: write_table(shards, path, **LARGE_ROW_WRITE_OPTIONS)
        )

    def withdraw(self, load_name: str) -> None:
        """Exclude a load from later searches. The load written by ``build`` is ``INITIAL_LOAD``."""
        self._stored.withdraw(load_name)

    def search(
        self, queries: DataFrame, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` rows, excluding its id: query_id, rank, vec_id, score."""
        if k < 1:
            raise ValueError("k must be at least 1")
        shards = self._stored.read(Shard.schema())

        def search_block(block: Broadcast[pa.Table]) -> DataFrame:
            candidates = shards.mapInArrow(
                lambda batches: _search_shards(batches, block.value, k),
                "query_id bigint, score bigint, vec_id bigint",
            )
            return get_top_k_per_key(candidates, ["query_id"], k).select(
                "query_id", "rank", "vec_id", "score"
            )

        unique_queries = summarize(
            _quantize_valid_vectors(queries, self.scale),
            ["vec_id"],
            embedding="min(embedding)",
        )
        path = make_unique_path(self.spark, "top-scores")
        return run_query_blocks(unique_queries, search_block, path, k, block_components)


class PruningResult(NamedTuple):
    """A query's candidate rows after pruning, and the number of postings read to find them."""

    possible_rows: np.ndarray
    postings_read: int


@dataclass(frozen=True)
class Shard:
    """Integer vectors of equal length, with ``postings`` holding their row indices by segment.

    Each segment has a dimension, a signed impact, a size and the minimum and maximum of its values.
    Zeros contribute nothing to a score and have no posting.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def schema(cls) -> str:
        """Return the DDL schema of the table that stores one shard per row."""
        return ", ".join(f"{field.name} binary" for field in fields(cls))

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, levels: int = IMPACT_LEVELS
    ) -> Shard:
        """Build a shard from the rows of a matrix."""
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        relative_magnitudes = np.abs(values) / np.abs(values).max(initial=1)
        impacts = np.sign(values) * np.ceil(levels * relative_magnitudes).astype(
            np.int64
        )
        segment_keys = dimensions * (2 * levels + 1) - impacts
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(segment_keys[order]))
        return cls(
            ids,
            vectors,
            postings=rows[order],
            dimensions=dimensions[order[starts]],
            impacts=impacts[order[starts]],
            sizes=np.diff(starts, append=len(order)),
            lows=np.minimum.reduceat(values[order], starts),
            highs=np.maximum.reduceat(values[order], starts),
        )

    def prove(
        self, query: np.ndarray, query_id: int, k: int, min_score: int
    ) -> PruningResult:
        """Prune to the rows that could rank in the top ``k`` and score at least ``min_score``."""
        weights = query[self.dimensions]
        segment_bounds = np.maximum(weights * self.lows, weights * self.highs)
        order = np.argsort(-np.abs(weights * self.impacts))[: np.count_nonzero(weights)]
        posting_offsets = counts_to_offsets(self.sizes[order])
        pruning_points = posting_offsets.searchsorted(
            np.linspace(0, posting_offsets[-1], _PRUNING_ATTEMPTS + 1)
        )
        eligible_rows = np.flatnonzero(self.ids != query_id)
        partial_bounds = np.zeros(len(self.ids), np.int64)
        for start, end in pairwise(pruning_points):
            current, unread = order[start:end], order[end:]
            np.add.at(
                partial_bounds,
                self._rows_of(current),
                segment_bounds[current].repeat(self.sizes[current]),
            )
            # A row has one value per dimension, so it is in at most one unread segment of each.
            remaining_bounds = np.zeros(len(query), np.int64)
            np.maximum.at(
                remaining_bounds, self.dimensions[unread], segment_bounds[unread]
            )
            upper_bounds = partial_bounds[eligible_rows] + remaining_bounds.sum()
            if len(eligible_rows) >= k:
                top_rows = eligible_rows[np.argpartition(upper_bounds, -k)[-k:]]
                min_score = max(min_score, (self.vectors[top_rows] @ query).min())
            candidates = eligible_rows[upper_bounds >= min_score]
            if len(candidates) <= _MEMBERS_PER_PLACE * k + _MEMBER_SHARE * len(
                eligible_rows
            ):
                break
        return PruningResult(candidates, int(posting_offsets[end]))

    def _rows_of(self, segments: np.ndarray) -> np.ndarray:
        sizes = self.sizes[segments]
        shifts = counts_to_offsets(self.sizes)[segments] - counts_to_offsets(sizes)[:-1]
        return self.postings[np.arange(sizes.sum()) + shifts.repeat(sizes)]


def _quantize_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    return quantize_vectors(vectors, scale).filter("isnotnull(vec_id)")


def _search_shards(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` rows per query, carrying score thresholds across shards."""
    query_ids = queries["vec_id"].to_numpy()
    top_k = TopKAccumulator(len(queries), k)
    queries_by_length = dict(
        group_by_length(queries.append_column("query_no", [np.arange(len(queries))]))
    )
    for packed_shard in (row for batch in batches for row in zip(*batch.columns)):
        shard = Shard(*map(unpack, packed_shard))
        if (shard_queries := queries_by_length.get(shard.vectors.shape[1])) is None:
            continue
        query_vectors = vectors_to_matrix(shard_queries["embedding"])
        compute_inner_product_bound(query_vectors, shard.vectors)
        for query_idx, query in zip(
            shard_queries["query_no"].to_pylist(), query_vectors
        ):
            rows = shard.prove(
                query, query_ids[query_idx], k, top_k.floors[query_idx]
            ).possible_rows
            top_k.offer(
                np.full(len(rows), query_idx),
                shard.vectors[rows] @ query,
                shard.ids[rows],
            )
    query_indices, scores, ids = top_k.entries()
    yield pa.record_batch(
        {"query_id": query_ids[query_indices], "score": scores, "vec_id": ids}
    )
