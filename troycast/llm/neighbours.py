"""Nearest neighbours by inner product, as a block matrix join on int8 tiles.

Candidates are staged once, and queries are broadcast to them in blocks of bounded size. Both are
quantised to int8, and tiled integer products estimate every score within a proven error bound. Only
pairs whose upper bound can still reach a query's top k are rescored in double precision, and heaps
merge the results across tiles and tasks. No true neighbour can be pruned, so recall is 1.

Edge cases: rows with a null id, a null, empty or zero vector, or a null or non-finite component are
dropped. Rows are deduplicated by id, keeping the smallest valid vector. Only vectors of equal
length are compared. Ties go to the smaller id. A query with fewer than ``k`` candidates returns
them all, and empty inputs return no rows. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from troycast.llm.arrays import run_start_mask
from troycast.llm.searching import BLOCK_COMPONENTS, run_query_blocks
from troycast.llm.staging import staging
from troycast.llm.vectors import IS_FINITE, group_by_length, iter_chunks
from troycast.operators.frames import derive, project, summarize
from troycast.session import get_parallelism
from troycast.sources.folders import make_unique_path

TILE_QUERIES, TILE_CANDIDATES = 128, 4096

_TOP_K_SCHEMA = "query_id bigint, scores array<double>, vec_ids array<bigint>"
# Relative tolerance for rounding error in both the bounds and the exact scores.
_ROUNDING_TOLERANCE = 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``. A candidate with the query's id is excluded. Each
    query block holds up to ``block_components`` vector components.
    """
    spark = queries.sparkSession

    def merge_top_k(
        _: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKHeaps(k)
        for batch in batches:
            for row in batch.to_pylist():
                top_k.offer(row["query_id"], row["scores"], row["vec_ids"])
        yield top_k.to_batch()

    def search_query_block(block: Broadcast[pa.Table]) -> DataFrame:
        partial = staged_candidates.mapInArrow(
            lambda batches: _search_partition(batches, block.value, k), _TOP_K_SCHEMA
        )
        bucketed = derive(
            partial,
            merger=f"int(pmod(xxhash64(query_id), {8 * get_parallelism(spark)}))",
        )
        merged = bucketed.groupBy("merger").applyInArrow(merge_top_k, _TOP_K_SCHEMA)
        ranked = merged.selectExpr(
            "query_id", "scores", "posexplode(vec_ids) AS (place, vec_id)"
        )
        return project(
            ranked, "query_id", rank="place + 1", vec_id="vec_id", score="scores[place]"
        )

    with staging(spark, "neighbour-candidates") as stage:
        staged_candidates = stage(filter_valid_vectors(candidates))
        path = make_unique_path(spark, "neighbours")
        return run_query_blocks(
            filter_valid_vectors(queries), search_query_block, path, k, block_components
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one finite, non-zero vector per id."""
    typed = project(vectors, "embedding", vec_id="bigint(vec_id)")
    valid = typed.filter(
        f"isnotnull(vec_id) AND {IS_FINITE} AND exists(embedding, x -> x != 0)"
    )
    return summarize(valid, ["vec_id"], embedding="min(embedding)")


@dataclass(frozen=True)
class QuantizedTile:
    """Vectors with their approximation ``scale * codes`` and the norms that bound its error."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> QuantizedTile:
        """Quantise rows whose vectors all have the same length."""
        flat = rows["embedding"].combine_chunks().flatten().to_numpy()
        vectors = flat.astype(np.float64).reshape(len(rows), -1)
        scale = np.abs(vectors).max(axis=1) / 127
        scaled = vectors / scale[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norm = scale * np.linalg.norm(scaled, axis=1)
        error = (
            scale * np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norm
        )
        return cls(rows["vec_id"].to_numpy(), vectors, codes, scale, norm, error)

    def split(self, size: int) -> Iterator[QuantizedTile]:
        """Yield tiles of at most ``size`` vectors."""
        for start in range(0, len(self.ids), size):
            yield QuantizedTile(
                *(values[start : start + size] for values in vars(self).values())
            )


class TopKHeaps:
    """Per-query min-heaps holding the top ``k`` candidates seen so far."""

    def __init__(self, k: int) -> None:
        self.k = k
        self._heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)

    def offer(
        self, query_id: int, scores: Iterable[float], vec_ids: Iterable[int]
    ) -> None:
        """Update a query's heap with candidates, which must be sorted best first."""
        heap = self._heaps[query_id]
        for score, vec_id in zip(scores, vec_ids):
            if len(heap) < self.k:
                heapq.heappush(heap, (score, -vec_id))
            elif (score, -vec_id) > heap[0]:
                heapq.heapreplace(heap, (score, -vec_id))
            else:
                break

    def floors(self, query_ids: np.ndarray) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each query's heap."""
        heaps = (self._heaps[query_id] for query_id in query_ids.tolist())
        return np.array(
            [heap[0][0] if len(heap) == self.k else -np.inf for heap in heaps]
        )

    def to_batch(self) -> pa.RecordBatch:
        """Return one row per query, with its candidates sorted best first."""
        ranked = [sorted(heap, reverse=True) for heap in self._heaps.values()]
        scores = [[score for score, _ in entries] for entries in ranked]
        vec_ids = [[-negated_id for _, negated_id in entries] for entries in ranked]
        return pa.record_batch(
            {
                "query_id": pa.array(list(self._heaps), pa.int64()),
                "scores": pa.array(scores, pa.list_(pa.float64())),
                "vec_ids": pa.array(vec_ids, pa.list_(pa.int64())),
            }
        )


def score_bounds(
    queries: QuantizedTile, candidates: QuantizedTile
) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on all inner products from the int8 codes.

    With q = q' + e and x = x' + f, the product differs from q'x' by ex + q'f, which is at most
    |e||x| + (|q| + |e|)|f|. The codes are multiplied in a float type that holds every possible sum
    exactly, because BLAS has no integer routine.
    """
    dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate = products * np.outer(queries.scale, candidates.scale)
    margin = np.outer(queries.error, candidates.norm)
    margin += np.outer(queries.norm + queries.error, candidates.error)
    return estimate - margin, estimate + margin


def search_blocks(
    query_block: QuantizedTile, candidate_block: QuantizedTile, top_k: TopKHeaps
) -> None:
    """Score every query-candidate pair that the bounds cannot prune and update ``top_k``."""
    for candidates in candidate_block.split(TILE_CANDIDATES):
        for queries in query_block.split(TILE_QUERIES):
            rows, columns = _prune_pairs(queries, candidates, top_k)
            # Sum components in a fixed order so equal vectors get equal scores in every tile.
            scores = np.zeros(len(rows))
            for left, right in zip(queries.vectors.T, candidates.vectors.T):
                scores += left[rows] * right[columns]
            vec_ids = candidates.ids[columns]
            order = np.lexsort((vec_ids, -scores, rows))
            for pair_indices in np.split(order, np.flatnonzero(run_start_mask(rows)))[
                1:
            ]:
                top_indices = pair_indices[: top_k.k]
                query_id = int(queries.ids[rows[top_indices[0]]])
                top_k.offer(
                    query_id,
                    scores[top_indices].tolist(),
                    vec_ids[top_indices].tolist(),
                )


def _prune_pairs(
    queries: QuantizedTile, candidates: QuantizedTile, top_k: TopKHeaps
) -> tuple[np.ndarray, ...]:
    lower, upper = score_bounds(queries, candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    lower[is_self_match] = -np.inf
    thresholds = top_k.floors(queries.ids)
    if len(candidates.ids) >= top_k.k:
        thresholds = np.maximum(
            thresholds, np.partition(lower, -top_k.k, axis=1)[:, -top_k.k]
        )
    return np.nonzero(~(upper < thresholds[:, None]) & ~is_self_match)


def _search_partition(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    top_k = TopKHeaps(k)
    tiles_by_length = {
        length: QuantizedTile.of(rows) for length, rows in group_by_length(queries)
    }
    for candidates in map(QuantizedTile.of, iter_chunks(batches, TILE_CANDIDATES)):
        if query_tile := tiles_by_length.get(candidates.codes.shape[1]):
            search_blocks(query_tile, candidates, top_k)
    yield top_k.to_batch()
