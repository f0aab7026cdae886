"""Run any number of top-k queries against a stored table without shuffling the table.

Queries are split into blocks of bounded size, which are broadcast one at a time to the tasks that
scan the table. Each task keeps its local top-k rows per query, and only those rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from troycast.functions.sql import is_in, over
from troycast.llm.staging import write_table
from troycast.operators.frames import derive, summarize
from troycast.sources.folders import scratch_folder

# 8 MB of query data per block.
BLOCK_COMPONENTS = 1 << 20
NO_SCORE = np.iinfo(np.int64).min

# Leave headroom because partitions are never perfectly balanced. Overflow goes into an extra block.
_TARGET_FILL_RATIO = 0.9


def run_query_blocks(
    queries: DataFrame,
    search_fn: Callable[[Broadcast[pa.Table]], DataFrame],
    path: str,
    results_per_query: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Run ``search_fn`` on each query block, write the results to a new ``path`` and return them.

    Queries must have a unique ``vec_id`` and an ``embedding``. A block's vectors and results hold
    at most ``block_components`` values, unless a single query exceeds that limit.
    """
    spark = queries.sparkSession
    stats = summarize(
        queries, [], rows="count(*)", longest="max(size(embedding))"
    ).first()
    block_rows = max(
        1, block_components // ((stats.longest or 0) + 2 * results_per_query + 1)
    )
    repartitioned = queries.repartition(
        math.ceil(max(stats.rows, 1) / block_rows / _TARGET_FILL_RATIO)
    )
    with scratch_folder(spark, "query-blocks") as folder:
        blocks = write_table(
            repartitioned, f"{folder}/queries", maxRecordsPerFile=block_rows
        )
        for block_id, file in enumerate(blocks.inputFiles()):
            block = filter_by_files(blocks, [file.rpartition("/")[2]])
            broadcast_block = spark.sparkContext.broadcast(block.toArrow())
            schema = write_table(
                search_fn(broadcast_block), f"{path}/block-{block_id}"
            ).schema
            broadcast_block.destroy()
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def filter_by_files(table: DataFrame, file_names: Iterable[str]) -> DataFrame:
    """Return the rows from the given files of a stored table, without opening its other files."""
    return table.filter(is_in("_metadata.file_name", file_names))


def get_top_k_per_key(candidates: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by score per key with their ``rank``; break ties by lowest id."""
    ranked = derive(candidates, rank=f"row_number() {over(keys, 'score DESC, vec_id')}")
    return ranked.filter(f"rank <= {k}")


class TopKAccumulator:
    """Tracks the top ``k`` integer scores per query within a task, in descending order."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.k = k
        self._scores = np.full((num_queries, k), NO_SCORE)
        self._ids = np.zeros((num_queries, k), np.int64)

    @property
    def floors(self) -> np.ndarray:
        """The minimum score needed to enter each query's top k; ``NO_SCORE`` if not yet full."""
        return self._scores[:, -1]

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge scored candidates into the top k of their respective queries."""
        affected = np.unique(query_indices)
        query_indices = np.concatenate([affected.repeat(self.k), query_indices])
        scores = np.concatenate([self._scores[affected].ravel(), scores])
        ids = np.concatenate([self._ids[affected].ravel(), ids])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            query_indices[order].searchsorted(affected)[:, None] + np.arange(self.k)
        ]
        self._scores[affected], self._ids[affected] = scores[top_k], ids[top_k]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, scores and ids of all populated entries."""
        is_populated = self._scores > NO_SCORE
        return (
            np.nonzero(is_populated)[0],
            self._scores[is_populated],
            self._ids[is_populated],
        )
