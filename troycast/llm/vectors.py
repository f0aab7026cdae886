"""Shared helpers for vector operators: row filtering, quantization and per-task matrix operations."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from troycast.operators.frames import project

IS_FINITE = "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
CHUNK_COMPONENTS = 1 << 20


def quantize_vectors(
    vectors: DataFrame, scale: int, *extra_columns: str, offset: int = 0
) -> DataFrame:
    """Quantize finite vectors to ``floor(scale * x) + offset``, keeping ``vec_id`` and ``extra_columns``."""
    return project(
        vectors.filter(IS_FINITE),
        "bigint(vec_id) AS vec_id",
        *extra_columns,
        embedding=f"transform(embedding, x -> floor({scale} * double(x)) + {offset})",
    )


def group_by_length(
    table: pa.Table, column: str = "embedding"
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct vector length with its rows."""
    lengths = pc.list_value_length(table[column])
    for length in pc.unique(lengths).to_pylist():
        yield length, table.filter(pc.equal(lengths, length))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int, column: str = "embedding"
) -> Iterator[pa.Table]:
    """Yield size-limited tables of equal-length vectors, preserving row order within each length."""
    buffers: dict[int, pa.Table] = {}
    for batch in batches:
        for length, new_rows in group_by_length(pa.table(batch), column):
            rows = (
                pa.concat_tables([buffers[length], new_rows])
                if length in buffers
                else new_rows
            )
            chunk_size = max(1, min(max_rows, CHUNK_COMPONENTS // max(length, 1)))
            remainder_start = len(rows) - len(rows) % chunk_size
            yield from (
                rows.slice(start, chunk_size)
                for start in range(0, remainder_start, chunk_size)
            )
            buffers[length] = rows.slice(remainder_start)
    yield from filter(len, buffers.values())


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array; the inverse of ``vectors_to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack(integers: np.ndarray) -> bytes:
    """Serialize an integer array using the narrowest signed dtype that fits its values."""
    buffer = io.BytesIO()
    np.save(buffer, integers.astype(np.min_scalar_type(~_max_magnitude(integers))))
    return buffer.getvalue()


def unpack(cell: pa.Scalar) -> np.ndarray:
    """Deserialize a value written by ``pack`` into an int64 array."""
    return np.load(io.BytesIO(cell.as_py())).astype(np.int64)


def compute_inner_product_bound(left: np.ndarray, right: np.ndarray) -> float:
    """Return a bound on the inner products of two sets of integer vectors; raise if they may overflow."""
    max_l1_norm = np.abs(left, dtype=np.float64).sum(axis=-1).max(initial=0)
    bound = max_l1_norm * (_max_magnitude(right) + 1)
    if bound >= 2**62:
        raise OverflowError(
            "these vectors are too large for 64-bit scores; use a smaller scale"
        )
    return bound


def compute_exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer vectors, using BLAS when float64 is lossless."""
    if compute_inner_product_bound(left, right) < 2**52:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _max_magnitude(integers: np.ndarray) -> int:
    """Return the smallest ``m`` such that all values lie in ``[-m - 1, m]``."""
    return max(int(integers.max(initial=0)), ~int(integers.min(initial=0)))
