"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The first pass sums the vectors, and the second accumulates their centred cross-products per
partition. The top of the covariance spectrum is split into intervals, which tasks solve in parallel
with ``feast``. Applying the model requires no shuffle. The size of every collected or broadcast
matrix is bounded by the vector length, which is validated first.

Edge cases: a vector that is null or empty, contains a null or non-finite element, or does not have
the most common length (the longest, on a tie) is excluded from the fit and whitened to null. All
other rows are used, including duplicates and rows with a null id. Zero-variance directions cannot
be whitened and are dropped, so small, constant or empty inputs yield fewer components or none.
Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace. Other columns pass
through; an existing ``whitened`` column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troycast.llm.feast import compute_eigenpairs, iter_top_intervals
from troycast.llm.staging import write_table
from troycast.llm.vectors import (
    CHUNK_COMPONENTS,
    IS_FINITE,
    iter_chunks,
    vectors_to_matrix,
    matrix_to_vectors,
)
from troycast.operators.frames import project, summarize
from troycast.sources import folders

# The covariance matrix for vectors of this length takes 128 MB.
MAX_LENGTH = 4096

_COMPONENTS_SCHEMA = "component bigint, variance double, axis array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform. Rows of ``axes`` are unit vectors, by descending ``variances``.

    ``sums`` is the element-wise sum of the ``count`` fitted vectors, exact for integer input. The
    mean is ``origin + drift``, stored in two parts to avoid losing precision to a large offset.
    """

    count: int
    sums: tuple[float, ...]
    origin: np.ndarray
    drift: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit. See ``WhiteningModel`` for the shared fields."""

    count: int
    sums: tuple[float, ...]
    origin: np.ndarray
    drift: np.ndarray
    covariance: np.ndarray


def fit_whitening(
    df: DataFrame, num_components: int, max_length: int = MAX_LENGTH
) -> WhiteningModel:
    """Fit up to ``num_components`` principal components to the ``embedding`` column.

    Each axis is oriented so that its largest-magnitude entry is positive. Raises ``ValueError`` if
    the vector length exceeds ``max_length``; increase the limit if memory allows.
    """
    return fit_whitening_from_moments(
        df.sparkSession, compute_moments(df, max_length), num_components
    )


def compute_moments(df: DataFrame, max_length: int = MAX_LENGTH) -> Moments:
    """Compute the mean and covariance of the embeddings in two passes."""
    count, sums = _count_and_sum_vectors(df, max_length)
    origin = np.array([total / count for total in sums])
    valid_df = project(df.filter(_valid_embedding_sql(len(sums))), "embedding")
    return Moments(count, sums, origin, *compute_covariance(valid_df, origin))


def fit_whitening_from_moments(
    spark: SparkSession, moments: Moments, num_components: int
) -> WhiteningModel:
    """Fit up to ``num_components`` from precomputed moments, without scanning the vectors."""
    variances, axes = _compute_top_eigenpairs(spark, moments.covariance, num_components)
    mean = (moments.origin, moments.drift)
    total_variance = float(np.trace(moments.covariance))
    return WhiteningModel(
        moments.count, moments.sums, *mean, axes, variances, total_variance
    )


def with_whitened(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column: each embedding centred, projected and scaled to unit variance."""
    weights = model.axes.T / np.sqrt(model.variances)
    params_bc = df.sparkSession.sparkContext.broadcast(
        (model.origin, model.drift, weights)
    )

    @F.arrow_udf("array<double>")
    def whiten(embeddings: pa.Array) -> pa.Array:
        origin, drift, weights = params_bc.value
        is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
        valid_vectors = vectors_to_matrix(embeddings.drop_null()).reshape(
            is_valid.sum(), len(origin)
        )
        whitened = matrix_to_vectors((valid_vectors - origin - drift) @ weights)
        return whitened.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    valid_embedding = F.expr(
        f"if({_valid_embedding_sql(len(model.origin))}, embedding, NULL)"
    )
    return df.withColumn("whitened", whiten(valid_embedding))


def save_whitening(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save the model as a new version in ``folder``. It becomes current only once fully written.

    Queries must be whitened with the same transform as the rows they search, often much later.
    """
    component_numbers = np.arange(len(model.variances)) + 1
    table_name = folders.make_unique_name("components")
    columns = {
        "component": component_numbers,
        "variance": model.variances,
        "axis": matrix_to_vectors(model.axes),
    }
    write_table(
        spark.createDataFrame(pa.table(columns), _COMPONENTS_SCHEMA),
        f"{folder}/{table_name}",
    )
    metadata = {
        "table": table_name,
        "count": model.count,
        "sums": model.sums,
        "origin": model.origin.tolist(),
        "drift": model.drift.tolist(),
        "total_variance": model.total_variance,
    }
    folders.write_next_version(spark, f"{folder}/current", metadata)


def load_whitening(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load the latest model saved in ``folder``. The round trip is bit-exact."""
    if (metadata := folders.read_latest_version(spark, f"{folder}/current")) is None:
        raise FileNotFoundError(f"no whitening has been saved in {folder}")
    components_df = spark.read.schema(_COMPONENTS_SCHEMA).parquet(
        f"{folder}/{metadata['table']}"
    )
    components = components_df.toArrow().sort_by("component")
    return WhiteningModel(
        metadata["count"],
        tuple(metadata["sums"]),
        np.array(metadata["origin"]),
        np.array(metadata["drift"]),
        vectors_to_matrix(components["axis"]).reshape(
            len(components), len(metadata["origin"])
        ),
        components["variance"].to_numpy(),
        metadata["total_variance"],
    )


def compute_identity_error(whitened_df: DataFrame, num_components: int) -> float:
    """Return the max absolute difference between the ``whitened`` covariance and the identity."""
    vectors_df = project(whitened_df, embedding="whitened")
    _, covariance = compute_covariance(vectors_df, np.zeros(num_components))
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0.0))


def compute_covariance(
    df: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean offset from ``origin`` and the covariance of the non-null vectors.

    Vectors are centred on ``origin``, which should be close to their mean, before multiplying.
    A constant 1 is appended to each, so the Gram matrix also contains their count and sums. Each
    task emits its partial matrix row by row, and the partials are summed by row number.
    """
    length = len(origin)
    if not length:
        return origin, np.empty((0, 0))

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((length + 1, length + 1))
        for chunk in iter_chunks(
            (batch.drop_null() for batch in batches), CHUNK_COMPONENTS
        ):
            centred = np.column_stack(
                [vectors_to_matrix(chunk["embedding"]) - origin, np.ones(len(chunk))]
            )
            gram += centred.T @ centred
        yield pa.record_batch(
            {"row_no": np.arange(length + 1), "products": matrix_to_vectors(gram)}
        )

    def sum_partial_rows(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            vectors_to_matrix(batch["products"]).sum(axis=0) for batch in batches
        )
        yield pa.record_batch({"row_no": [key[0].as_py()], "products": [total]})

    schema = "row_no bigint, products array<double>"
    gram_df = (
        df.mapInArrow(compute_partial_gram, schema)
        .groupBy("row_no")
        .applyInArrow(sum_partial_rows, schema)
    )
    gram = vectors_to_matrix(gram_df.toArrow().sort_by("row_no")["products"])
    means = gram / gram[-1, -1]
    drift = means[-1, :-1]
    return drift, means[:-1, :-1] - np.outer(drift, drift)


def _valid_embedding_sql(length: int) -> str:
    return f"size(embedding) = {length} AND size(embedding) > 0 AND {IS_FINITE}"


def _count_and_sum_vectors(
    df: DataFrame, max_length: int
) -> tuple[int, tuple[float, ...]]:
    """Return the count and element-wise sum of the vectors with the most common length."""
    elements_df = df.filter(IS_FINITE).selectExpr(
        "size(embedding) AS length", "posexplode(embedding) AS (dimension, x)"
    )
    totals_df = summarize(
        elements_df, ["length", "dimension"], vectors="count(*)", total="sum(x)"
    )
    top_rows = totals_df.orderBy(F.desc("vectors"), F.desc("length"), "dimension").take(
        max_length
    )
    if not top_rows:
        return 0, ()
    if top_rows[0].length > max_length:
        raise ValueError(
            f"the vectors have {top_rows[0].length} components, more than {max_length}"
        )
    return top_rows[0].vectors, tuple(
        row.total for row in top_rows[: top_rows[0].length]
    )


def _compute_top_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    intervals = list(iter_top_intervals(covariance, num_components))
    if not intervals:
        return np.empty(0), np.empty((0, len(covariance)))
    covariance_bc = spark.sparkContext.broadcast(covariance)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_idx in (
            idx for batch in batches for idx in batch["id"].to_pylist()
        ):
            eigenvalues, eigenvectors = compute_eigenpairs(
                covariance_bc.value, intervals[interval_idx]
            )
            yield pa.record_batch(
                {"variance": eigenvalues, "axis": matrix_to_vectors(eigenvectors)}
            )

    intervals_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = intervals_df.mapInArrow(
        solve_intervals, "variance double, axis array<double>"
    ).toArrow()
    covariance_bc.destroy()
    top_eigenpairs = eigenpairs.sort_by([("variance", "descending")]).slice(
        0, num_components
    )
    axes = vectors_to_matrix(top_eigenpairs["axis"])
    signs = np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], axis=1)
    )
    return top_eigenpairs["variance"].to_numpy(), axes * signs
