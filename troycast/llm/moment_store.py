"""Maintain the mean and covariance of an embedding corpus as loads are added and removed.

Each load is read once and only its moments are stored, so a whitening model can be fitted to all
active loads without rereading any vectors. Loads are merged using central moments (Chan, Golub and
LeVeque, 1983) and are never subtracted, so neither a large offset nor a withdrawn load of extreme
values loses precision. Tasks merge the covariance row by row, regardless of the number of loads.

Edge cases are handled as in ``whitening``, except that the store sets the expected vector length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from troycast.llm.index_folder import IndexFolder
from troycast.llm.staging import write_table
from troycast.llm.vectors import vectors_to_matrix, matrix_to_vectors
from troycast.llm.whitening import (
    MAX_LENGTH,
    Moments,
    WhiteningModel,
    compute_moments,
    fit_whitening_from_moments,
)

_BASE_SCHEMA = "dimension bigint, count bigint, total double, covariance array<double>"
_STORED_SCHEMA = f"{_BASE_SCHEMA}, origin array<double>, drift array<double>"
_POOLED_SCHEMA = f"{_BASE_SCHEMA}, origin double, drift double"


class MomentStore:
    """Per-load moments persisted in ``folder``, which any session can open, update and fit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._stored = IndexFolder(spark, folder)
        self.length = self._stored.settings["length"]

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, length: int, max_length: int = MAX_LENGTH
    ) -> MomentStore:
        """Create an empty store in a new folder for vectors of the given length."""
        if not 0 < length <= max_length:
            raise ValueError(f"the length must be from 1 to {max_length}, not {length}")
        IndexFolder.create(spark, folder, length=length)
        return cls(spark, folder)

    def add(self, vectors: DataFrame, load_name: str) -> None:
        """Store the moments of the ``embedding`` column, unless ``load_name`` already exists."""

        def write_moments(path: str) -> None:
            moments = compute_moments(
                vectors.filter(f"size(embedding) = {self.length}"), self.length
            )
            write_table(
                self.spark.createDataFrame(_rows_of(moments), _STORED_SCHEMA).coalesce(
                    1
                ),
                path,
            )

        self._stored.add(load_name, write_moments)

    def withdraw(self, load_name: str) -> None:
        """Exclude a load from all subsequent fits."""
        self._stored.withdraw(load_name)

    def fit(self, components: int) -> WhiteningModel:
        """Fit the same model as ``fit_whitening`` on all active loads, with ``sums`` as doubles."""
        by_dimension = self._stored.read(_STORED_SCHEMA).groupBy("dimension")
        rows = (
            by_dimension.applyInArrow(_merge_dimension_moments, _POOLED_SCHEMA)
            .toArrow()
            .sort_by("dimension")
        )
        pooled = Moments(
            max(rows["count"].to_pylist(), default=0),
            tuple(rows["total"].to_pylist()),
            rows["origin"].to_numpy(),
            rows["drift"].to_numpy(),
            vectors_to_matrix(rows["covariance"]),
        )
        return fit_whitening_from_moments(self.spark, pooled, components)


def _rows_of(moments: Moments) -> pa.Table:
    """Return one row per dimension. Each repeats the mean so it can be merged independently."""
    length = len(moments.sums)
    return pa.table(
        {
            "dimension": np.arange(length),
            "count": np.full(length, moments.count),
            "total": np.array(moments.sums, np.float64),
            "covariance": matrix_to_vectors(moments.covariance),
            "origin": matrix_to_vectors(np.tile(moments.origin, (length, 1))),
            "drift": matrix_to_vectors(np.tile(moments.drift, (length, 1))),
        }
    )


def _merge_dimension_moments(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally merge one dimension's per-load moments into a single row."""
    dimension, origin = key[0].as_py(), None
    count = 0
    total = 0.0
    mean_offset = 0.0
    scatter = 0.0
    for batch in batches:
        total += batch["total"].to_numpy().sum()
        matrices = (
            vectors_to_matrix(batch[name]) for name in ("origin", "drift", "covariance")
        )
        for load_size, load_origin, load_offset, covariance in zip(
            batch["count"].to_pylist(), *matrices
        ):
            origin = load_origin if origin is None else origin
            delta = (load_origin - origin) + (load_offset - mean_offset)
            weight = load_size / (count + load_size)
            scatter += (
                load_size * covariance + count * weight * delta[dimension] * delta
            )
            mean_offset += weight * delta
            count += load_size
    row = {
        "dimension": dimension,
        "count": count,
        "total": total,
        "covariance": scatter / count,
    }
    row |= {"origin": origin[dimension], "drift": mean_offset[dimension]}
    yield pa.record_batch({name: [value] for name, value in row.items()})
