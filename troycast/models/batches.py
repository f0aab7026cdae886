"""NumPy on the Arrow batches of a DataFrame, within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

Columns = Mapping[str, np.ndarray]


def to_numpy_columns(
    batch: pa.RecordBatch | pa.Table, names: Iterable[str]
) -> dict[str, np.ndarray]:
    """The named columns; a null double becomes NaN."""
    return {name: batch.column(name).to_numpy(zero_copy_only=False) for name in names}
