"""Filling nulls in monthly series. No rows are added and non-null values never change.

Every fill needs a single ascending sort. Later values are fetched with ``lead ... IGNORE NULLS``,
which takes linear time, unlike an unbounded-following window frame. Each series is sorted in one
task; for raw rows, where the size of a series is unbounded, use ``long_series``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from troycast.functions.sql import CUMULATIVE_FRAME, UNBOUNDED_FRAME, over
from troycast.operators.frames import derive

FillRule = Callable[[str, Sequence[str]], str]


def last_known(value: str, keys: Sequence[str], order: str = "month_start") -> str:
    """Build a forward-fill expression. This is the only fill rule with no lookahead."""
    return f"last({value}) IGNORE NULLS {over(keys, order, CUMULATIVE_FRAME)}"


def backward_fill(value: str, keys: Sequence[str]) -> str:
    """Build an expression that fills nulls with the next non-null value."""
    return f"coalesce({value}, lead({value}) IGNORE NULLS {over(keys, 'month_start')})"


def forward_then_backward(
    value: str, keys: Sequence[str], order: str = "month_start"
) -> str:
    """Build an expression that forward-fills, then backward-fills any leading nulls."""
    first = f"first({value}) IGNORE NULLS {over(keys, order, UNBOUNDED_FRAME)}"
    return f"coalesce({last_known(value, keys, order)}, {first})"


def backward_then_forward(value: str, keys: Sequence[str]) -> str:
    """Build an expression that backward-fills, then forward-fills any trailing nulls."""
    return f"coalesce({backward_fill(value, keys)}, {last_known(value, keys)})"


def fill_nulls(
    frame: DataFrame, keys: Sequence[str], rules: Mapping[str, FillRule]
) -> DataFrame:
    """Fill each column using its rule (one of the four above) in a single window pass."""
    return derive(
        frame, **{column: rule(column, keys) for column, rule in rules.items()}
    )


def interpolate(frame: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill nulls by linear interpolation, and flag them as ``imputed``.

    Interpolates by row position, not elapsed time. Nulls at either end take the nearest value.
    """
    numbered = derive(frame, row_no=f"row_number() {over(keys, 'month_start')}")
    neighbours = {
        "behind": last_known(column, keys),
        "behind_no": last_known("known_no", keys),
        "ahead": backward_fill(column, keys),
        "ahead_no": backward_fill("known_no", keys),
    }
    bounds = derive(
        derive(numbered, known_no=f"if(isnull({column}), NULL, row_no)"), **neighbours
    )
    linear = "behind + try_divide((ahead - behind) * (row_no - behind_no), ahead_no - behind_no)"
    filled = derive(
        bounds,
        **{column: f"coalesce({column}, {linear}, behind, ahead)"},
        imputed=f"isnull({column}) AND isnotnull(coalesce(behind, ahead))",
    )
    return filled.drop("row_no", "known_no", *neighbours)
