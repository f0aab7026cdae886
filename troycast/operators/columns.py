"""Selecting and deriving columns, and filtering rows by completeness."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from troycast.functions.numbers import all_non_null, count_non_null
from troycast.functions.sql import quote_identifier
from troycast.operators.frames import derive, filter_without_pushdown, project


def normalize_columns(
    frame: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select the first existing candidate column of each entry, renamed to the entry's key."""
    selected = {}
    for name, aliases in candidates.items():
        matches = [alias for alias in aliases if alias in frame.columns]
        if not matches:
            raise ValueError(
                f"no column for {name}: tried {list(aliases)} in {frame.columns}"
            )
        selected[name] = quote_identifier(matches[0])
    return project(frame, **selected)


def derive_if_absent(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named columns in order, skipping any that already exist."""
    for name, expression in expressions.items():
        if name not in frame.columns:
            frame = derive(frame, **{name: expression})
    return frame


def derive_where_null(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Fill nulls in the named columns from their expressions, in order."""
    for name, expression in expressions.items():
        frame = derive(frame, **{name: f"coalesce({name}, {expression})"})
    return frame


def min_non_null_condition(columns: Sequence[str], min_fraction: float = 0.5) -> str:
    """Build a SQL predicate requiring at least ``min_fraction`` of the columns to be non-null."""
    return f"{count_non_null(columns)} >= {math.ceil(len(columns) * min_fraction)}"


def drop_sparse(
    frame: DataFrame, columns: Sequence[str], min_fraction: float = 0.5
) -> DataFrame:
    """Keep the rows in which at least ``min_fraction`` of ``columns`` are non-null."""
    return frame.filter(min_non_null_condition(columns, min_fraction))


def drop_incomplete(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are non-null."""
    return filter_without_pushdown(frame, all_non_null(columns))
