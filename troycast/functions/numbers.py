"""Numeric parsing and null-aware arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from troycast.functions.sql import literal

WHITESPACE_PATTERN = r"[ \t\r\n]*+"
DECIMAL_PATTERN = rf"\A{WHITESPACE_PATTERN}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{WHITESPACE_PATTERN}\z"
ROUNDING_TOLERANCE = 1e-12


def parse_number(text: str) -> str:
    """Parse a finite decimal number, returning null for invalid input.

    Commas, double quotes and surrounding whitespace are ignored.
    """
    cleaned = f"""replace(replace({text}, ','), '"')"""
    number = finite_or_null(f"CAST({cleaned} AS DOUBLE)")
    return f"if({cleaned} RLIKE {literal(DECIMAL_PATTERN)}, {number}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return f"nanvl({value}, NULL)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null, evaluating ``value`` only once.

    Modulo infinity leaves finite values unchanged and turns infinite ones into NaN.
    """
    return nan_to_null(f"({value}) % double('inf')")


def positive_or_null(value: str) -> str:
    """Return the value if it is positive, otherwise null."""
    return f"if({value} > 0, {value}, NULL)"


def snap_to_zero(value: str) -> str:
    """Zero out the floating-point error left by subtracting equal quantities."""
    return f"if(abs({value}) <= {literal(ROUNDING_TOLERANCE)}, 0D, {value})"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to ``[low, high]``, preserving nulls unlike ``least`` and ``greatest``."""
    clamped = f"least(greatest({value}, {literal(low)}), {literal(high)})"
    return f"if(isnull({value}), NULL, {clamped})"


def all_non_null(values: Sequence[str]) -> str:
    """Check whether all values are non-null."""
    return "(" + " AND ".join(f"isnotnull({value})" for value in values) + ")"


def count_non_null(values: Sequence[str]) -> str:
    """Count the non-null values."""
    return "(" + " + ".join(f"int(isnotnull({value}))" for value in values) + ")"


def mean_non_null(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    total = " + ".join(f"coalesce({value}, 0D)" for value in values)
    return f"try_divide({total}, {count_non_null(values)})"


def stddev_non_null(values: Sequence[str]) -> str:
    """Return the sample standard deviation of the non-null values, or null if fewer than two.

    Intended for a small number of values. Uses pairwise differences so that equal values give
    exactly zero.
    """
    sum_sq = " + ".join(
        f"coalesce(pow({a} - {b}, 2), 0D)" for a, b in combinations(values, 2)
    )
    count = count_non_null(values)
    return f"sqrt(try_divide({sum_sq}, {count} * ({count} - 1)))"
