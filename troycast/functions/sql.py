"""Literals, collections and window clauses for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

Value = str | bool | int | float | date | Sequence["Value"]

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def literal(value: Value) -> str:
    """Convert a Python value to a SQL literal. Strings are escaped, so they may come from data."""
    if isinstance(value, str):
        # Spark would apply variable substitution to an unescaped ``${name}``.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return array_expr(literal(item) for item in value)


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[Value]) -> str:
    """Check whether ``value`` equals one of the Python values in ``choices``."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` that returns the first key whose condition is true, else ``otherwise``."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(name)}" for name, cond in conditions.items()
    )
    return f"CASE {branches} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def map_lookup(key: str, mapping: Mapping[str, Value]) -> str:
    """Look up ``key`` in a small Python mapping, returning null if it is missing."""
    entries = {name: literal(value) for name, value in mapping.items()}
    return f"try_element_at({map_expr(entries)}, {key})"


def array_expr(items: Iterable[str]) -> str:
    """Build an array of expressions."""
    return f"array({', '.join(items)})"


def map_expr(entries: Mapping[str, str]) -> str:
    """Build a map from literal keys to expressions."""
    return f"map({_format_named_entries(entries)})"


def struct_expr(**fields: str) -> str:
    """Build a struct of named expressions."""
    return f"named_struct({_format_named_entries(fields)})"


def over(keys: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys``. With no keys, use a single partition."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def _format_named_entries(entries: Mapping[str, str]) -> str:
    return ", ".join(f"{literal(name)}, {value}" for name, value in entries.items())
