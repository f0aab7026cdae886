"""Date parsing with explicit formats, and month arithmetic.

A format specifies the order of year, month and day and the separator, as in ``"m-d-y"``. Month and
day have one or two digits and the year has four. Formats are never inferred, because ``03-04-2020``
is March in one feed and April in another.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from troycast.domain import MonthRange
from troycast.functions.numbers import WHITESPACE_PATTERN
from troycast.functions.sql import literal

_DATE_PART_PATTERNS = {"y": r"([1-9]\d{3})", "m": r"(\d\d?)", "d": r"(\d\d?)"}


def matches_date_format(text: str, fmt: str) -> str:
    """Check whether the entire string matches ``fmt``, with no whitespace allowed."""
    return f"{text} RLIKE {_build_date_regex(fmt)}"


def parse_date_strict(text: str, fmt: str) -> str:
    """Parse a valid date that exactly matches ``fmt``; otherwise return null."""
    return f"CASE {_build_parse_clause(text, fmt, _build_date_regex(fmt))} END"


def parse_trimmed_date(text: str, formats: Sequence[str]) -> str:
    """Parse a date using the first matching format, ignoring surrounding whitespace."""
    clauses = (
        _build_parse_clause(text, fmt, _build_date_regex(fmt, outer=WHITESPACE_PATTERN))
        for fmt in formats
    )
    return f"CASE {' '.join(clauses)} END"


def parse_date_parts(text: str, fmt: str) -> str:
    """Parse a date from the first three parts, ignoring whitespace around each and extra parts."""
    tail_pattern = f"(?s:{re.escape(fmt[1])}.*)?"
    pattern = _build_date_regex(
        fmt, outer=WHITESPACE_PATTERN, inner=WHITESPACE_PATTERN, tail=tail_pattern
    )
    return f"CASE {_build_parse_clause(text, fmt, pattern)} END"


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Return a month index; subtracting two indices gives the difference in calendar months."""
    return f"(12 * year({date_expr}) + month({date_expr}))"


def month_text(date_expr: str) -> str:
    """Format a date as ``YYYY-MM``."""
    return f"substring_index(string({date_expr}), '-', 2)"


def in_range(month: str, month_range: MonthRange) -> str:
    """Check whether a month start falls within ``month_range``."""
    return f"({month} BETWEEN {literal(month_range.first)} AND {literal(month_range.last)})"


def _build_date_regex(
    fmt: str, outer: str = "", inner: str = "", tail: str = ""
) -> str:
    if len(fmt) != 5 or sorted(fmt[::2]) != ["d", "m", "y"] or fmt[1] != fmt[3]:
        raise ValueError(f"a date layout looks like 'y-m-d', not {fmt!r}")
    separator = inner + re.escape(fmt[1]) + inner
    date_pattern = separator.join(_DATE_PART_PATTERNS[part] for part in fmt[::2])
    return literal(rf"\A{outer}{date_pattern}{outer}{tail}\z")


def _build_parse_clause(text: str, fmt: str, pattern: str) -> str:
    replacement = "-".join(f"${fmt[::2].index(part) + 1}" for part in "ymd")
    ymd_expr = f"regexp_replace({text}, {pattern}, '{replacement}')"
    return f"WHEN {text} RLIKE {pattern} THEN try_cast({ymd_expr} AS DATE)"
