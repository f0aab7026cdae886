"""Filtering and sorting monthly series, and adding or listing their missing months.

No calendar table is joined. Each row is exploded into the months up to the next row, so the input
is read once and stays partitioned by series for downstream windows. All operators expect one row
per series and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from troycast.domain import MonthRange
from troycast.functions.dates import in_range, month_number
from troycast.functions.sql import case_when, literal, over
from troycast.operators.frames import derive, project


def filter_months(frame: DataFrame, span: MonthRange) -> DataFrame:
    """Keep the rows whose month is in ``span``."""
    return frame.filter(in_range("month_start", span))


def sort_by_month(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by keys (or by month range if none) and sort each partition by keys and month."""
    partitioned = (
        frame.repartition(*keys) if keys else frame.repartitionByRange("month_start")
    )
    return partitioned.sortWithinPartitions(*keys, "month_start")


def take_first_months(frame: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the ``count`` earliest rows of each series, numbered from 1 in ``position_no``."""
    numbered = derive(frame, position_no=f"row_number() {over(keys, 'month_start')}")
    return numbered.filter(f"position_no <= {count}")


def complete_months(
    frame: DataFrame, keys: Sequence[str], values: Sequence[str], span: MonthRange
) -> DataFrame:
    """Return one row per series and month of ``span``; ``added`` flags the new, all-null rows."""
    value_exprs = {
        value: f"if(month_start = source_month, {value}, NULL)" for value in values
    }
    months = _expand_to_months(frame, keys, span)
    return project(
        months, *keys, "month_start", **value_exprs, added="month_start <> source_month"
    )


def find_missing_months(
    frame: DataFrame, keys: Sequence[str], span: MonthRange
) -> DataFrame:
    """List each series' missing months in ``span``; ``gap_kind`` is before, inside or after it."""
    gap_kind = case_when(
        {"before": "month_start < source_month", "after": "is_last"}, "inside"
    )
    gaps = _expand_to_months(frame, keys, span).filter("month_start <> source_month")
    return project(gaps, *keys, "month_start", gap_kind=gap_kind)


def carry_forward(frame: DataFrame, keys: Sequence[str], span: MonthRange) -> DataFrame:
    """Return the latest row as of each month of ``span``; ``source_month`` is its original date."""
    return (
        _expand_to_months(frame, keys, span)
        .filter("month_start >= source_month")
        .drop("is_last")
    )


def _expand_to_months(
    frame: DataFrame, keys: Sequence[str], span: MonthRange
) -> DataFrame:
    """Repeat each row for the months up to the next row; the first also covers those before it."""
    window = over(keys, "month_start")
    neighbours = derive(
        derive(frame, source_month="month_start", own_no=month_number("month_start")),
        next_no=f"lead(own_no) {window}",
        is_first=f"isnull(lag(own_no) {window})",
    )
    bounds = derive(
        neighbours,
        from_no=f"greatest(if(is_first, NULL, own_no), {month_number(literal(span.first))})",
        to_no=f"least(next_no - 1, {month_number(literal(span.last))})",
        is_last="isnull(next_no)",
    )
    months = derive(
        bounds, tile_no="explode(if(from_no <= to_no, sequence(from_no, to_no), NULL))"
    )
    dated = derive(months, month_start="add_months(source_month, tile_no - own_no)")
    return dated.drop("own_no", "next_no", "is_first", "from_no", "to_no", "tile_no")
