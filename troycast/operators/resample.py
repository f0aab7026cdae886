"""Deduplicate and resample raw rows to one row per day or month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from troycast.functions.dates import truncate_to_month
from troycast.operators.frames import derive, summarize


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_col``, preserving nulls, and count its ``copies``.

    Values of ``order_col`` must be unique. This uses an aggregation rather than a window, so
    duplicates of a skewed key are combined before the shuffle.
    """
    first_value_aggs = {
        column: f"min_by({column}, {order_col})" for column in value_cols
    }
    return summarize(
        df,
        keys,
        **{order_col: f"min({order_col})"},
        **first_value_aggs,
        copies="count(*)",
    )


def resample_monthly(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Aggregate series with one row per day by month; callers select the columns they need.

    * ``mean_value`` and ``value_count`` are the mean and count of the month's non-null values.
    * ``first_day`` is the earliest date, even if its value is null.
    * ``first_valid_day`` and ``first_valid_value`` come from the earliest row with a non-null value.
    """
    valid_date_expr = f"if(isnull({value_col}), NULL, {date_col})"
    return summarize(
        derive(df, month_start=truncate_to_month(date_col)),
        [*keys, "month_start"],
        mean_value=f"avg({value_col})",
        value_count=f"count({value_col})",
        first_day=f"min({date_col})",
        first_valid_day=f"min({valid_date_expr})",
        first_valid_value=f"min_by({value_col}, {valid_date_expr})",
    )
