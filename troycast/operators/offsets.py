"""Lag and lead values of a series by calendar month.

Offsets are based on the calendar, not row position, so a missing month gives null rather than the
value of an older row. The table must have one row per series and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from troycast.functions.dates import month_number
from troycast.functions.series import Series
from troycast.functions.sql import over
from troycast.operators.frames import derive


def monthly_series(column: str, keys: Sequence[str]) -> Series:
    """Wrap a column as a ``Series`` for one formula. For several, share a ``MonthOffsets``."""
    month_no = month_number("month_start")
    return lambda lag: _month_offset_sql(column, lag, keys, month_no) if lag else column


class MonthOffsets:
    """Collects the lags and leads used by formulas and computes each once, in one window pass.

    For example::

        offsets = MonthOffsets(["instrument_id"])
        prices = offsets.series("price")
        offsets.derive(panel, return_3m=log_return(prices, 3), volatility=volatility(prices))
    """

    def __init__(self, keys: Sequence[str]) -> None:
        self._keys = keys
        self._fetches: dict[str, str] = {}

    def series(self, column: str) -> Series:
        """Wrap a column as a ``Series`` for the formulas in ``functions.series``."""
        return lambda lag: self._fetch(column, lag) if lag else column

    def derive(self, df: DataFrame, /, **formulas: str) -> DataFrame:
        """Add columns from formulas that reference this object's series."""
        numbered_df = derive(df, month_no=month_number("month_start"))
        offsets_df = derive(numbered_df, **self._fetches)
        return derive(offsets_df, **formulas).drop("month_no", *self._fetches)

    def statement(self, table: str, /, **formulas: str) -> str:
        """Return the SQL equivalent of ``derive`` on ``table``, keeping the helper columns."""
        query = f"SELECT *, {month_number('month_start')} AS month_no FROM {table}"
        for columns in (self._fetches, formulas):
            projections = "".join(
                f", {expr} AS {name}" for name, expr in columns.items()
            )
            query = f"SELECT *{projections} FROM ({query})"
        return query

    def _fetch(self, column: str, lag: int) -> str:
        name = f"{column}_back_{lag}" if lag > 0 else f"{column}_ahead_{-lag}"
        self._fetches[name] = _month_offset_sql(column, lag, self._keys, "month_no")
        return name


def _month_offset_sql(column: str, lag: int, keys: Sequence[str], month_no: str) -> str:
    bound = f"{lag} PRECEDING" if lag > 0 else f"{-lag} FOLLOWING"
    return (
        f"first({column}) {over(keys, month_no, f'RANGE BETWEEN {bound} AND {bound}')}"
    )
