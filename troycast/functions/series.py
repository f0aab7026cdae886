"""Time series expressions.

A series is a function that maps a lag to the SQL expression for the value at that lag:
``series(0)`` is the current value, ``series(12)`` the one twelve steps earlier and ``series(-1)``
the next. ``operators.offsets.MonthOffsets`` provides series over table rows and ``array_series``
provides one over an array, so training and serving share one definition of each predictor.
"""

from __future__ import annotations

from collections.abc import Callable

from troycast.domain import RETURN_HORIZONS
from troycast.functions.numbers import stddev_non_null, mean_non_null
from troycast.functions.sql import literal

Series = Callable[[int], str]

# Fallback monthly volatility when the price history is too short to estimate it.
DEFAULT_VOLATILITY = 0.02


def array_series(values: str) -> Series:
    """Create a series from an array ordered oldest first. Lags before its start are null."""
    return lambda lag: f"try_element_at({values}, {-1 - lag})"


def lagged(series: Series, steps: int = 1) -> Series:
    """Lag the series by ``steps``. A negative value gives a lead."""
    return lambda lag: series(lag + steps)


def change(series: Series, steps: int = 1) -> str:
    """Return the current value minus the value ``steps`` earlier."""
    return f"({series(0)} - {series(steps)})"


def percent_change(series: Series, steps: int = 1) -> str:
    """Return the percent change over ``steps``, or null if the earlier value is zero."""
    return f"((try_divide({series(0)}, {series(steps)}) - 1) * 100)"


def log_return(prices: Series, steps: int = 1) -> str:
    """Compute the log return over the last ``steps`` of a series of positive prices."""
    return f"ln(try_divide({prices(0)}, {prices(steps)}))"


def forward_return(prices: Series, steps: int = 1) -> str:
    """Compute the log return over the next ``steps``. Use as a label, never as a predictor."""
    return log_return(lagged(prices, -steps), steps)


def moving_average(series: Series, window_size: int = 3) -> str:
    """Average the last ``window_size`` values, ignoring nulls."""
    return mean_non_null([series(lag) for lag in range(window_size)])


def moving_average_ratio(series: Series, window_size: int = 3) -> str:
    """Return the moving average divided by the current value."""
    return f"try_divide({moving_average(series, window_size)}, {series(0)})"


def volatility(prices: Series, window_size: int = 3) -> str:
    """Compute the rolling sample standard deviation of one-step log returns, ignoring nulls."""
    return stddev_non_null(
        [log_return(lagged(prices, lag)) for lag in range(window_size)]
    )


def history_predictors(prices: str) -> dict[str, str]:
    """Build the six price predictors, keyed by name, from a non-empty array of positive prices.

    If the array is too short for a return horizon, fall back to the next shorter horizon, and
    finally to zero.
    """
    history = array_series(prices)
    predictors = {}
    base_prices = [history(0)]
    for horizon in RETURN_HORIZONS:
        base_prices.insert(0, history(horizon))
        predictors[f"return_{horizon}m"] = (
            f"ln({history(0)} / coalesce({', '.join(base_prices)}))"
        )
    predictors["ma3_ratio"] = moving_average_ratio(history)
    predictors["volatility_3m"] = (
        f"coalesce({volatility(history)}, {literal(DEFAULT_VOLATILITY)})"
    )
    return predictors
