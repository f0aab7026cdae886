"""Backtest recursive monthly forecasts and measure their error by horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame

from troycast.domain import (
    ENSEMBLE,
    HISTORY_MONTHS,
    INSTRUMENT_KEY,
    MACRO_PREDICTORS,
    PRICE,
    MonthRange,
)
from troycast.forecasting.linear import forecast_linear_recursive
from troycast.forecasting.recursion import roll_forward
from troycast.forecasting.state import monthly_states
from troycast.functions.sql import array_expr, literal, over
from troycast.models.registry import Release
from troycast.models.ridge import RidgeModel
from troycast.operators.calendar import filter_months
from troycast.operators.features import MONTHS_BACK
from troycast.operators.frames import derive, project, summarize
from troycast.operators.metrics import error_aggregates
from troycast.operators.offsets import MonthOffsets


def compute_errors_by_horizon(
    panel: DataFrame,
    release: Release,
    origins: MonthRange,
    max_horizon: int,
    model: str = ENSEMBLE,
) -> DataFrame:
    """Forecast from every feature row in ``origins`` and compute errors against actual prices.

    Returns one row per instrument and horizon for which any origin has a positive actual price.
    """
    states_df = derive(
        _starts(panel, origins, max_horizon),
        best_model=literal(model),
        steps=f"filter(sequence(1, {max_horizon}), h -> element_at(actuals, h) > 0)",
    )
    return _aggregate_errors(roll_forward(states_df, release))


def compute_linear_errors_by_horizon(
    panel: DataFrame, model: RidgeModel, origins: MonthRange, max_horizon: int
) -> DataFrame:
    """Backtest a linear model without Python workers.

    Uses the same origins as ``compute_errors_by_horizon``.
    """
    states_df = derive(
        _starts(panel, origins, max_horizon), horizon=literal(max_horizon)
    )
    return _aggregate_errors(
        forecast_linear_recursive(states_df, model).filter(
            "element_at(actuals, step_no) > 0"
        )
    )


def _starts(panel: DataFrame, origins: MonthRange, max_horizon: int) -> DataFrame:
    """Build the initial state for each feature row in ``origins``, with its future ``actuals``."""
    offsets = MonthOffsets(INSTRUMENT_KEY)
    prices = offsets.series(PRICE)
    actuals_df = offsets.derive(
        _filter_to_backtest_window(panel, origins, max_horizon),
        actuals=array_expr(prices(-horizon) for horizon in range(1, max_horizon + 1)),
    )
    states_df = filter_months(monthly_states(actuals_df, carried=["actuals"]), origins)
    return project(
        states_df.filter("feature_month = month_start"),
        "instrument_id",
        "prices",
        *MACRO_PREDICTORS,
        "actuals",
        origin_price="element_at(prices, -1)",
    )


def _aggregate_errors(steps_df: DataFrame) -> DataFrame:
    forecasts_df = derive(
        steps_df, horizon="step_no", actual="element_at(actuals, step_no)"
    )
    error_exprs = error_aggregates("(price - actual)")
    return summarize(
        forecasts_df,
        [*INSTRUMENT_KEY, "horizon"],
        origin_count="count(*)",
        mae=error_exprs["mae"],
        rmse=error_exprs["rmse"],
        naive_mae="avg(abs(origin_price - actual))",
    )


def _filter_to_backtest_window(
    panel: DataFrame, origins: MonthRange, max_horizon: int
) -> DataFrame:
    """Filter to the rows the origins need. The price lookback is measured in rows, not months."""
    lookback_rows = max(HISTORY_MONTHS, MONTHS_BACK)
    lead_expr = (
        f"lead(month_start, {lookback_rows}) {over(INSTRUMENT_KEY, 'month_start')}"
    )
    last_month = origins.widened(0, max_horizon).last
    bounded_df = derive(
        panel.filter(f"month_start <= {literal(last_month)}"), reach=lead_expr
    )
    return bounded_df.filter(
        f"isnull(reach) OR reach >= {literal(origins.first)}"
    ).drop("reach")
