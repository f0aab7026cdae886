"""Price expressions for validation, imputation, unit conversion, returns and display."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from troycast.domain import FX_RATES
from troycast.functions.numbers import clamp, mean_non_null
from troycast.functions.sql import literal, map_expr

GRAMS_PER_TROY_OUNCE = 31.1035

# Forecast price changes are limited to -5% to +10% per month, expressed as log returns.
RETURN_LIMITS = (math.log(0.95), math.log(1.10))


@dataclass(frozen=True)
class PriceBands:
    """Plausible price ranges in dollars per troy ounce.

    ``early`` applies before the year ``late_from`` and ``late`` from then on, with inclusive
    bounds. An open, high or low is a valid fallback price only if strictly within ``stand_in``.
    """

    early: tuple[float, float] = (50.0, 2000.0)
    late: tuple[float, float] = (200.0, 5000.0)
    late_from: int = 2000
    stand_in: tuple[float, float] = (50.0, 5000.0)


OUNCE_BANDS = PriceBands()


def is_plausible(price: str, date_expr: str, bands: PriceBands = OUNCE_BANDS) -> str:
    """Check whether the price is within the band for its date; return null for a null price."""
    in_early, in_late = (
        f"{price} >= {literal(low)} AND {price} <= {literal(high)}"
        for low, high in (bands.early, bands.late)
    )
    return (
        f"if({date_expr} < make_date({bands.late_from}, 1, 1), {in_early}, {in_late})"
    )


def fallback_price(candidates: Sequence[str], bands: PriceBands = OUNCE_BANDS) -> str:
    """Average the candidates strictly within ``bands.stand_in``; return null if there are none."""
    low, high = (literal(bound) for bound in bands.stand_in)
    return mean_non_null(
        [f"if({c} > {low} AND {c} < {high}, {c}, NULL)" for c in candidates]
    )


def per_gram(ounce_price: str) -> str:
    """Convert a price per troy ounce to a price per gram."""
    return f"({ounce_price} / {literal(GRAMS_PER_TROY_OUNCE)})"


def clip_return(log_return: str, limits: tuple[float, float] = RETURN_LIMITS) -> str:
    """Clip a log return to ``limits``. Used for forecasts, never for evaluation."""
    return clamp(log_return, *limits)


def apply_log_return(price: str, log_return: str) -> str:
    """Return the price after applying a log return."""
    return f"({price} * exp({log_return}))"


def price_error(price: str, predicted_return: str, actual_return: str) -> str:
    """Return the predicted next price minus the actual next price."""
    return f"({price} * (exp({predicted_return}) - exp({actual_return})))"


def confidence_percent(price: str, error: str) -> str:
    """Return one minus the relative error as a percentage, clamped to ``[0, 100]``."""
    return clamp(f"100 * (1 - try_divide({error}, {price}))", 0.0, 100.0)


def confidence_score(price: str, rmse: str) -> str:
    """Return a heuristic display score: the rounded ``confidence_percent`` of the RMSE.

    The score ignores the horizon. Non-positive prices get a neutral score of 50.
    """
    return f"if({price} <= 0, 50D, round({confidence_percent(price, rmse)}, 2))"


def display_r2(r2: str) -> str:
    """Return R squared for display, replacing negative or missing values with 0."""
    return f"greatest(nanvl({r2}, 0D), 0D)"


def display_amount(value: str) -> str:
    """Round a price or rate half up to four decimal places for display."""
    return f"round({value}, 4)"


def display_fx_rates() -> str:
    """Map currency codes to a row's six exchange rates, rounded for display and never inverted."""
    return map_expr({code: display_amount(column) for code, column in FX_RATES.items()})
