"""Definitions shared by all jobs: column names, calendar ranges and model names."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months, each represented by its first day."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last.day != 1 or self.first > self.last:
            raise ValueError(
                f"not an ascending pair of month starts: {self.first}, {self.last}"
            )

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> MonthRange:
        """Return the range from January of ``start_year`` to December of ``end_year``."""
        return cls(date(start_year, 1, 1), date(end_year, 12, 1))

    def widened(self, before: int, after: int) -> MonthRange:
        """Return the range extended by ``before`` months at the start and ``after`` at the end."""
        return MonthRange(
            _add_months(self.first, -before), _add_months(self.last, after)
        )

    @property
    def months(self) -> int:
        """The number of months in the range."""
        return (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )


def _add_months(month: date, count: int) -> date:
    years, month_index = divmod(month.month - 1 + count, 12)
    return date(month.year + years, month_index + 1, 1)


# Key columns. Every monthly table stores the first day of the month in ``month_start``.
INSTRUMENT_KEY = ("instrument_id",)
INSTRUMENT_MONTH_KEY = ("instrument_id", "month_start")
SERIES_KEY = ("market_id", "series_name")

# The ten value columns of a panel.
PRICE = "price_per_gram"
FX_RATES = {
    "INR": "usd_inr",
    "AUD": "usd_aud",
    "CAD": "usd_cad",
    "JPY": "usd_jpy",
    "CHF": "usd_chf",
    "GBP": "usd_gbp",
}
INDICATORS = ("cpi", "policy_rate", *FX_RATES.values(), "yield_10y")
PANEL_VALUES = (PRICE, *INDICATORS)

# Model predictors and label.
PRICE_PREDICTORS = (
    "return_1m",
    "return_3m",
    "return_6m",
    "return_12m",
    "ma3_ratio",
    "volatility_3m",
)
MACRO_PREDICTORS = (
    "real_rate",
    "real_rate_lag1",
    "policy_rate_lag1",
    "cpi_yoy_lag1",
    "yield_spread",
)
PREDICTORS = PRICE_PREDICTORS + MACRO_PREDICTORS
LABEL = "return_next"
RETURN_HORIZONS = (1, 3, 6, 12)
HISTORY_MONTHS = max(RETURN_HORIZONS) + 1

# Time keys and label columns. Using any of them as a predictor causes data leakage.
LEAKAGE_COLUMNS = ("date", "month_start", "return_next", "log_price_next", "price_next")

# Month ranges for the panel, each dataset split, and valid forecast requests.
STUDY_RANGE = MonthRange.of_years(1975, 2025)
SPLITS = {
    "train": MonthRange.of_years(1977, 2019),
    "val": MonthRange.of_years(2020, 2022),
    "test": MonthRange.of_years(2023, 2025),
}
REQUEST_RANGE = MonthRange.of_years(1977, 2050)

# Model names. Candidate models are eligible for serving; their order breaks ties.
BOOSTERS = ("boost_depthwise", "boost_leafwise")
FOREST = "forest"
TREE_MODELS = (*BOOSTERS, FOREST)
ENSEMBLE = "ensemble"
RIDGE = "ridge"
NAIVE = "naive"
CANDIDATE_MODELS = (*TREE_MODELS, ENSEMBLE)
FITTED_MODELS = (*TREE_MODELS, RIDGE)
ALL_MODELS = (*CANDIDATE_MODELS, RIDGE, NAIVE)

METRICS = ("rmse", "mae", "r2")
SPLIT_METRICS = tuple(f"{split}_{metric}" for split in SPLITS for metric in METRICS)
