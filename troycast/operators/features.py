"""Building predictors and the label from a monthly panel, and assigning time-based splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from troycast.domain import (
    INSTRUMENT_KEY,
    LABEL,
    LEAKAGE_COLUMNS,
    PREDICTORS,
    PRICE,
    RETURN_HORIZONS,
    SPLITS,
    MonthRange,
)
from troycast.functions import series
from troycast.functions.dates import in_range
from troycast.functions.numbers import all_non_null, positive_or_null, snap_to_zero
from troycast.functions.sql import case_when, literal
from troycast.operators.calendar import filter_months
from troycast.operators.columns import derive_if_absent, drop_incomplete
from troycast.operators.frames import derive, project, summarize
from troycast.operators.offsets import MonthOffsets, monthly_series

FEATURES = (*PREDICTORS, LABEL)
IS_COMPLETE_SQL = all_non_null(FEATURES)
CORRELATION_COLUMNS = ("log_price", "cpi_yoy", "real_rate", "policy_rate")

# The lookback covers last month's year-over-year inflation; the lookahead covers the label.
MONTHS_BACK, MONTHS_AHEAD = 13, 1


def with_measures(panel: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY) -> DataFrame:
    """Add the predictors, the label, ``log_price``, ``ma3`` and ``cpi_yoy`` to every panel row.

    A measure is null where a required month or value is missing, and non-positive prices count as
    missing. Spark prunes the measures that are not selected downstream.
    """
    months = MonthOffsets(keys)
    return months.derive(
        derive(panel, usable_price=positive_or_null(PRICE)),
        **_build_feature_expressions(months),
    )


def build_measures_sql(table: str, keys: Sequence[str] = INSTRUMENT_KEY) -> str:
    """Build the SQL equivalent of ``with_measures``, plus ``price_next``, for a saved query."""
    months = MonthOffsets(keys)
    subquery = f"(SELECT *, {positive_or_null(PRICE)} AS usable_price FROM {table})"
    next_price = months.series("usable_price")(-1)
    return months.statement(
        subquery, **_build_feature_expressions(months), price_next=next_price
    )


def select_complete_features(
    measures: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Select the ``with_measures`` rows that have every predictor and the label, with the price."""
    denoised = {name: snap_to_zero(name) for name in FEATURES}
    return project(
        drop_incomplete(measures, FEATURES), *keys, "month_start", PRICE, **denoised
    )


def feature_table(panel: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY) -> DataFrame:
    """Return the price, predictors and label for every panel month where all are non-null."""
    return select_complete_features(with_measures(panel, keys), keys)


def build_features_for_span(
    panel: DataFrame, span: MonthRange, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Build the feature rows for ``span``, reading only the panel months that they depend on.

    Spark cannot push a month filter down through the windows by itself.
    """
    pruned_panel = filter_months(panel, span.widened(MONTHS_BACK, MONTHS_AHEAD))
    return filter_months(feature_table(pruned_panel, keys), span)


def with_correlated_variables(
    panel: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Add the log price, inflation and the real rate, unless the panel already has them."""
    return derive_if_absent(
        panel,
        log_price=f"ln({positive_or_null(PRICE)})",
        cpi_yoy=series.percent_change(monthly_series("cpi", keys), 12),
        real_rate="policy_rate - cpi_yoy",
    )


def assign_splits(
    frame: DataFrame, splits: Mapping[str, MonthRange] = SPLITS
) -> DataFrame:
    """Insert ``split_name`` after ``month_start``, and drop the rows that are in no split."""
    conditions = {name: in_range("month_start", span) for name, span in splits.items()}
    columns = frame.columns
    columns.insert(
        columns.index("month_start") + 1, f"{case_when(conditions)} AS split_name"
    )
    return frame.filter(" OR ".join(conditions.values())).selectExpr(*columns)


def filter_split(splits: DataFrame, name: str) -> DataFrame:
    """Keep the rows of the named split."""
    return splits.filter(f"split_name = {literal(name)}")


def predictor_columns(
    splits: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> list[str]:
    """List a split table's columns in order, excluding its keys, month, price, split and label."""
    excluded = {*keys, "month_start", "split_name", PRICE, LABEL}
    return [name for name in splits.columns if name not in excluded]


def validate_no_leakage(
    predictors: Sequence[str], source: str = "the predictor list"
) -> None:
    """Raise if the predictors include a label or a time key."""
    leaking = [name for name in predictors if name in LEAKAGE_COLUMNS]
    if leaking:
        raise ValueError(f"{source} gives the label away through {leaking}")


def summarize_splits(
    splits: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Return the row count, month range and price range per series and split."""
    return summarize(
        splits,
        [*keys, "split_name"],
        row_count="count(*)",
        first_month="min(month_start)",
        last_month="max(month_start)",
        min_price=f"min({PRICE})",
        max_price=f"max({PRICE})",
    )


def _build_feature_expressions(months: MonthOffsets) -> dict[str, str]:
    price, cpi, policy_rate = map(months.series, ("usable_price", "cpi", "policy_rate"))

    def inflation(lag: int) -> str:
        return series.percent_change(series.lagged(cpi, lag), 12)

    def real_rate(lag: int) -> str:
        return f"{policy_rate(lag)} - {inflation(lag)}"

    return dict(
        log_price="ln(usable_price)",
        **{f"return_{h}m": series.log_return(price, h) for h in RETURN_HORIZONS},
        ma3=series.moving_average(price),
        ma3_ratio=series.moving_average_ratio(price),
        volatility_3m=series.volatility(price),
        cpi_yoy=inflation(0),
        cpi_yoy_lag1=inflation(1),
        real_rate=real_rate(0),
        real_rate_lag1=real_rate(1),
        policy_rate_lag1=policy_rate(1),
        yield_spread="yield_10y - policy_rate",
        return_next=series.forward_return(price),
    )
