"""Full-resolution price history: time-ordered, row-level operators for series of any size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from troycast.domain import INDICATORS, PRICE
from troycast.functions.prices import per_gram
from troycast.functions.series import log_return, volatility
from troycast.functions.sql import is_in, literal, over
from troycast.operators.fill import forward_then_backward
from troycast.operators.frames import (
    derive,
    filter_without_pushdown,
    project,
    summarize,
)
from troycast.operators.indicators import drop_bad_dates
from troycast.operators.long_series import (
    LongSeries,
    AsofJoinSide,
    neighbour_series,
    ranged_asof_join,
)

PRICE_HISTORY_COLUMNS = ("quote_day", "position_no", PRICE, "imputed", "prior_price")

# Three rows per side tolerate one bad neighbour and provide the returns for the volatility.
SPIKE_WINDOW_RADIUS = 3
SPIKE_FACTOR = 2.0


def build_price_history(
    repaired: DataFrame, keys: Sequence[str], staging_dir: str
) -> DataFrame:
    """Return the repaired quotes that have a date, numbered by day and id, with price per gram.

    Missing prices are interpolated. ``prior_price`` is the last price of an earlier day. Without
    keys the quotes are a single series. The result is read from ``staging_dir``.
    """
    series = _build_ordered_series(
        filter_without_pushdown(repaired, "isnotnull(quote_day)"), keys, staging_dir
    )
    filled = series.interpolated(PRICE).with_prior(PRICE, "prior_price")
    return filled.rows().select("quote_id", *keys, *PRICE_HISTORY_COLUMNS)


def filter_priced_quotes(repaired: DataFrame) -> DataFrame:
    """Keep the repaired quotes that have a date and a positive price."""
    return filter_without_pushdown(repaired, "isnotnull(quote_day) AND ounce_price > 0")


def flag_price_spikes(
    repaired: DataFrame,
    keys: Sequence[str],
    staging_dir: str,
    factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Compute the return, volatility and ``is_spike`` flag of each priced quote.

    A spike differs by more than ``factor`` from most of the rows on each non-empty side. A lasting
    level shift is therefore not flagged, nor is any row of a series with fewer than three rows.
    ``typical_price`` is the lower median of the row and its neighbours. The result is read from
    ``staging_dir``.
    """
    series = _build_ordered_series(filter_priced_quotes(repaired), keys, staging_dir)
    windowed = derive(
        series.with_neighbours(PRICE, SPIKE_WINDOW_RADIUS).rows(),
        around=f"sort_array(concat({PRICE}_before, array({PRICE}), {PRICE}_after))",
    )
    exceeds_factor = (
        f"greatest({PRICE}, other) > {literal(factor)} * least({PRICE}, other)"
    )
    is_outlier = " AND ".join(
        f"(size({side}) = 0 OR 2 * size(filter({side}, other -> {exceeds_factor})) > size({side}))"
        for side in (f"{PRICE}_before", f"{PRICE}_after")
    )
    prices = neighbour_series(PRICE)
    return project(
        windowed,
        "quote_id",
        *keys,
        "quote_day",
        PRICE,
        line_return=log_return(prices),
        line_volatility=volatility(prices, SPIKE_WINDOW_RADIUS),
        typical_price="around[int((size(around) - 1) / 2)]",
        is_spike=f"size(around) >= 3 AND {is_outlier}",
    )


def with_asof_price(
    left: AsofJoinSide, prices: DataFrame, keys: Sequence[str], staging_dir: str
) -> DataFrame:
    """As-of join each row to the latest-dated price received strictly before the row's time.

    ``prices`` has the keys, ``price_day``, ``received_at``, an integer ``price_id`` and the price.
    Ties within a day are broken by latest arrival, then highest id. The result is read from
    ``staging_dir``.
    """
    right = AsofJoinSide(prices, "received_at", "price_id")
    rank_columns = ("price_day", "received_at", "price_id")
    return ranged_asof_join(
        left, right, keys, staging_dir, strict=True, rank_by=rank_columns
    )


def with_latest_indicators(
    quotes: DataFrame, observations: DataFrame, keys: Sequence[str], staging_dir: str
) -> DataFrame:
    """Add each indicator's latest value as of the quote's day, or else its earliest later value.

    ``observations`` has one row per market, series and day, and ``keys`` name the market, if any.
    The result is read from ``staging_dir``.
    """
    left = AsofJoinSide(quotes, "quote_day", "quote_id")
    right = AsofJoinSide(_build_indicator_snapshots(observations, keys), "holds_from")
    return ranged_asof_join(left, right, keys, staging_dir).select(
        *quotes.columns, *INDICATORS
    )


def _build_ordered_series(
    quotes: DataFrame, keys: Sequence[str], staging_dir: str
) -> LongSeries:
    prices = project(
        quotes, "quote_id", *keys, "quote_day", **{PRICE: per_gram("ounce_price")}
    )
    return LongSeries.of(prices, keys, ["quote_day", "quote_id"], staging_dir)


def _build_indicator_snapshots(
    observations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pivot and fill indicators into one snapshot per market and day with a non-null value.

    Each market's first snapshot is backdated to cover all earlier dates.
    """
    valid = drop_bad_dates(observations.filter(is_in("series_name", INDICATORS)))
    values = {
        n: f"max(if(series_name = {literal(n)}, obs_value, NULL))" for n in INDICATORS
    }
    pivoted = summarize(
        valid.filter("isnotnull(obs_value)"), [*keys, "obs_day"], **values
    )
    return derive(
        pivoted,
        holds_from=f"if(row_number() {over(keys, 'obs_day')} = 1, {literal(date.min)}, obs_day)",
        **{name: forward_then_backward(name, keys, "obs_day") for name in INDICATORS},
    ).drop("obs_day")
