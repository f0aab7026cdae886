"""Monthly panels: one row per instrument and month with its price and its market's indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.domain import (
    INDICATORS,
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    PANEL_VALUES,
    PRICE,
    STUDY_RANGE,
    MonthRange,
)
from troycast.functions.dates import month_number
from troycast.functions.numbers import nan_to_null
from troycast.functions.sql import literal, over
from troycast.operators import fill, indicators, quality, quotes
from troycast.operators.calendar import carry_forward, complete_months, filter_months
from troycast.operators.columns import drop_sparse
from troycast.operators.frames import transform_columns, derive, project, summarize
from troycast.operators.joins import MAX_BROADCAST_ROWS, Lookup
from troycast.operators.resample import deduplicate_keep_first
from troycast.session import get_parallelism
from troycast.sources.folders import checkpoint
from troycast.sources.tables import Catalog

# Columns used to decide whether a row is too sparse.
PANEL_DATA_COLUMNS = ("month_start", *PANEL_VALUES)
# Approximate number of instruments that share one replica of their market's indicators.
INSTRUMENTS_PER_SALT = 1024
# Instruments that share a replica form a cohort, identified by their lowest instrument id.
COHORT = "cohort"
# Each task sorts its panel rows several times; this many rows fit in memory without spilling.
_ROWS_PER_TASK = 1 << 20


def deduplicate_by_month(stored_df: DataFrame) -> DataFrame:
    """Keep the first row in stored order per instrument and month, and convert NaN to null."""
    deduplicated_df = deduplicate_keep_first(
        stored_df, INSTRUMENT_MONTH_KEY, "row_id", PANEL_VALUES
    )
    return transform_columns(deduplicated_df, PANEL_VALUES, nan_to_null)


def attach_indicators(
    prices: DataFrame,
    instruments: DataFrame,
    columns: DataFrame,
    span: MonthRange | None = None,
) -> DataFrame:
    """Join each monthly price to its ``market_id`` and that market's indicators for the month.

    Each instrument has few months and they are already co-located, so a plain join adds its market.
    Instruments are skewed towards a few markets, so indicators are broadcast when small enough and
    otherwise salted in proportion to market size. If all prices fall within ``span``, the market
    count may show that the indicators can be broadcast without computing them first, which lets
    both feeds be read concurrently.
    """
    return _join_indicators(prices, instruments, columns, span).drop(COHORT)


def series_keys(panel: DataFrame) -> list[str]:
    """Return the per-instrument partition keys, including any cohort column to avoid a shuffle."""
    return [name for name in (*INSTRUMENT_KEY, COHORT) if name in panel.columns]


def with_cohorts(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the cohort that each monthly row would have in a panel built from ``instruments``."""
    cohort_lookup = Lookup(
        _salt_by_market(instruments).select(*INSTRUMENT_KEY, COHORT).distinct()
    )
    return _fill_missing_cohorts(cohort_lookup.attach(rows, "month_start"))


def assemble_panel(
    quote_stats: DataFrame,
    daily_observations: DataFrame,
    instruments: DataFrame,
    catalog: Catalog,
    span: MonthRange = STUDY_RANGE,
    trim_to_observed: bool = False,
    keep_cohorts: bool = False,
) -> DataFrame:
    """Build a dense, filled, quality-checked panel from monthly quote stats and daily observations.

    Indicators are joined before missing months are added, so a month without quotes also has its
    indicators filled from neighbouring months. ``accepted`` is true if ``failed_checks`` is empty,
    and ``measures`` holds the check measures. With ``trim_to_observed``, no months are added before
    an instrument's first price or after its last. For ``keep_cohorts``, see ``series_keys``.
    """
    prices = filter_months(quotes.monthly_prices(quote_stats), span)
    indicators_df = indicators.pivot_indicators(
        indicators.aggregate_and_fill_monthly(daily_observations, catalog)
    )
    joined_df = _join_indicators(
        prices.select(*INSTRUMENT_MONTH_KEY, PRICE), instruments, indicators_df, span
    )
    keys = series_keys(joined_df)
    dense_df = complete_months(joined_df, keys, PANEL_VALUES, span)
    if trim_to_observed:
        observed_month_window = f"(if(added, NULL, month_start)) {over(keys)}"
        first_month = f"min{observed_month_window}"
        last_month = f"max{observed_month_window}"
        dense_df = derive(
            dense_df, inside=f"month_start BETWEEN {first_month} AND {last_month}"
        ).filter("inside")
    fill_rules = dict.fromkeys(INDICATORS, fill.forward_then_backward)
    filled_df = fill.fill_nulls(
        dense_df, keys, fill_rules | {PRICE: fill.backward_then_forward}
    )
    usable_df = drop_sparse(filled_df, PANEL_DATA_COLUMNS)
    checked_df = quality.with_failed_checks(usable_df, quality.PRICE_CHECKS, keys)
    output_columns = (*keys, "month_start", *PANEL_VALUES, "failed_checks", "measures")
    panel = project(checked_df, *output_columns, accepted="size(failed_checks) = 0")
    return panel if keep_cohorts else panel.drop(COHORT)


def assemble_point_in_time_panel(
    quote_stats: DataFrame,
    daily_observations: DataFrame,
    instruments: DataFrame,
    catalog: Catalog,
    span: MonthRange = STUDY_RANGE,
) -> DataFrame:
    """Build a panel using only values known as of each month, with ``price_age`` in months."""
    prices = derive(
        carry_forward(quotes.observed_prices(quote_stats), INSTRUMENT_KEY, span),
        price_age=f"{month_number('month_start')} - {month_number('source_month')}",
    )
    market_key = ["market_id"]
    observed_df = indicators.pivot_indicators(
        indicators.aggregate_monthly(daily_observations, catalog)
    )
    filled_df = fill.fill_nulls(
        observed_df, market_key, dict.fromkeys(INDICATORS, fill.last_known)
    )
    latest_df = carry_forward(filled_df, market_key, span)
    panel = attach_indicators(prices, instruments, latest_df.drop("source_month"), span)
    return project(panel, *INSTRUMENT_MONTH_KEY, PRICE, "price_age", *INDICATORS)


def _join_indicators(
    prices: DataFrame,
    instruments: DataFrame,
    columns: DataFrame,
    span: MonthRange | None,
) -> DataFrame:
    """Like ``attach_indicators``, but keep the cohort column if the join partitioned by it."""
    market_prices = prices.join(
        instruments.select(*INSTRUMENT_KEY, "market_id"), *INSTRUMENT_KEY, "left"
    )
    join_keys = ["market_id", "month_start"]
    max_rows = MAX_BROADCAST_ROWS // 2
    markets = instruments.select("market_id").distinct()
    if span and markets.count() * span.months <= max_rows:
        pruned_indicators = filter_months(columns, span).join(
            F.broadcast(markets), "market_id"
        )
        return market_prices.join(F.broadcast(pruned_indicators), join_keys, "left")
    lookup = Lookup(
        filter_months(columns, span) if span else columns, join_keys, max_rows
    )
    if lookup.is_small:
        return lookup.attach(market_prices, "instrument_id")
    salted_instruments = checkpoint(_salt_by_market(instruments))
    # Checkpoint so that the raw quotes are read only once, however often the result is used.
    salted_prices = checkpoint(prices.join(salted_instruments, *INSTRUMENT_KEY, "left"))
    if span:
        return _join_by_cohort(
            salted_prices.drop("salt"), salted_instruments, lookup.table, span
        )
    replicated_df = (
        salted_instruments.select("market_id", "salt")
        .distinct()
        .join(lookup.table, "market_id")
    )
    return (
        salted_prices.drop(COHORT)
        .join(replicated_df, [*join_keys, "salt"], "left")
        .drop("salt")
    )


def _join_by_cohort(
    prices: DataFrame,
    salted_instruments: DataFrame,
    columns: DataFrame,
    span: MonthRange,
) -> DataFrame:
    """Join each cohort's prices to one row holding an array of its market's monthly indicators.

    An instrument's months stay in one partition, so downstream steps do not shuffle the wide rows.
    """
    indicator_names = [
        name for name in columns.columns if name not in ("market_id", "month_start")
    ]
    month_index = f"{month_number('month_start')} - {month_number(literal(span.first))}"
    indicator_arrays = summarize(
        complete_months(columns, ["market_id"], indicator_names, span),
        ["market_id"],
        months=f"sort_array(collect_list(struct(month_start, {', '.join(indicator_names)})))",
    )
    replicated_df = (
        salted_instruments.select("market_id", COHORT)
        .distinct()
        .join(indicator_arrays, "market_id")
    )
    num_partitions = max(
        get_parallelism(prices.sparkSession),
        salted_instruments.count() * span.months // _ROWS_PER_TASK,
    )
    partitioned_df = _fill_missing_cohorts(prices).repartition(num_partitions, COHORT)
    joined_df = partitioned_df.join(
        replicated_df.drop("market_id").repartition(num_partitions, COHORT),
        COHORT,
        "left",
    )
    return project(
        joined_df,
        *prices.columns,
        **{name: f"months[{month_index}].{name}" for name in indicator_names},
    )


def _fill_missing_cohorts(rows: DataFrame) -> DataFrame:
    return derive(rows, **{COHORT: f"coalesce({COHORT}, instrument_id)"})


def _salt_by_market(instruments: DataFrame) -> DataFrame:
    """Return each instrument's market, cohort and a ``salt`` that splits large markets evenly."""
    instrument_markets = instruments.select(*INSTRUMENT_KEY, "market_id")
    salt_counts = summarize(
        instrument_markets,
        ["market_id"],
        salts=f"ceil(count(*) / {INSTRUMENTS_PER_SALT})",
    )
    joined_df = instrument_markets.join(salt_counts, "market_id", "left")
    salt = "coalesce(pmod(hash(instrument_id), salts), instrument_id)"
    salted_instruments = project(joined_df, *instrument_markets.columns, salt=salt)
    return derive(
        salted_instruments,
        **{COHORT: f"min(instrument_id) {over(['market_id', 'salt'])}"},
    )
