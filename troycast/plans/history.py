"""Jobs that process the feeds at row level, without monthly aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import INDICATORS, INSTRUMENT_KEY, PRICE
from troycast.functions.numbers import nan_to_null
from troycast.functions.prices import per_gram
from troycast.operators.frames import project
from troycast.operators.history import (
    PRICE_HISTORY_COLUMNS,
    build_price_history,
    filter_priced_quotes,
    flag_price_spikes,
    with_asof_price,
    with_latest_indicators,
)
from troycast.operators.indicators import deduplicate_by_day
from troycast.operators.joins import Lookup
from troycast.operators.long_series import AsofJoinSide
from troycast.operators.quotes import with_ounce_price, with_quote_day
from troycast.plans.quote_feed import repair_quote_prices
from troycast.sources.folders import scratch_folder
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import read_table


def build_quote_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every dated quote in time order, with a filled price and its market's indicators.

    Handles skew: an instrument or market with nearly all rows is still distributed across all
    tasks. The report counts quotes dropped for invalid dates. For a single series without a key,
    see ``operators.history``.
    """
    output = JobOutput(spark, "build_quote_history", out_dir)
    repaired_df = output.watch(
        repair_quote_prices(spark, data_dir),
        "quotes",
        rows="count(*)",
        bad_dates="count_if(isnull(quote_day))",
    )
    market_lookup = Lookup(
        read_table(spark, data_dir, "instruments").select(*INSTRUMENT_KEY, "market_id")
    )
    indicators_df = deduplicate_by_day(read_table(spark, data_dir, "indicator_obs"))
    with scratch_folder(spark, "quote-history") as scratch_dir:
        prices_df = build_price_history(
            repaired_df, INSTRUMENT_KEY, f"{scratch_dir}/by_instrument"
        )
        with_market_df = market_lookup.attach(prices_df, "quote_id")
        history_df = with_latest_indicators(
            with_market_df, indicators_df, ["market_id"], f"{scratch_dir}/by_market"
        )
        columns = ("quote_id", *INSTRUMENT_KEY, *PRICE_HISTORY_COLUMNS, *INDICATORS)
        written_df = output.write("quote_history", history_df.select(*columns))
    output.report()
    return written_df


def screen_quote_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every priced quote with its return and volatility, and flag price spikes.

    A spike is more than double or less than half the price of most of its neighbours (three quotes
    on each side). Such errors fall within the plausible range and would be masked by a monthly
    mean. The report includes the spike count.
    """
    output = JobOutput(spark, "screen_quote_lines", out_dir)
    with scratch_folder(spark, "quote-screen") as scratch_dir:
        flagged_df = flag_price_spikes(
            repair_quote_prices(spark, data_dir), INSTRUMENT_KEY, f"{scratch_dir}/lines"
        )
        observed_df = output.watch(
            flagged_df, "quotes", rows="count(*)", spikes="count_if(is_spike)"
        )
        written_df = output.write("screened_quotes", observed_df)
    output.report()
    return written_df


def price_known_at_request(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest price available as of each request's timestamp, along with its age.

    Prices come from both quotes and stored panels. Unlike the monthly lookups, which use all
    current data, this is a point-in-time lookup. The price columns are null if no price had been
    received yet.
    """
    output = JobOutput(spark, "price_known_at_request", out_dir)
    request_columns = ("request_id", *INSTRUMENT_KEY, "requested_at")
    requests_df = (
        read_table(spark, data_dir, "forecast_requests")
        .select(*request_columns)
        .distinct()
    )
    request_side = AsofJoinSide(requests_df, "requested_at", "request_id")
    prices_df = _load_all_prices(spark, data_dir)
    with scratch_folder(spark, "known-prices") as scratch_dir:
        asof_prices_df = project(
            with_asof_price(
                request_side, prices_df, INSTRUMENT_KEY, f"{scratch_dir}/arrivals"
            ),
            *request_columns,
            "price_day",
            PRICE,
            "received_at",
            age_days="datediff(date(requested_at), price_day)",
        )
        return output.write("known_prices", asof_prices_df)


def _load_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the positive prices from quotes and stored panels, dating panel rows at month start."""
    repaired_df = with_ounce_price(
        with_quote_day(read_table(spark, data_dir, "price_quotes"))
    )
    panel_df = read_table(spark, data_dir, "stored_panels").filter(
        f"{nan_to_null(PRICE)} > 0"
    )
    common_columns = (*INSTRUMENT_KEY, "received_at")
    quote_prices_df = project(
        filter_priced_quotes(repaired_df),
        *common_columns,
        price_id="quote_id",
        price_day="quote_day",
        **{PRICE: per_gram("ounce_price")},
    )
    panel_prices_df = project(
        panel_df, *common_columns, PRICE, price_id="row_id", price_day="month_start"
    )
    return quote_prices_df.unionByName(panel_prices_df)
