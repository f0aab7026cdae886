"""Clean raw vendor quotes and aggregate them to one price per instrument and month.

Quote dates are parsed strictly in month-first format. A source with too many parse failures is
assumed to use its own date format, so its dates are parsed leniently from their parts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from troycast.domain import INSTRUMENT_KEY
from troycast.functions.dates import (
    parse_date_parts,
    parse_date_strict,
    matches_date_format,
    truncate_to_month,
)
from troycast.functions.numbers import count_non_null, parse_number
from troycast.functions.prices import (
    OUNCE_BANDS,
    PriceBands,
    is_plausible,
    per_gram,
    fallback_price,
)
from troycast.functions.sql import UNBOUNDED_FRAME, case_when, over
from troycast.operators.fill import interpolate
from troycast.operators.frames import transform_columns, derive, project, summarize
from troycast.operators.joins import Lookup

DATE_FORMAT = "m-d-y"
MAX_BAD_DATE_PERCENT = 10
ALTERNATE_PRICES = ("open_price", "high_price", "low_price")
PRICE_COLUMNS = ("price", *ALTERNATE_PRICES)

# Partial aggregates of cleaned quotes, in a form that can be merged later.
QUOTE_AGGREGATES = {
    "quote_count": "count(*)",
    "priced_count": "count(ounce_price)",
    "price_sum": "sum(ounce_price)",
    "lowest_price": "min(ounce_price)",
    "highest_price": "max(ounce_price)",
}
QUOTE_MERGE_AGGREGATES = {
    "quote_count": "sum(quote_count)",
    "priced_count": "sum(priced_count)",
    "price_sum": "sum(price_sum)",
    "lowest_price": "min(lowest_price)",
    "highest_price": "max(highest_price)",
}
# Identical quotes must average to their exact price, or rounding error would hide a stale series.
MEAN_PRICE_EXPR = "if(lowest_price = highest_price, lowest_price, try_divide(price_sum, priced_count))"


def parse_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as numbers; ``unreadable`` counts the parse failures in each row."""
    parse_exprs = {column: parse_number(column) for column in columns}
    parsed = derive(df, **parse_exprs, text_cells=count_non_null(columns))
    return derive(parsed, unreadable=f"text_cells - {count_non_null(columns)}").drop(
        "text_cells"
    )


def with_quote_day(
    quotes: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY, row_id: str = "quote_id"
) -> DataFrame:
    """Add ``quote_day`` (null if unparseable) and flag leniently parsed sources as ``recovered``."""
    strict_date_expr = parse_date_strict("quote_date", DATE_FORMAT)
    sources = summarize(
        quotes,
        keys,
        recovered=_exceeds_bad_date_threshold("count(*)", f"count({strict_date_expr})"),
    )
    flagged = Lookup(sources.filter("recovered"), keys).attach(quotes, row_id)
    return derive(
        flagged,
        quote_day=f"if(recovered, {parse_date_parts('quote_date', DATE_FORMAT)}, {strict_date_expr})",
        recovered="coalesce(recovered, false)",
    )


def with_ounce_price(quotes: DataFrame, bands: PriceBands = OUNCE_BANDS) -> DataFrame:
    """Add the cleaned ``ounce_price`` and its ``outcome`` to raw quotes with a ``quote_day``.

    A plausible price is kept. An implausible price falls back to the mean of the row's open, high
    and low if that mean is plausible. A missing price always falls back to that mean.
    """
    with_price = derive(quotes, price=parse_number("price"))
    validated = derive(with_price, is_kept=is_plausible("price", "quote_day", bands))
    # Parsing is the main cost and nearly all prices are valid, so parse alternates only if needed.
    parsed = transform_columns(
        validated, ALTERNATE_PRICES, lambda c: f"if(is_kept, NULL, {parse_number(c)})"
    )
    cleaned = derive(
        derive(parsed, stand_in=fallback_price(ALTERNATE_PRICES, bands)),
        ounce_price=f"""CASE
            WHEN isnull(quote_day) THEN NULL
            WHEN is_kept THEN price
            WHEN isnull(price) OR {is_plausible("stand_in", "quote_day", bands)} THEN stand_in
        END""",
    )
    outcome = case_when(
        {
            "bad_date": "isnull(quote_day)",
            "kept": "is_kept",
            "fallback": "isnotnull(ounce_price)",
        },
        "unusable",
    )
    return derive(cleaned, outcome=outcome).drop(*PRICE_COLUMNS, "is_kept", "stand_in")


def aggregate_quotes_by_month(
    quotes: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Clean and aggregate quotes per source and month; ``bad_dates`` counts the excluded quotes.

    Rows with a ``quote_count`` of zero exist only to report bad dates.
    """
    return _aggregate_quotes(
        quotes, keys, "month_start", truncate_to_month("quote_day")
    )


def aggregate_quotes_by_day(
    quotes: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Aggregate quotes like ``aggregate_quotes_by_month``, but per ``quote_day``."""
    return _aggregate_quotes(quotes, keys, "quote_day", "quote_day")


def monthly_prices(
    aggregates: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Return each aggregated month's price per gram, interpolating if it has no usable quote."""
    means = derive(aggregates.filter("quote_count > 0"), ounce_price=MEAN_PRICE_EXPR)
    return project(
        interpolate(means, keys, "ounce_price"),
        *keys,
        "month_start",
        "quote_count",
        price_per_gram=per_gram("ounce_price"),
        imputed="imputed",
    )


def observed_prices(
    aggregates: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Return the price per gram for months with at least one usable quote."""
    observed = aggregates.filter("priced_count > 0")
    return project(
        observed, *keys, "month_start", price_per_gram=per_gram(MEAN_PRICE_EXPR)
    )


def _aggregate_quotes(
    quotes: DataFrame, keys: Sequence[str], period_col: str, period_expr: str
) -> DataFrame:
    """Aggregate quotes in a single scan, without shuffling or joining raw rows.

    Any date that parses strictly has the same value when parsed leniently. Each period is therefore
    aggregated over both all quotes and strictly parsed quotes, and one result is selected afterwards.
    """
    with_dates = derive(
        quotes,
        quote_day=parse_date_parts("quote_date", DATE_FORMAT),
        has_strict_shape=matches_date_format("quote_date", DATE_FORMAT),
    )
    cleaned = derive(
        with_ounce_price(with_dates),
        **{period_col: period_expr},
        is_strict="isnotnull(quote_day) AND has_strict_shape",
    )
    strict_aggs = {
        f"strict_{name}": f"{expr} FILTER (WHERE is_strict)"
        for name, expr in QUOTE_AGGREGATES.items()
    }
    aggregates = summarize(
        cleaned, [*keys, period_col], **QUOTE_AGGREGATES, **strict_aggs
    )
    source_window = over(keys, period_col, UNBOUNDED_FRAME)
    exceeds_threshold = _exceeds_bad_date_threshold(
        f"sum(quote_count) {source_window}", f"sum(strict_quote_count) {source_window}"
    )
    return project(
        derive(
            aggregates, is_lenient=f"isnotnull({period_col}) AND {exceeds_threshold}"
        ),
        *keys,
        period_col,
        **{name: f"if(is_lenient, {name}, strict_{name})" for name in QUOTE_AGGREGATES},
        bad_dates="if(is_lenient, 0, quote_count - strict_quote_count)",
    )


def _exceeds_bad_date_threshold(total_count: str, valid_count: str) -> str:
    return f"100 * {valid_count} < {100 - MAX_BAD_DATE_PERCENT} * {total_count}"
