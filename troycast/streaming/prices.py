"""Monthly mean prices from a stream of raw quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from troycast.domain import INSTRUMENT_MONTH_KEY
from troycast.functions.dates import parse_date_strict, truncate_to_month
from troycast.functions.prices import per_gram
from troycast.operators.frames import derive, summarize
from troycast.operators.quotes import (
    DATE_FORMAT,
    QUOTE_AGGREGATES,
    MEAN_PRICE_EXPR,
    with_ounce_price,
)
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.outputs import JobOutput
from troycast.streaming.running import (
    run_available_now,
    build_foreach_batch_writer,
    stream_table,
)

_SCHEMA = """
    instrument_id bigint, month_start date, quote_count bigint, priced_count bigint,
    price_per_gram double"""


def stream_monthly_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly mean prices as quotes stream in, and report the count of unparseable dates."""
    output = JobOutput(spark, "stream_monthly_prices", out_dir)
    run_available_now(
        spark,
        build_price_writer(stream_table(output, data_dir, "price_quotes"), output),
    )
    prices_df = price_table(output).read()
    bad_date_count_df = summarize(
        prices_df.filter("isnull(month_start)"), [], rows="sum(quote_count)"
    )
    output.report(bad_dates=bad_date_count_df.first().rows or 0)
    return prices_df.filter("isnotnull(month_start)")


def price_table(output: JobOutput) -> KeyedTable:
    """Return the monthly price table. A null-month row counts an instrument's unparseable dates."""
    return KeyedTable(
        output.spark, output.path("streamed_prices"), INSTRUMENT_MONTH_KEY, _SCHEMA
    )


def build_price_writer(quotes_df: DataFrame, output: JobOutput) -> DataStreamWriter:
    """Build a writer that upserts the months changed by each batch.

    The state is one set of running aggregates per instrument and month. Dates are parsed strictly
    because an instrument's parse failure rate is not known until the stream ends.
    """
    dated_df = derive(quotes_df, quote_day=parse_date_strict("quote_date", DATE_FORMAT))
    cleaned_df = derive(
        with_ounce_price(dated_df), month_start=truncate_to_month("quote_day")
    )
    aggregated_df = summarize(cleaned_df, INSTRUMENT_MONTH_KEY, **QUOTE_AGGREGATES)
    monthly_df = derive(aggregated_df, price_per_gram=per_gram(MEAN_PRICE_EXPR))
    table = price_table(output)
    return build_foreach_batch_writer(
        monthly_df, output, lambda batch_df, _: table.merge(batch_df)
    )
