"""Monthly indicator values from a stream with duplicate and late-arriving observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from troycast.domain import SERIES_KEY
from troycast.functions.dates import truncate_to_month
from troycast.functions.numbers import snap_to_zero
from troycast.functions.sql import array_expr, is_in
from troycast.operators.frames import derive, summarize
from troycast.operators.indicators import drop_bad_dates, is_daily, with_obs_day
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import Catalog, read_catalog
from troycast.streaming.running import (
    run_available_now,
    build_foreach_batch_writer,
    stream_table,
)

_KEY = (*SERIES_KEY, "month_start")
_SCHEMA = """
    market_id bigint, series_name string, month_start date, monthly_value double,
    day_count bigint"""


def stream_indicator_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update monthly indicator values as observations stream in."""
    output = JobOutput(spark, "stream_indicator_months", out_dir)
    observations_df = stream_table(output, data_dir, "indicator_obs")
    run_available_now(
        spark,
        build_indicator_writer(observations_df, read_catalog(spark, data_dir), output),
    )
    return monthly_indicator_table(output).read()


def monthly_indicator_table(output: JobOutput) -> KeyedTable:
    """Return the table of monthly indicator values."""
    return KeyedTable(output.spark, output.path("indicator_months"), _KEY, _SCHEMA)


def build_indicator_writer(
    observations_df: DataFrame, catalog: Catalog, output: JobOutput
) -> DataStreamWriter:
    """Build a writer that upserts the months changed by each batch.

    A month's state keeps, for each day, the value with the lowest ``obs_id`` seen so far. A single
    aggregation therefore both deduplicates and resamples, and a late row can still replace an
    earlier one. If that leaves a daily series with no value for the month, the month is deleted.
    """
    valid_df = drop_bad_dates(
        with_obs_day(observations_df.filter(is_in("series_name", catalog)))
    )
    dated_df = derive(
        valid_df, month_start=truncate_to_month("obs_day"), day_no="day(obs_day)"
    )
    day_value_exprs = (
        f"min_by(obs_value, if(day_no = {day}, obs_id, NULL))" for day in range(1, 32)
    )
    monthly_df = summarize(
        dated_df,
        _KEY,
        day_values=f"array_compact({array_expr(day_value_exprs)})",
        day_count="bigint(bit_count(bit_or(shiftleft(1L, day_no))))",
    )
    mean_expr = "try_divide(aggregate(day_values, 0D, (total, v) -> total + v), size(day_values))"
    values_df = derive(
        monthly_df, value=f"if({is_daily(catalog)}, get(day_values, 0), {mean_expr})"
    )
    delete_condition = f"{is_daily(catalog)} AND isnull(monthly_value)"
    table = monthly_indicator_table(output)
    return build_foreach_batch_writer(
        derive(values_df, monthly_value=snap_to_zero("value")).drop(
            "day_values", "value"
        ),
        output,
        lambda batch_df, _: table.merge(batch_df, delete_when=delete_condition),
    )
