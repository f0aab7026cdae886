"""Aggregate raw indicator observations to one value per market, series and month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from troycast.domain import INDICATORS, SERIES_KEY
from troycast.functions.dates import parse_trimmed_date
from troycast.functions.numbers import nan_to_null, snap_to_zero
from troycast.functions.sql import is_in, literal
from troycast.operators.fill import fill_nulls, forward_then_backward
from troycast.operators.frames import (
    derive,
    filter_without_pushdown,
    project,
    summarize,
)
from troycast.operators.resample import deduplicate_keep_first, resample_monthly
from troycast.sources.tables import Catalog

DATE_FORMATS = ("y-m-d", "d-m-y", "y/m/d")


def with_obs_day(observations: DataFrame) -> DataFrame:
    """Add ``obs_day`` (null if the date cannot be parsed) and convert NaN values to null."""
    return derive(
        observations,
        obs_day=parse_trimmed_date("observation_date", DATE_FORMATS),
        obs_value=nan_to_null("obs_value"),
    )


def deduplicate_by_day(observations: DataFrame) -> DataFrame:
    """Keep the first observation in file order per series and day, with a ``copies`` row count.

    Unparseable dates are grouped into one row per series with a null day, so they can be counted
    before ``drop_bad_dates`` removes them.
    """
    return deduplicate_keep_first(
        with_obs_day(observations), [*SERIES_KEY, "obs_day"], "obs_id", ["obs_value"]
    )


def drop_bad_dates(observations: DataFrame) -> DataFrame:
    """Drop observations with a null ``obs_day``."""
    return filter_without_pushdown(observations, "isnotnull(obs_day)")


def audit_days(daily_df: DataFrame) -> DataFrame:
    """Reconcile ``deduplicate_by_day`` output to raw row counts, with min/max stats per series."""
    dated_value = "if(isnull(obs_day), NULL, obs_value)"
    return summarize(
        daily_df,
        SERIES_KEY,
        row_count="sum(copies)",
        bad_dates="sum(if(isnull(obs_day), copies, 0))",
        repeats="sum(if(isnull(obs_day), 0, copies - 1))",
        missing_values=f"count(obs_day) - count({dated_value})",
        usable=f"count({dated_value})",
        first_day="min(obs_day)",
        last_day="max(obs_day)",
        min_value=f"min({dated_value})",
        max_value=f"max({dated_value})",
    )


def is_daily(catalog: Catalog) -> str:
    """Return a SQL predicate matching rows whose series is published daily."""
    names = [name for name, info in catalog.items() if info.frequency == "daily"]
    return is_in("series_name", names)


def aggregate_monthly(daily_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate one row per day into an unfilled ``monthly_value`` for each series in the catalog.

    Monthly series use the month's mean and keep all-null months. Daily series use the month's
    first non-null value and drop all-null months.
    """
    valid_df = drop_bad_dates(daily_df).filter(is_in("series_name", catalog))
    monthly_df = resample_monthly(valid_df, SERIES_KEY, "obs_day", "obs_value")
    return project(
        monthly_df.filter(f"value_count > 0 OR NOT {is_daily(catalog)}"),
        *SERIES_KEY,
        "month_start",
        monthly_value=snap_to_zero(
            f"if({is_daily(catalog)}, first_valid_value, mean_value)"
        ),
    )


def aggregate_and_fill_monthly(daily_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Run ``aggregate_monthly``, forward- then backward-fill nulls and flag them as ``imputed``."""
    monthly_df = derive(
        aggregate_monthly(daily_df, catalog), was_null="isnull(monthly_value)"
    )
    filled_df = fill_nulls(
        monthly_df, SERIES_KEY, {"monthly_value": forward_then_backward}
    )
    return derive(filled_df, imputed="was_null AND isnotnull(monthly_value)").drop(
        "was_null"
    )


def pivot_indicators(monthly_df: DataFrame) -> DataFrame:
    """Pivot to one row per market and month, with one column per indicator (null if missing)."""
    pivot_exprs = {
        name: f"max(if(series_name = {literal(name)}, monthly_value, NULL))"
        for name in INDICATORS
    }
    return summarize(monthly_df, ["market_id", "month_start"], **pivot_exprs)
