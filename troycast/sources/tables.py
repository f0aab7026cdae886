"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import PANEL_VALUES, SPLIT_METRICS
from troycast.operators.frames import collect_bounded

MAX_CATALOG_ROWS = 1_000


def double_fields(*names: str) -> str:
    """Return a DDL schema fragment that declares the named columns as doubles."""
    return ", ".join(f"{name} double" for name in names)


NODE_FIELDS = """
    tree_no int, node_no int, is_leaf boolean, predictor_no int, threshold double, left_no int,
    right_no int, leaf_value double, gain double"""

SCHEMAS = {
    "instruments": "instrument_id bigint, symbol string, description string, market_id bigint",
    "price_quotes": """
        quote_id bigint, instrument_id bigint, quote_date string, price string, open_price string,
        high_price string, low_price string, volume string, change_pct string,
        received_at timestamp_ntz""",
    "indicator_obs": """
        obs_id bigint, market_id bigint, series_name string, observation_date string,
        obs_value double, received_at timestamp_ntz""",
    "quote_files": """
        file_id bigint, instrument_id bigint, file_name string, delivered_at timestamp_ntz,
        csv_text string""",
    "indicator_files": """
        file_id bigint, market_id bigint, series_name string, file_name string,
        delivered_at timestamp_ntz, csv_text string""",
    "series_catalog": """
        series_name string, display_label string, frequency string, header_codes array<string>""",
    "stored_panels": f"""
        row_id bigint, instrument_id bigint, month_start date, {double_fields(*PANEL_VALUES)},
        received_at timestamp_ntz""",
    "model_scorecards": f"""
        instrument_id bigint, run_no int, model_name string, {double_fields(*SPLIT_METRICS)}""",
    "forecast_requests": """
        request_id bigint, instrument_id bigint, month_year string, requested_at timestamp_ntz""",
    "model_registry": """
        model_id bigint, release_no int, model_name string, is_live boolean, base_return double,
        predictors array<string>""",
    "model_nodes": f"model_id bigint, {NODE_FIELDS}",
}


@dataclass(frozen=True)
class SeriesInfo:
    """Catalog metadata for one series."""

    display_label: str
    frequency: str
    header_codes: list[str]


Catalog = dict[str, SeriesInfo]


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the series catalog, keyed by name. It is config data: one row per panel value column."""
    catalog_df = read_table(spark, data_dir, "series_catalog")
    rows = collect_bounded(catalog_df, MAX_CATALOG_ROWS, "the series catalog")
    return {row.pop("series_name"): SeriesInfo(**row) for row in rows}
