"""Jobs that export the stored panels as text files for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import INSTRUMENT_KEY, PANEL_VALUES, PRICE
from troycast.functions.dates import month_text
from troycast.functions.prices import display_amount, display_fx_rates
from troycast.operators.calendar import sort_by_month
from troycast.operators.frames import project
from troycast.plans.inputs import load_panel
from troycast.sources.outputs import JobOutput


def export_panel_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panels as CSV files with headers, sorted by month, and read them back."""
    panel = sort_by_month(load_panel(spark, data_dir), INSTRUMENT_KEY)
    records = project(
        panel,
        *INSTRUMENT_KEY,
        f"{month_text('month_start')} AS month_text",
        *PANEL_VALUES,
    )
    return JobOutput(spark, "export_panel_csv", out_dir).write(
        "panel_csv", records, "csv"
    )


def export_panel_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write prices and exchange rates as nested JSON Lines with explicit nulls; read them back."""
    records = project(
        load_panel(spark, data_dir),
        *INSTRUMENT_KEY,
        date_text="string(month_start)",
        price=display_amount(PRICE),
        fx_rates=display_fx_rates(),
    )
    return JobOutput(spark, "export_panel_json", out_dir).write(
        "panel_json", records, "json"
    )
