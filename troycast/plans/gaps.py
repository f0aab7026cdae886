"""Jobs that detect and fill gaps in ``stored_panels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import (
    INDICATORS,
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    PANEL_VALUES,
    PRICE,
    STUDY_RANGE,
)
from troycast.functions.numbers import count_non_null
from troycast.operators import fill
from troycast.operators.calendar import find_missing_months, complete_months
from troycast.operators.columns import drop_sparse, min_non_null_condition
from troycast.operators.frames import derive, project
from troycast.operators.panel import PANEL_DATA_COLUMNS
from troycast.plans.inputs import load_panel
from troycast.sources.outputs import JobOutput


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel's missing months in the study range: leading, interior or trailing."""
    return find_missing_months(load_panel(spark, data_dir), INSTRUMENT_KEY, STUDY_RANGE)


def complete_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict each panel to the study range and add a row of nulls for each missing month."""
    return complete_months(
        load_panel(spark, data_dir), INSTRUMENT_KEY, PANEL_VALUES, STUDY_RANGE
    )


def fill_forward_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null indicators, then backward-fill any leading nulls."""
    panel_df = derive(
        load_panel(spark, data_dir), known_cells=count_non_null(INDICATORS)
    )
    return project(
        fill.fill_nulls(
            panel_df,
            INSTRUMENT_KEY,
            dict.fromkeys(INDICATORS, fill.forward_then_backward),
        ),
        *INSTRUMENT_MONTH_KEY,
        *INDICATORS,
        filled_cells=f"{count_non_null(INDICATORS)} - known_cells",
    )


def fill_backward_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill null prices, then forward-fill any trailing nulls."""
    panel_df = load_panel(spark, data_dir)
    with_source_df = derive(
        panel_df, source_month=f"if(isnull({PRICE}), NULL, month_start)"
    )
    fill_rules = dict.fromkeys([PRICE, "source_month"], fill.backward_then_forward)
    return fill.fill_nulls(with_source_df, INSTRUMENT_KEY, fill_rules).select(
        *INSTRUMENT_MONTH_KEY, *fill_rules
    )


def interpolate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null prices by linear interpolation between the nearest non-null prices."""
    filled_df = fill.interpolate(load_panel(spark, data_dir), INSTRUMENT_KEY, PRICE)
    return filled_df.select(*INSTRUMENT_MONTH_KEY, PRICE, "imputed")


def drop_sparse_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the panel rows that are at least half non-null, and report how many were dropped."""
    output = JobOutput(spark, "drop_sparse_rows", out_dir)
    panel_df = output.watch(
        load_panel(spark, data_dir),
        "panel",
        rows="count(*)",
        dropped=f"count_if(NOT {min_non_null_condition(PANEL_DATA_COLUMNS)})",
    )
    dense_df = project(
        drop_sparse(panel_df, PANEL_DATA_COLUMNS),
        *INSTRUMENT_MONTH_KEY,
        *PANEL_VALUES,
        present_cells=count_non_null(PANEL_DATA_COLUMNS),
    )
    written_df = output.write("dense_rows", dense_df)
    output.report()
    return written_df
