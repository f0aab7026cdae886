"""Jobs that validate stored panels and saved models. Failed checks are reported, never raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troycast.domain import INSTRUMENT_KEY, INSTRUMENT_MONTH_KEY
from troycast.functions.dates import in_range
from troycast.functions.sql import case_when
from troycast.models.registry import check_manifests
from troycast.operators import quality
from troycast.operators.frames import derive, project, run_concurrently, summarize
from troycast.operators.joins import Lookup
from troycast.plans.inputs import load_panel
from troycast.sources.folders import checkpoint
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import read_table


def check_model_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved models whose predictor list includes a label, a time key or an unknown column."""
    return check_manifests(read_table(spark, data_dir, "model_registry"))


def check_unique_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panels with duplicate months."""
    return quality.run_check(load_panel(spark, data_dir), quality.unique_months())


def check_flat_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale prices: count flat months, and fail a panel with more than five flat years."""
    return quality.run_check(load_panel(spark, data_dir), quality.flat_prices())


def check_extreme_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-over-month price drops of more than 50%."""
    return quality.run_check(load_panel(spark, data_dir), quality.extreme_drops())


def check_range_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn when a monitored year range has too few distinct prices."""
    in_monitored_range = " OR ".join(
        in_range("month_start", span) for span in quality.MONITORED_RANGES.values()
    )
    panel = load_panel(spark, data_dir).filter(in_monitored_range)
    measures = quality.compute_check_measures(panel, [quality.range_variation()])
    return project(measures, *INSTRUMENT_KEY, "inline(ranges)")


def check_price_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panels with a price below one dollar per gram."""
    results = quality.run_check(load_panel(spark, data_dir), quality.price_floor())
    return results.withColumnRenamed("first_month_below", "first_month")


def check_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each panel covers the full study range without gaps."""
    return quality.run_check(load_panel(spark, data_dir), quality.timeline())


def check_stored_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panels whose months were not stored in ascending order."""
    measures = quality.count_out_of_order_rows(
        read_table(spark, data_dir, "stored_panels")
    )
    return derive(measures, status=quality.stored_order().status)


def panel_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all panel checks, quarantine the instruments that fail and publish the rest.

    A single partitioned write produces ``gated/outcome=published`` and ``gated/outcome=quarantined``.
    ``findings`` records each check's observed value, threshold and status for every instrument.
    """
    output = JobOutput(spark, "panel_quality_gate", out_dir)
    stored_panels = read_table(spark, data_dir, "stored_panels")
    checks = (*quality.PANEL_CHECKS, quality.stored_order())
    panel_measures = quality.compute_check_measures(load_panel(spark, data_dir), checks)
    measures = checkpoint(
        panel_measures.join(
            quality.count_out_of_order_rows(stored_panels), *INSTRUMENT_KEY
        )
    )
    check_results = project(
        measures,
        *INSTRUMENT_KEY,
        failed=quality.check_names_with_status(checks, "fail"),
        warned=quality.check_names_with_status(checks, "warn"),
    )
    outcome = case_when({"published": "size(failed) = 0"}, "quarantined")
    with_outcome = Lookup(
        project(check_results, *INSTRUMENT_KEY, outcome=outcome)
    ).restrict(stored_panels, "row_id")
    # Published instruments need no salt: with no duplicate months, each can be sorted in one task.
    salt = F.expr("if(outcome = 'published', NULL, row_id)")
    repartitioned = with_outcome.select(*stored_panels.columns, "outcome").repartition(
        *INSTRUMENT_KEY, salt
    )
    sorted_df = repartitioned.sortWithinPartitions("outcome", *INSTRUMENT_MONTH_KEY)
    gated, _ = run_concurrently(
        spark,
        lambda: output.write("gated", sorted_df, partition_by=["outcome"]),
        lambda: output.write("findings", quality.findings(measures, checks)),
    )
    published = gated.filter("outcome = 'published'")
    published_counts = summarize(published, INSTRUMENT_KEY, row_count="count(*)")
    status = case_when({"fail": "size(failed) > 0", "warn": "size(warned) > 0"}, "pass")
    return project(
        check_results.join(published_counts, *INSTRUMENT_KEY, "left"),
        *INSTRUMENT_KEY,
        f"{status} AS status",
        "failed",
        "warned",
        published_rows="coalesce(row_count, 0)",
    )
