"""Jobs that derive predictors and labels, split them by time and refresh them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import (
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    LABEL,
    PREDICTORS,
    PRICE,
    RETURN_HORIZONS,
    SPLITS,
)
from troycast.functions.numbers import snap_to_zero
from troycast.functions.sql import array_expr, literal, struct_expr
from troycast.models.ridge import standardize
from troycast.operators import features
from troycast.operators.changes import IS_DELETION, find_changes
from troycast.operators.columns import derive_where_null
from troycast.operators.frames import derive, filter_without_pushdown, project
from troycast.operators.joins import Lookup
from troycast.operators.panel import COHORT, deduplicate_by_month, series_keys
from troycast.operators.profile import bin_edges
from troycast.plans.inputs import Feeds, load_panel, load_splits
from troycast.sources.folders import read_json, write_json
from troycast.sources.keyed_table import KeyedTable
from troycast.sources.ledger import TrackedTable
from troycast.sources.outputs import JobOutput, read_folder
from troycast.sources.tables import double_fields

FEATURE_SCHEMA = f"instrument_id bigint, month_start date, {double_fields(PRICE, *features.FEATURES)}"
PREDICTOR_LIST_FILE = "predictors.json"
DERIVED_COLUMNS = ("log_price", "cpi_yoy", "real_rate", "yield_spread")

_SNAP_TO_ZERO_EXPRS = {name: snap_to_zero(name) for name in DERIVED_COLUMNS}


def macro_rate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation, the real rate, the yield spread and one-month lag features per panel row."""
    current_cols = ("cpi_yoy", "real_rate", "yield_spread")
    lagged_cols = ("cpi_yoy_lag1", "real_rate_lag1", "policy_rate_lag1")
    rate_exprs = {name: snap_to_zero(name) for name in current_cols + lagged_cols}
    return project(
        _load_panel_with_measures(spark, data_dir), *INSTRUMENT_MONTH_KEY, **rate_exprs
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log price, trailing returns and next month's return per panel row."""
    trailing_return_cols = (f"return_{horizon}m" for horizon in RETURN_HORIZONS)
    return _load_panel_with_measures(spark, data_dir).select(
        *INSTRUMENT_MONTH_KEY, "log_price", *trailing_return_cols, LABEL
    )


def rolling_price_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-month moving average, its ratio to the price, and volatility per panel row."""
    return _load_panel_with_measures(spark, data_dir).select(
        *INSTRUMENT_MONTH_KEY, "ma3", "ma3_ratio", "volatility_3m"
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the eleven predictors and the label per stored panel month, dropping incomplete rows."""
    output = JobOutput(spark, "build_feature_table", out_dir)
    return publish_features(output, load_panel(spark, data_dir))


def split_by_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature rows as train, val and test sets by month, with the predictor list."""
    output = JobOutput(spark, "split_by_time", out_dir)
    return publish_splits(output, load_splits(spark, data_dir))


def features_from_raw_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write splits from the raw feeds in a single plan, for accepted instruments only."""
    panel = Feeds.read(spark, data_dir).panel(keep_cohorts=True).filter("accepted")
    splits = features.assign_splits(
        features.feature_table(panel, series_keys(panel)).drop(COHORT)
    )
    return publish_splits(JobOutput(spark, "features_from_raw_feeds", out_dir), splits)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and price range of each instrument's train, val and test sets."""
    return features.summarize_splits(load_splits(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the predictors in all splits using statistics from the train split only."""
    splits = load_splits(spark, data_dir).drop(PRICE)
    return standardize(splits, features.filter_split(splits, "train"))


def approx_predictor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 255 approximate quantile bin edges for each predictor from the train split."""
    edges = bin_edges(
        features.filter_split(load_splits(spark, data_dir), "train"), PREDICTORS
    )
    return project(
        edges.selectExpr("*", "posexplode(edges) AS (position, edge)"),
        predictor="column_name",
        edge_no="position + 1",
        row_count="row_count",
        edge_value="edge",
    )


def refresh_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the features in ``out_dir`` after panel files are added or removed.

    The first run is a full build. A new month affects the previous month's label and later months'
    lags, so each instrument is recomputed only from the month before its earliest change, reading
    the lookback those rows require. Only changed rows are written.
    ``change_kind`` records the last change a refresh made to the row, or ``kept`` if there was none.
    """
    output = JobOutput(spark, "refresh_feature_table", out_dir)
    schema = f"{FEATURE_SCHEMA}, change_kind string"
    table = KeyedTable(
        spark, output.path("current_features"), INSTRUMENT_MONTH_KEY, schema
    )
    processed_version = table.note()
    panels = TrackedTable(
        output,
        data_dir,
        "stored_panels",
        INSTRUMENT_KEY,
        processed_version,
        ["month_start"],
    )
    if not table.exists():
        initial_features = features.feature_table(deduplicate_by_month(panels.rows))
        table.replace(
            derive(initial_features, change_kind="'kept'"), note=panels.version
        )
    elif processed_version != panels.version:
        stale_from = f"add_months(month_start, -{features.MONTHS_AHEAD})"
        affected = Lookup(
            project(
                panels.changed_since(processed_version),
                *INSTRUMENT_KEY,
                stale_from=stale_from,
            )
        )
        panel_with_lookback = panels.rows_of(affected, "row_id").filter(
            f"month_start >= add_months(stale_from, -{features.MONTHS_BACK})"
        )
        # Rows before ``stale_from`` lack a full lookback window and are dropped as incomplete.
        recomputed = features.feature_table(deduplicate_by_month(panel_with_lookback))
        stale = table.rows_of(affected).filter("month_start >= stale_from")
        changes = find_changes(stale, recomputed, INSTRUMENT_MONTH_KEY)
        table.merge(changes, delete_when=IS_DELETION, note=panels.version)
    return table.read()


def backfill_derived_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing derived values in ``out_dir`` without overwriting existing values."""
    output = JobOutput(spark, "backfill_derived_values", out_dir)
    return backfill_derived(output, load_panel(spark, data_dir))


def backfill_derived(output: JobOutput, panel: DataFrame) -> DataFrame:
    """Backfill nulls and insert new months in the ``derived_values`` table, and return it.

    The table holds log prices, inflation, real rates and yield spreads. Existing values are never
    overwritten, so the real rate is computed from the inflation in the same row. ``filled`` lists
    the columns populated by the row's latest backfill. The first call creates the table.
    """
    derived = features.with_measures(panel).select(
        *INSTRUMENT_MONTH_KEY, "policy_rate", *DERIVED_COLUMNS
    )
    initial_rows = project(
        derived,
        *INSTRUMENT_MONTH_KEY,
        **_SNAP_TO_ZERO_EXPRS,
        filled="array()::array<string>",
    )
    path = output.path("derived_values")
    table = KeyedTable(output.spark, path, INSTRUMENT_MONTH_KEY, initial_rows.schema)
    if not table.exists():
        table.replace(initial_rows)
        return table.read()
    incoming = project(derived, *INSTRUMENT_MONTH_KEY, fresh="struct(*)")
    joined = incoming.join(table.read(), list(INSTRUMENT_MONTH_KEY), "left")
    fill_exprs = {name: f"fresh.{name}" for name in DERIVED_COLUMNS}
    fill_exprs["real_rate"] = "fresh.policy_rate - cpi_yoy"
    backfilled = derive_where_null(
        derive(
            joined, is_new="isnull(filled)", old=f"struct({', '.join(DERIVED_COLUMNS)})"
        ),
        **{name: snap_to_zero(expr) for name, expr in fill_exprs.items()},
    )
    filled_name_exprs = (
        f"if(isnull(old.{c}) AND isnotnull({c}), '{c}', NULL)"
        for c in sorted(DERIVED_COLUMNS)
    )
    flagged = derive(
        backfilled, filled=f"array_compact({array_expr(filled_name_exprs)})"
    )
    table.merge(filter_without_pushdown(flagged, "is_new OR size(filled) > 0"))
    return table.read()


def publish_features(output: JobOutput, panel: DataFrame) -> DataFrame:
    """Write a panel's feature table, and report the incomplete rows and the months covered."""
    month_if_complete = f"if({features.IS_COMPLETE_SQL}, month_start, NULL)"
    measures = output.watch(
        features.with_measures(panel).select(
            *INSTRUMENT_MONTH_KEY, PRICE, *features.FEATURES
        ),
        "features",
        rows=f"count({month_if_complete})",
        dropped_as_incomplete=f"count_if(NOT {features.IS_COMPLETE_SQL})",
        first_month=f"min({month_if_complete})",
        last_month=f"max({month_if_complete})",
    )
    written = output.write("features", features.select_complete_features(measures))
    output.report()
    return written


def read_features(output: JobOutput) -> DataFrame:
    """Read the table written by ``publish_features``."""
    return read_folder(output.spark, output.path("features"), FEATURE_SCHEMA)


def publish_splits(output: JobOutput, splits: DataFrame) -> DataFrame:
    """Write the rows partitioned by split, save the predictor list, and report split statistics."""

    def build_split_stats_expr(split_name: str) -> str:
        month_expr = f"if(split_name = {literal(split_name)}, month_start, NULL)"
        return struct_expr(
            rows=f"count({month_expr})",
            first_month=f"min({month_expr})",
            last_month=f"max({month_expr})",
        )

    predictors = features.predictor_columns(splits)
    features.validate_no_leakage(predictors)
    observed = output.watch(
        splits, "splits", **{name: build_split_stats_expr(name) for name in SPLITS}
    )
    written = output.write("splits", observed, partition_by=["split_name"])
    write_json(output.spark, output.path(PREDICTOR_LIST_FILE), predictors)
    output.report()
    return written


def read_splits(output: JobOutput) -> tuple[DataFrame, list[str]]:
    """Read the splits and the predictor list written by ``publish_splits``."""
    predictors = read_json(output.spark, output.path(PREDICTOR_LIST_FILE))
    features.validate_no_leakage(predictors)
    value_fields = double_fields(PRICE, *predictors, LABEL)
    schema = (
        f"instrument_id bigint, month_start date, {value_fields}, split_name string"
    )
    return read_folder(output.spark, output.path("splits"), schema), predictors


def _load_panel_with_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_measures(load_panel(spark, data_dir))
