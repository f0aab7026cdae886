"""Jobs that forecast with the linear model only, requiring no tree models or scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import INSTRUMENT_KEY, REQUEST_RANGE, SPLITS
from troycast.forecasting import pipeline
from troycast.forecasting.backtest import compute_linear_errors_by_horizon
from troycast.forecasting.linear import forecast_linear_recursive
from troycast.forecasting.state import dated_path, latest_states, monthly_states
from troycast.models import ridge
from troycast.models.pooled import NoTrainRows
from troycast.operators.features import filter_split, validate_no_leakage
from troycast.operators.frames import spread
from troycast.plans.forecasts import BACKTEST_HORIZONS
from troycast.plans.inputs import load_panel, load_splits
from troycast.plans.training import MODEL_FOLDER
from troycast.sources.outputs import JobOutput, read_folder
from troycast.sources.tables import double_fields, read_table

_PATH_SCHEMA = """
    instrument_id bigint, step_no int, month_start date, predicted_return double, clipped boolean,
    price double"""
_BACKTEST_SCHEMA = f"""
    instrument_id bigint, horizon int, origin_count bigint, {double_fields("mae", "rmse", "naive_mae")}"""
_PREDICTION_SCHEMA = f"""
    instrument_id bigint, month_start date, target_month date,
    {double_fields("predicted_return", "predicted_price", "actual_price")}"""


def ridge_forecast_paths(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Run a recursive ridge forecast for every instrument through the end of the request range.

    The model is fitted, saved and reloaded, unless ``models_dir`` points to the ``models``
    directory of an earlier fit. Returns an empty DataFrame if there are no training rows to fit on.
    """
    output = JobOutput(spark, "ridge_forecast_paths", out_dir)
    if (model := _load_or_fit_model(output, data_dir, models_dir)) is None:
        return read_folder(spark, [], _PATH_SCHEMA)
    states_df = latest_states(
        monthly_states(load_panel(spark, data_dir)), REQUEST_RANGE.last
    )
    return dated_path(
        forecast_linear_recursive(spread(states_df, INSTRUMENT_KEY), model)
    )


def ridge_horizon_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Backtest the ridge model at horizons of 1 to 12 months, using each test month as an origin.

    Rows align with ``multi_horizon_backtest``, so comparing the two shows at which horizons the
    tree models justify their cost. Uses the same model as ``ridge_forecast_paths``, and returns an
    empty DataFrame if none is available.
    """
    output = JobOutput(spark, "ridge_horizon_backtest", out_dir)
    if (model := _load_or_fit_model(output, data_dir, models_dir)) is None:
        return read_folder(spark, [], _BACKTEST_SCHEMA)
    panel_df = spread(load_panel(spark, data_dir), INSTRUMENT_KEY)
    return compute_linear_errors_by_horizon(
        panel_df, model, SPLITS["test"], BACKTEST_HORIZONS
    )


def apply_saved_forecaster(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Predict next month's price for every panel month with all predictors, including the latest.

    Feature engineering, the predictor list, scaling and the linear model are fitted and saved as
    one ``PipelineModel``, which is reloaded and applied. Fitting is skipped if ``models_dir``
    points to the ``models`` directory of an earlier run. Returns an empty DataFrame if there are no
    training rows to fit on.
    """
    panel_df = read_table(spark, data_dir, "stored_panels")
    if models_dir is None:
        try:
            pipeline_model = pipeline.build_forecaster(pipeline.RidgeRegressor()).fit(
                panel_df
            )
        except NoTrainRows:
            return read_folder(spark, [], _PREDICTION_SCHEMA)
        models_dir = JobOutput(spark, "apply_saved_forecaster", out_dir).path(
            MODEL_FOLDER
        )
        pipeline.save_forecaster(spark, pipeline_model, f"{models_dir}/forecaster")
    return pipeline.load_forecaster(spark, f"{models_dir}/forecaster").transform(
        panel_df
    )


def _load_or_fit_model(
    output: JobOutput, data_dir: str, models_dir: str | None
) -> ridge.RidgeModel | None:
    """Load the ridge model from ``models_dir`` if given, otherwise fit and save a new one.

    Returns ``None`` if there are no training rows to fit on.
    """
    spark = output.spark
    if models_dir is None:
        fitted_model = ridge.fit_pooled(
            filter_split(load_splits(spark, data_dir), "train")
        )
        if fitted_model is None:
            return None
        models_dir = output.path(MODEL_FOLDER)
        ridge.save_model(spark, fitted_model, f"{models_dir}/ridge")
    model = ridge.load_model(spark, f"{models_dir}/ridge")
    validate_no_leakage(model.scaling.predictors, "the saved linear model")
    return model
