"""Jobs that serve forecast requests, and the lookups used to build the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import (
    CANDIDATE_MODELS,
    FX_RATES,
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    NAIVE,
    PRICE,
    REQUEST_RANGE,
    SPLITS,
)
from troycast.forecasting import requests
from troycast.forecasting.backtest import compute_errors_by_horizon
from troycast.forecasting.service import ForecastService
from troycast.forecasting.state import (
    STATE,
    monthly_states,
    start_states,
    with_price_history,
)
from troycast.functions.prices import confidence_percent
from troycast.functions.series import history_predictors
from troycast.functions.sql import literal
from troycast.models.releases import ReleaseStore
from troycast.models.scoring import score_release
from troycast.operators import metrics
from troycast.operators.frames import derive, project, summarize
from troycast.plans.evaluation import select_best_model
from troycast.plans.features import publish_splits, read_splits
from troycast.plans.inputs import load_live_release, load_panel, load_splits
from troycast.plans.panels import read_accepted_panel
from troycast.plans.stages import run_all_stages
from troycast.plans.training import MODEL_FOLDER, fit_tree_models, read_best_model
from troycast.sources.folders import checkpoint
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import read_table

# Fallback price in USD per gram for an instrument with no earlier month.
DEFAULT_ANCHOR_PRICE = 70.0
BACKTEST_HORIZONS = 12


def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's month string and parse it into a date."""
    return requests.validate(read_table(spark, data_dir, "forecast_requests"))


def fx_rates_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FX rates from the latest panel row at or before each valid request's month."""
    rates_df = load_panel(spark, data_dir).select(
        *INSTRUMENT_MONTH_KEY, *FX_RATES.values()
    )
    joined_df = requests.look_back(
        validate_forecast_requests(spark, data_dir), rates_df, strict=False
    )
    return project(
        joined_df, "request_id", "month_start AS rates_month", *FX_RATES.values()
    )


def anchor_price_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of the latest panel row before each valid request's month, or a default."""
    prices_df = load_panel(spark, data_dir).select(*INSTRUMENT_MONTH_KEY, PRICE)
    return project(
        requests.look_back(
            validate_forecast_requests(spark, data_dir), prices_df, strict=True
        ),
        "request_id",
        anchor_month="month_start",
        anchor_price=f"if(isnull(month_start), {literal(DEFAULT_ANCHOR_PRICE)}, {PRICE})",
        defaulted="isnull(month_start)",
    )


def trailing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable prices from the last 13 panel rows before each valid request's month."""
    panel_df = with_price_history(load_panel(spark, data_dir))
    history_df = panel_df.select(*INSTRUMENT_MONTH_KEY, "prices", "price_month")
    joined_df = requests.look_back(
        validate_forecast_requests(spark, data_dir), history_df, strict=True
    )
    return project(
        joined_df, "request_id", "coalesce(prices, array()) AS prices", "price_month"
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the six price predictors from each request's price history, even if partial."""
    history_df = trailing_price_history(spark, data_dir).filter(
        "isnotnull(price_month)"
    )
    predictors = history_predictors("prices")
    return project(history_df, "request_id", price_count="size(prices)", **predictors)


def request_start_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's initial state: recent prices and last known economic predictors."""
    requests_df = requests.valid_only(validate_forecast_requests(spark, data_dir))
    states_df = start_states(
        requests.questions(requests_df), monthly_states(load_panel(spark, data_dir))
    )
    joined_df = requests.attach_answers(requests_df, states_df, "inner")
    return joined_df.select("request_id", *requests.QUESTION, *STATE)


def answer_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write a JSON response per request with the price, confidence, per-model prices and FX rates.

    A request that cannot be served gets the reason as its ``status`` and does not block others. To
    serve a release published by ``retrain_and_forecast``, pass its ``models`` directory as
    ``models_dir``.
    """
    service = load_live_service(spark, data_dir, models_dir)
    responses_df = service.answer(_materialize_requests(spark, data_dir))
    return JobOutput(spark, "answer_forecast_requests", out_dir).write(
        "answers", responses_df, "json"
    )


def audit_forecast_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast responses with actual prices, per instrument and year.

    A response is ``settled`` once its target month has a positive price. For settled responses,
    forecast error is compared with a naive baseline (the last known price), and stated confidence
    with the confidence implied by the realized error.
    """
    requests_df = requests.valid_only(validate_forecast_requests(spark, data_dir))
    request_counts_df = summarize(requests_df, requests.QUESTION, askers="count(*)")
    actuals_df = project(
        load_panel(spark, data_dir).filter(f"{PRICE} > 0"),
        *INSTRUMENT_KEY,
        target_month="month_start",
        actual=PRICE,
    )
    forecasts_df = (
        load_live_service(spark, data_dir)
        .forecasts(requests_df)
        .filter("isnotnull(best_model)")
    )
    join_keys = list(requests.QUESTION)
    errors_df = derive(
        forecasts_df.join(request_counts_df, join_keys).join(
            actuals_df, join_keys, "left"
        ),
        year_no="year(target_month)",
        error="prediction - actual",
    )

    def weighted_mean(expr: str) -> str:
        weight = f"if(isnull(actual) OR isnull({expr}), NULL, askers)"
        return f"sum({weight} * ({expr})) / sum({weight})"

    return summarize(
        errors_df,
        [*INSTRUMENT_KEY, "year_no"],
        answered="sum(askers)",
        settled="sum(if(isnull(actual), 0, askers))",
        mae=weighted_mean("abs(error)"),
        rmse=f"sqrt({weighted_mean('error * error')})",
        naive_mae=weighted_mean("abs(anchor_price - actual)"),
        stated_confidence=weighted_mean(confidence_percent("prediction", "val_rmse")),
        earned_confidence=weighted_mean(confidence_percent("prediction", "abs(error)")),
    )


def compounded_forecast_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests with prices obtained by compounding returns along the forecast path."""
    requests_df = validate_forecast_requests(spark, data_dir)
    return load_live_service(spark, data_dir).answer_compounded(requests_df)


def recursive_forecast_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every instrument recursively through the last month of the request range."""
    return load_live_service(spark, data_dir).paths(REQUEST_RANGE.last)


def multi_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ensemble at horizons of 1 to 12 months, using each test month as an origin."""
    panel_df = load_panel(spark, data_dir)
    release = load_live_release(spark, data_dir)
    return compute_errors_by_horizon(
        panel_df, release, SPLITS["test"], BACKTEST_HORIZONS
    )


def retrain_and_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain on the stored panels, publish the models as the live release, and serve requests.

    Each run with the same ``out_dir`` adds a release to ``models`` with a scorecard per instrument,
    falling back to the pooled scorecard for instruments with no validation rows. Responses are
    those of ``answer_forecast_requests`` plus a ``release_no`` column.
    """
    output = JobOutput(spark, "retrain_and_forecast", out_dir)
    publish_splits(output, load_splits(spark, data_dir))
    splits_df, predictors = read_splits(output)
    release = fit_tree_models(output, splits_df, predictors)
    instruments_df = (
        read_table(spark, data_dir, "stored_panels").select(*INSTRUMENT_KEY).distinct()
    )
    scored_df = checkpoint(score_release(splits_df, release).drop(*predictors))
    scorecards_df = metrics.build_scorecards_with_fallback(
        scored_df, instruments_df, (*CANDIDATE_MODELS, NAIVE)
    )
    models_dir = output.path(MODEL_FOLDER)
    release_no = ReleaseStore(spark, data_dir, models_dir).publish(
        release, scorecards_df
    )
    responses_df = load_live_service(spark, data_dir, models_dir).answer(
        _materialize_requests(spark, data_dir)
    )
    written_df = output.write(
        "answers", derive(responses_df, release_no=literal(release_no)), "json"
    )
    output.report(release_no=release_no)
    return written_df


def forecast_from_raw_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = "feeds",
) -> DataFrame:
    """Serve requests from the panel and models built by ``run_all_stages``, running it if needed.

    The best model from training serves all instruments. With the same ``out_dir``, stages rerun
    only when their inputs change, so later requests incur only the cost of inference.
    """
    output = JobOutput(spark, "forecast_from_raw_feeds", out_dir)
    run_all_stages(spark, data_dir, output.root, source)
    panel_df = read_accepted_panel(output)
    best_model = read_best_model(output)
    best_models_df = derive(
        panel_df.select(*INSTRUMENT_KEY).distinct(),
        best_model=literal(best_model.model_name),
        val_rmse=literal(best_model.val_rmse),
    )
    service = ForecastService.of(
        load_live_release(spark, output.path(MODEL_FOLDER)), panel_df, best_models_df
    )
    return output.write(
        "answers", service.answer(_materialize_requests(spark, data_dir)), "json"
    )


def load_live_service(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> ForecastService:
    """Build a forecast service from the stored panels, live models and their latest scorecards."""
    release_dir = (
        ReleaseStore(spark, data_dir, models_dir).live_folder()
        if models_dir
        else data_dir
    )
    panel_df = load_panel(spark, data_dir)
    return ForecastService.of(
        load_live_release(spark, release_dir),
        panel_df,
        select_best_model(spark, release_dir),
    )


def _materialize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eagerly checkpoint the validated requests, since serving reads them several times."""
    return checkpoint(validate_forecast_requests(spark, data_dir))
