"""Jobs that score saved models, measure their errors and compare their scorecards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from troycast.domain import (
    BOOSTERS,
    CANDIDATE_MODELS,
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    LABEL,
    NAIVE,
    PREDICTORS,
    PRICE,
    SPLIT_METRICS,
    SPLITS,
    TREE_MODELS,
)
from troycast.functions.numbers import count_non_null
from troycast.functions.prices import apply_log_return
from troycast.functions.series import change
from troycast.functions.sql import literal
from troycast.models import node_scoring, scoring
from troycast.models.boosting import BoostSettings
from troycast.models.registry import Registry, Release
from troycast.operators import metrics, quotes, selection
from troycast.operators.features import (
    assign_splits,
    feature_table,
    build_features_for_span,
)
from troycast.operators.frames import derive, project, spread, summarize
from troycast.operators.offsets import monthly_series
from troycast.operators.profile import approximate_quantiles
from troycast.plans.inputs import load_live_release, load_panel, load_splits
from troycast.sources.outputs import JobOutput
from troycast.sources.tables import read_table

log = logging.getLogger(__name__)

COMPARED_MODELS = (*CANDIDATE_MODELS, NAIVE)
ERROR_PERCENTILES = (50, 90, 99)
TRAINING_RUN_KEY = ("instrument_id", "run_no")


def score_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's log return for every feature row with each live model and the ensemble."""
    features = feature_table(load_panel(spark, data_dir))
    scored = scoring.score_release(features, load_live_release(spark, data_dir))
    return scored.select(*INSTRUMENT_MONTH_KEY, *CANDIDATE_MODELS)


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors for the live models and the naive baseline per instrument and split."""
    scored = _scored_splits(spark, data_dir)
    return metrics.compute_forecast_errors(
        scored, [*INSTRUMENT_KEY, "split_name"], COMPARED_MODELS
    )


def pooled_metrics_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nine metrics for the live models and the baseline, pooled across instruments."""
    scorecard = metrics.build_pooled_scorecard(
        _scored_splits(spark, data_dir), COMPARED_MODELS
    )
    return JobOutput(spark, "pooled_metrics_table", out_dir).write("metrics", scorecard)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute price error per model and split."""
    probabilities = [percentile / 100 for percentile in ERROR_PERCENTILES]
    error_quantiles = metrics.summarize_models(
        _scored_splits(spark, data_dir),
        ["split_name"],
        COMPARED_MODELS,
        row_count="count(*)",
        quantiles=approximate_quantiles("abs(price_error)", probabilities),
    )
    return project(
        error_quantiles.selectExpr(
            "*", "posexplode(quantiles) AS (position, abs_error)"
        ),
        "model_name",
        "split_name",
        f"{literal(ERROR_PERCENTILES)}[position] AS percentile_no",
        "row_count",
        "abs_error",
    )


def backtest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual next-month price and each live model's prediction for every test month."""
    return backtest(load_panel(spark, data_dir), load_live_release(spark, data_dir))


def backtest_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict prices on the test split with every saved release, live or not.

    A model that requires a missing predictor is reported in the ``cannot_score`` table and
    predicts null; its release's ensemble uses the remaining ``members``.
    """
    registry = Registry.read(spark, data_dir)
    _report_unusable_models(JobOutput(spark, "backtest_releases", out_dir), registry)
    test_df = build_features_for_span(
        spread(load_panel(spark, data_dir), INSTRUMENT_KEY), SPLITS["test"]
    )
    predicted_returns = node_scoring.score_releases(
        test_df, registry, kept=[*INSTRUMENT_MONTH_KEY, PRICE]
    )
    scored = scoring.with_ensemble(predicted_returns, lenient=True)
    price_exprs = {name: apply_log_return(PRICE, name) for name in CANDIDATE_MODELS}
    member_count = count_non_null(TREE_MODELS)
    return project(
        scored, "release_no", *INSTRUMENT_MONTH_KEY, members=member_count, **price_exprs
    )


def rescore_releases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write new scorecards for every saved release and flag each instrument's best model overall.

    A model that requires a missing predictor is reported in the ``cannot_score`` table.
    Neither it nor its release's ensemble gets any metrics; other models are unaffected.
    """
    output = JobOutput(spark, "rescore_releases", out_dir)
    registry = Registry.read(spark, data_dir)
    _report_unusable_models(output, registry)
    splits = assign_splits(
        feature_table(spread(load_panel(spark, data_dir), INSTRUMENT_KEY))
    )
    passthrough_cols = [*INSTRUMENT_MONTH_KEY, PRICE, LABEL]
    predicted_returns = node_scoring.score_releases(
        splits, registry, kept=passthrough_cols
    )
    scored = scoring.with_ensemble(assign_splits(predicted_returns))
    group_keys = [*INSTRUMENT_KEY, "release_no"]
    scorecards = project(
        metrics.scorecards(scored, group_keys, CANDIDATE_MODELS),
        *group_keys,
        "model_name",
        "isnotnull(coalesce(train_mae, val_mae, test_mae)) AS can_score",
        *SPLIT_METRICS,
    )
    return output.write(
        "release_scorecards",
        selection.mark_best_across_releases(scorecards, INSTRUMENT_KEY),
    )


def early_stopping_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live booster's validation loss per round and apply early stopping."""
    release = load_live_release(spark, data_dir)
    val_df = build_features_for_span(load_panel(spark, data_dir), SPLITS["val"])
    losses = scoring.compute_losses_by_round(
        val_df, {name: release[name] for name in BOOSTERS}
    )
    return scoring.apply_early_stopping(losses, ["model_name"], BoostSettings.patience)


def naive_baseline_from_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive (no-change) forecast errors per instrument and split from raw quotes only."""
    monthly_aggregates = quotes.aggregate_quotes_by_month(
        read_table(spark, data_dir, "price_quotes")
    )
    error_expr = change(monthly_series(PRICE, INSTRUMENT_KEY), -1)
    errors = derive(quotes.monthly_prices(monthly_aggregates), error=error_expr).filter(
        "isnotnull(error)"
    )
    return summarize(
        assign_splits(errors),
        [*INSTRUMENT_KEY, "split_name"],
        row_count="count(*)",
        **metrics.error_aggregates("error"),
    )


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates of every past training run, and compare each with the baseline."""
    return selection.rank_candidates(
        read_table(spark, data_dir, "model_scorecards"), TRAINING_RUN_KEY
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each instrument's serving model: the best candidate from its latest training run."""
    return selection.select_best_from_latest_run(
        read_table(spark, data_dir, "model_scorecards")
    )


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between validation and train MAE for each fitted model."""
    return selection.compute_overfit_gaps(
        read_table(spark, data_dir, "model_scorecards"), TRAINING_RUN_KEY
    )


def backtest(panel: DataFrame, release: Release) -> DataFrame:
    """Return actual and predicted next-month prices on the test split, using the available models."""
    test_df = build_features_for_span(panel, SPLITS["test"])
    return metrics.backtest_prices(
        scoring.score_release(test_df, release, lenient=True)
    )


def filter_scorable_models(release: Release, release_label: str) -> Release:
    """Filter out models that require unknown predictors, logging a warning for each."""
    missing_by_model = scoring.find_missing_predictors(release, PREDICTORS)
    for name, predictors in missing_by_model.items():
        log.warning(
            "%s of %s cannot score: no predictors %s", name, release_label, predictors
        )
    return {
        name: model for name, model in release.items() if name not in missing_by_model
    }


def _report_unusable_models(output: JobOutput, registry: Registry) -> None:
    unscorable = node_scoring.find_unscorable_models(registry)
    output.write(
        "cannot_score", output.watch(unscorable, "cannot_score", models="count(*)")
    )
    output.report()


def _scored_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_release(
        load_splits(spark, data_dir), load_live_release(spark, data_dir)
    )
