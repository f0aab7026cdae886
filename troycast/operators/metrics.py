"""Error metrics for one-month-ahead forecasts.

A *scored* table has the price, the label and one column of predicted log returns per model. RMSE
and MAE are computed on prices for interpretability. R squared is computed on returns so that a
price trend cannot inflate it. No values are clipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from troycast.domain import (
    CANDIDATE_MODELS,
    INSTRUMENT_KEY,
    LABEL,
    METRICS,
    NAIVE,
    PRICE,
    SPLITS,
)
from troycast.functions.prices import apply_log_return, price_error
from troycast.functions.sql import array_expr, literal, struct_expr
from troycast.operators.frames import collect_bounded, derive, project, summarize

PRICE_ERROR = price_error(PRICE, "predicted_return", LABEL)


def error_aggregates(error: str) -> dict[str, str]:
    """Return the ``rmse`` and ``mae`` aggregate expressions for ``error``."""
    return {"rmse": f"sqrt(avg({error} * {error}))", "mae": f"avg(abs({error}))"}


def r_squared(predicted: str, actual: str) -> str:
    """Return an aggregate expression for R squared, which is null if ``actual`` is constant."""
    unexplained_ratio = (
        f"try_divide(avg(pow({predicted} - {actual}, 2)), var_pop({actual}))"
    )
    return f"if(min({actual}) < max({actual}), 1 - {unexplained_ratio}, NULL)"


def summarize_models(
    scored_df: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate ``predicted_return`` and ``price_error`` per key and ``model_name``.

    The naive baseline needs no prediction column because it always predicts a return of zero.
    """
    returns = array_expr("0D" if name == NAIVE else name for name in models)
    predictions_df = project(
        scored_df,
        *keys,
        PRICE,
        LABEL,
        f"posexplode({returns}) AS (model_no, predicted_return)",
    )
    metrics_df = summarize(
        derive(predictions_df, price_error=PRICE_ERROR),
        [*keys, "model_no"],
        **aggregates,
    )
    return project(
        metrics_df, *keys, f"{literal(models)}[model_no] AS model_name", *aggregates
    )


def compute_forecast_errors(
    scored_df: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mae`` and ``r2`` per key and model."""
    return summarize_models(
        scored_df,
        keys,
        models,
        row_count="count(*)",
        **error_aggregates("price_error"),
        r2=r_squared("predicted_return", LABEL),
    )


def scorecards(
    scored_df: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Pivot each split's three metrics into columns per key and model; empty splits give nulls."""
    pivot_exprs = {
        f"{split}_{metric}": f"max(if(split_name = {literal(split)}, {metric}, NULL))"
        for split in SPLITS
        for metric in METRICS
    }
    errors_df = compute_forecast_errors(scored_df, [*keys, "split_name"], models)
    return summarize(errors_df, [*keys, "model_name"], **pivot_exprs)


def build_pooled_scorecard(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Build a scorecard across all series, with one row per model even if the input is empty."""
    models_df = project(
        scored_df.sparkSession.range(1), model_name=f"explode({literal(models)})"
    )
    return models_df.join(scorecards(scored_df, [], models), "model_name", "left")


def build_scorecards_with_fallback(
    scored_df: DataFrame, keys_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Build a scorecard per key in ``keys_df``; keys without validation rows get the pooled one."""
    keys = keys_df.columns
    per_key_df = scorecards(scored_df, keys, models).filter("isnotnull(val_mae)")
    pooled_rows = collect_bounded(
        scorecards(scored_df, [], models), len(models), "the pooled scorecard"
    )
    pooled_array = array_expr(
        struct_expr(
            **{
                name: "double(NULL)" if x is None else literal(x)
                for name, x in row.items()
            }
        )
        for row in pooled_rows
    )
    fallback_keys_df = keys_df.join(
        scored_df.filter("split_name = 'val'"), keys, "left_anti"
    )
    return per_key_df.unionByName(
        project(fallback_keys_df, *keys, f"inline({pooled_array})")
    )


def backtest_prices(
    scored_df: DataFrame,
    keys: Sequence[str] = INSTRUMENT_KEY,
    models: Sequence[str] = CANDIDATE_MODELS,
) -> DataFrame:
    """Return the ``actual`` price and each model's forecast for the next month, ``target_month``."""
    return project(
        scored_df,
        *keys,
        "month_start",
        target_month="add_months(month_start, 1)",
        actual=apply_log_return(PRICE, LABEL),
        **{name: apply_log_return(PRICE, name) for name in models},
    )
