"""Compare models by their scorecards and select the one that serves forecasts.

Only ``CANDIDATE_MODELS`` are eligible. They are ranked by lowest validation MAE, with ties broken
by their declared order. Duplicate scorecard rows count once and NaN is treated as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from troycast.domain import (
    CANDIDATE_MODELS,
    FITTED_MODELS,
    INSTRUMENT_KEY,
    NAIVE,
    SPLITS,
)
from troycast.functions.numbers import nan_to_null
from troycast.functions.prices import display_r2
from troycast.functions.sql import (
    array_expr,
    case_when,
    is_in,
    literal,
    over,
    struct_expr,
)
from troycast.operators.frames import derive, project, summarize

_IS_ELIGIBLE = (
    f"({is_in('model_name', CANDIDATE_MODELS)} AND isnotnull({nan_to_null('val_mae')}))"
)
_RANKING_KEY = struct_expr(
    is_out=f"NOT {_IS_ELIGIBLE}",
    val_mae="val_mae",
    place=f"array_position({literal(CANDIDATE_MODELS)}, model_name)",
)


def rank_candidates(scorecards: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the candidates per key and compute their improvement over the naive baseline."""
    model_metrics = _select_model_metrics(
        scorecards, keys, (*CANDIDATE_MODELS, NAIVE), ["val_mae"]
    )
    ranked = derive(
        model_metrics,
        rank_no=f"row_number() {over(keys, _RANKING_KEY)}",
        baseline=f"max(if(model_name = {literal(NAIVE)}, val_mae, NULL)) {over(keys)}",
    )
    with_improvement = derive(
        ranked.filter(_IS_ELIGIBLE),
        improvement_pct="try_divide(baseline - val_mae, baseline) * 100",
    )
    verdict = case_when(
        {"IMPROVES": "improvement_pct > 0", "WORSE": "improvement_pct <= 0"}
    )
    return derive(with_improvement, verdict=verdict).drop("baseline")


def mark_best(scorecards: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_best`` to scorecards with one row per key and model."""
    return derive(
        scorecards,
        is_best=f"{_IS_ELIGIBLE} AND row_number() {over(keys, _RANKING_KEY)} = 1",
    )


def mark_best_across_releases(scorecards: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_best`` to scorecards with one row per key, ``release_no`` and model.

    Ties go to the latest release. Errors that differ only by floating-point summation order are tied.
    """
    min_mae = f"min(if({_IS_ELIGIBLE}, val_mae, NULL)) {over(keys)}"
    flagged = derive(
        scorecards, leads=f"{_IS_ELIGIBLE} AND val_mae <= (1 + 1e-13D) * {min_mae}"
    )
    order_by = f"leads DESC, release_no DESC, array_position({literal(CANDIDATE_MODELS)}, model_name)"
    return derive(
        flagged, is_best=f"leads AND row_number() {over(keys, order_by)} = 1"
    ).drop("leads")


def compute_overfit_gaps(scorecards: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each fitted model's ``gap``: validation MAE minus train MAE."""
    model_metrics = _select_model_metrics(
        scorecards, keys, FITTED_MODELS, ["train_mae", "val_mae"]
    )
    return derive(model_metrics, gap="val_mae - train_mae")


def select_best_from_latest_run(
    scorecards: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Return the ``best_model`` of each key's highest ``run_no``, or no row if none is eligible."""
    candidate_struct = struct_expr(
        latest_first="-bigint(run_no)",
        standing=_RANKING_KEY,
        run_no="run_no",
        best_model="model_name",
        val_rmse=nan_to_null("val_rmse"),
        val_r2=nan_to_null("val_r2"),
    )
    best_models = summarize(scorecards, keys, winner=f"min({candidate_struct})")
    return project(
        best_models.filter("NOT winner.standing.is_out"),
        *keys,
        run_no="winner.run_no",
        best_model="winner.best_model",
        val_mae="winner.standing.val_mae",
        val_rmse="winner.val_rmse",
        val_r2="winner.val_r2",
        accuracy=display_r2("winner.val_r2"),
    )


def get_display_scores(
    scorecards: DataFrame, keys: Sequence[str] = INSTRUMENT_KEY
) -> DataFrame:
    """Return ``shown_r2`` for each key's latest run: a map of model to display R squared per split."""
    score_entry = struct_expr(
        key="model_name",
        value=array_expr(display_r2(f"{split}_r2") for split in SPLITS),
    )
    runs = summarize(
        scorecards, [*keys, "run_no"], entries=f"sort_array(collect_set({score_entry}))"
    )
    return summarize(runs, keys, shown_r2="map_from_entries(max_by(entries, run_no))")


def _select_model_metrics(
    scorecards: DataFrame,
    keys: Sequence[str],
    models: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Select distinct metrics per key for the given models, bounding downstream window sizes."""
    filtered = scorecards.filter(is_in("model_name", models))
    return project(
        filtered, *keys, "model_name", **{c: nan_to_null(c) for c in columns}
    ).distinct()
