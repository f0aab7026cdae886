"""Model training jobs. Each saves its fitted models and continues with the reloaded copies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from troycast.domain import (
    ALL_MODELS,
    FOREST,
    INSTRUMENT_KEY,
    INSTRUMENT_MONTH_KEY,
    LABEL,
    PRICE,
    RIDGE,
    SPLIT_METRICS,
    SPLITS,
    MonthRange,
)
from troycast.functions.prices import price_error
from troycast.functions.sql import literal, over
from troycast.models import ridge
from troycast.models.boosting import (
    BOOSTER_SETTINGS,
    Booster,
    BoostSettings,
    Round,
    fit_each,
)
from troycast.models.forest import ForestSettings
from troycast.models.per_series import fit_per_series
from troycast.models.pooled import BINS, NoTrainRows, training_set
from troycast.models.registry import Registry, Release
from troycast.models.rules import describe_tree
from troycast.models.scoring import score, score_release
from troycast.models.trees import TreeModel
from troycast.operators import metrics, selection
from troycast.operators.features import build_features_for_span, filter_split
from troycast.operators.frames import (
    collect_bounded,
    derive,
    project,
    run_concurrently,
    summarize,
)
from troycast.plans.features import publish_splits, read_splits
from troycast.plans.inputs import load_panel, load_splits
from troycast.sources.folders import checkpoint, write_json
from troycast.sources.outputs import JobOutput, read_folder
from troycast.sources.tables import read_table

MODEL_FOLDER = "models"
RIDGE_MODEL = f"{MODEL_FOLDER}/ridge"
PROGRESS_FOLDER = "progress"
RULES_SCHEMA = """
    node_no int, row_count bigint, mean_return double, predictor string, threshold double,
    gain double"""
LEARNING_CURVE_SCHEMA = (
    "round_no int, attempt_no int, train_loss double, val_loss double, kept boolean"
)
WALK_FORWARD_RANGE = MonthRange(SPLITS["val"].first, SPLITS["test"].last)
TUNING_GRID = (
    BoostSettings(),
    BoostSettings(depth=3, row_share=0.75),
    BoostSettings(depth=3, best_first=True, max_leaves=7),
    BoostSettings(
        depth=4, best_first=True, max_leaves=7, row_share=1.0, predictor_share=1.0
    ),
)


def fit_ridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a ridge model pooled across all instruments, returning one row per term."""
    output = JobOutput(spark, "fit_ridge", out_dir)
    model = ridge.fit_pooled(filter_split(load_splits(spark, data_dir), "train"))
    if model is None:
        return spark.createDataFrame([], ridge.TERMS_SCHEMA).drop("term_no")
    _save_ridge(output, model)
    return read_folder(spark, output.path(RIDGE_MODEL), ridge.TERMS_SCHEMA).drop(
        "term_no"
    )


def fit_ridge_per_instrument(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one ridge model per instrument, and save each with its scaling parameters."""
    models_df = ridge.fit_per_key(
        filter_split(load_splits(spark, data_dir), "train"), INSTRUMENT_KEY
    )
    written_df = JobOutput(spark, "fit_ridge_per_instrument", out_dir).write(
        "ridge_models", models_df
    )
    return written_df.select(*INSTRUMENT_KEY, "term", "coefficient", "train_rows")


def walk_forward_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward validation: for each year, refit on all earlier rows and test on it."""
    years = range(WALK_FORWARD_RANGE.first.year, WALK_FORWARD_RANGE.last.year + 1)
    yearly_models = ridge.fit_expanding(load_splits(spark, data_dir), years)
    scored_df = ridge.score_by_year(
        build_features_for_span(load_panel(spark, data_dir), WALK_FORWARD_RANGE),
        yearly_models,
    )
    return summarize(
        derive(scored_df, price_error=metrics.PRICE_ERROR),
        ["year_no", "train_rows"],
        test_rows="count(*)",
        **metrics.error_aggregates("price_error"),
        naive_mae=f"avg(abs({price_error(PRICE, '0D', LABEL)}))",
        r2=metrics.r_squared("predicted_return", LABEL),
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bins: int = BINS,
    exact: bool = False,
) -> DataFrame:
    """Fit and save a pooled random forest of 200 shallow trees, and score every split.

    Candidate thresholds come from ``bins`` quantile bins. With ``exact``, all thresholds are tried.
    """
    output = JobOutput(spark, "fit_random_forest", out_dir)
    splits_df = publish_splits(output, load_splits(spark, data_dir))
    with training_set(splits_df, bins=bins, exact=exact) as dataset:
        forest = dataset.fit_forest()
    return _save_and_score(output, splits_df, forest)


def fit_exact_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a single-tree forest on all training rows, using exact split finding.

    Returns the tree's decision rules and the number of training rows that the reloaded tree routes
    to each node, or an empty DataFrame if there are no training rows.
    """
    output = JobOutput(spark, "fit_exact_tree", out_dir)
    train_df = checkpoint(filter_split(load_splits(spark, data_dir), "train"))
    try:
        with training_set(train_df, exact=True) as dataset:
            tree = dataset.fit_forest(ForestSettings(trees=1, resample=False))
    except NoTrainRows:
        return read_folder(spark, [], RULES_SCHEMA)
    return describe_tree(_save_trees(output, {FOREST: tree})[FOREST], train_df)


def fit_boosted_depthwise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bins: int = BINS,
    exact: bool = False,
) -> DataFrame:
    """Fit and save depth-wise boosted trees with early stopping, and score every split."""
    output = JobOutput(spark, "fit_boosted_depthwise", out_dir)
    return _fit_booster(
        output, load_splits(spark, data_dir), "boost_depthwise", bins, exact
    )


def fit_boosted_leafwise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bins: int = BINS,
    exact: bool = False,
) -> DataFrame:
    """Fit and save leaf-wise boosted trees with early stopping, and score every split."""
    output = JobOutput(spark, "fit_boosted_leafwise", out_dir)
    return _fit_booster(
        output, load_splits(spark, data_dir), "boost_leafwise", bins, exact
    )


def resume_booster_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pauses: Sequence[int] = (30, 300),
) -> DataFrame:
    """Fit and save the depth-wise booster over several attempts, and write its learning curve.

    Training pauses after each round in ``pauses``. As in crash recovery, the next attempt resumes
    from only the input and the checkpoint in ``out_dir``, and the final model matches an
    uninterrupted fit. The curve has the MSE after every round, starting at round 0, with nulls for
    rounds skipped by early stopping.
    """
    output = JobOutput(spark, "resume_booster_fit", out_dir)
    name = "boost_depthwise"
    publish_splits(output, load_splits(spark, data_dir))
    for pause_round in (*pauses, None):
        splits_df, predictors = read_splits(output)
        with training_set(splits_df, predictors) as dataset:
            booster = dataset.fit_booster(
                BOOSTER_SETTINGS[name], output.path(PROGRESS_FOLDER), pause_round
            )
        if booster.is_finished:
            break
    _save_trees(output, {name: booster.model(name, predictors)})
    return output.write("learning_curve", _learning_curve(spark, booster))


def tune_boosters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grid: Sequence[BoostSettings] = TUNING_GRID,
) -> DataFrame:
    """Grid-search booster hyperparameters and save the model with the lowest validation MAE.

    The fits run concurrently and share one binned copy of the dataset.
    """
    output = JobOutput(spark, "tune_boosters", out_dir)
    publish_splits(output, load_splits(spark, data_dir))
    splits_df, predictors = read_splits(output)
    with training_set(splits_df, predictors, fits_at_once=len(grid)) as dataset:
        fit_tasks = {
            f"setting_{i}": partial(
                dataset.fit_booster, settings, output.path(f"{PROGRESS_FOLDER}/{i}")
            )
            for i, settings in enumerate(grid, 1)
        }
        boosters = dict(zip(fit_tasks, run_concurrently(spark, *fit_tasks.values())))
    output.report(
        val_losses={name: booster.val_losses for name, booster in boosters.items()}
    )
    models = {
        name: booster.model("booster", predictors) for name, booster in boosters.items()
    }
    tree_stats = [[len(m.trees), m.most_leaves(), m.deepest()] for m in models.values()]
    scorecards_df = derive(
        metrics.scorecards(score(splits_df, models), [], list(models)),
        setting_no=f"int(array_position({literal(list(models))}, model_name))",
    )
    stats_expr = f"{literal(tree_stats)}[setting_no - 1]"
    comparison_df = project(
        derive(
            scorecards_df,
            tree_count=f"{stats_expr}[0]",
            most_leaves=f"{stats_expr}[1]",
            deepest=f"{stats_expr}[2]",
        ),
        *("setting_no", "tree_count", "most_leaves", "deepest"),
        *("train_r2", "val_r2", "val_mae", "test_mae"),
        is_best=f"row_number() {over([], 'val_mae, setting_no')} = 1",
    )
    tuning_df = output.write("tuning", comparison_df)
    best_setting_no = tuning_df.filter("is_best").first().setting_no
    _save_trees(output, {"booster": models[f"setting_{best_setting_no}"]})
    write_json(
        spark,
        output.path(f"{MODEL_FOLDER}/settings.json"),
        asdict(grid[best_setting_no - 1]),
    )
    return tuning_df


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bins: int = BINS,
    exact: bool = False,
) -> DataFrame:
    """Fit and save four models, compare them with the ensemble and baseline, and pick the best."""
    output = JobOutput(spark, "train_and_compare_models", out_dir)
    publish_splits(output, load_splits(spark, data_dir))
    return train_on_saved_splits(output, bins, exact)


def train_models_per_instrument(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and compare all models separately for each instrument, and write the scorecards.

    ``instrument_models`` holds each instrument's models. Instruments missing training or validation
    rows get a row with their row counts but no models, and are reported as skipped.
    """
    output = JobOutput(spark, "train_models_per_instrument", out_dir)
    instruments_df = (
        read_table(spark, data_dir, "stored_panels").select(*INSTRUMENT_KEY).distinct()
    )
    models_df = fit_per_series(load_splits(spark, data_dir), INSTRUMENT_KEY)
    observed_df = output.watch(
        instruments_df.join(models_df, *INSTRUMENT_KEY, "left").fillna(
            {"train_rows": 0, "val_rows": 0}
        ),
        "instruments",
        trained="count_if(train_rows > 0 AND val_rows > 0)",
        skipped_without_train_rows="count_if(train_rows = 0)",
        skipped_without_val_rows="count_if(train_rows > 0 AND val_rows = 0)",
    )
    group_keys = [*INSTRUMENT_KEY, "train_rows"]
    scored_df = project(
        output.write("instrument_models", observed_df), *group_keys, "inline(scored)"
    )
    scorecards_df = selection.mark_best(
        metrics.scorecards(scored_df, group_keys, ALL_MODELS), INSTRUMENT_KEY
    )
    columns = (*INSTRUMENT_KEY, "model_name", "train_rows", *SPLIT_METRICS, "is_best")
    written_df = output.write("scorecards", scorecards_df.select(*columns))
    output.report()
    return written_df


def train_on_saved_splits(
    output: JobOutput, bins: int = BINS, exact: bool = False
) -> DataFrame:
    """Fit, save and compare all models on the splits in ``output``, and write the metrics table."""
    splits_df, predictors = read_splits(output)
    tree_models = fit_tree_models(output, splits_df, predictors, bins, exact)
    release, ridge_model = run_concurrently(
        output.spark,
        lambda: _save_trees(output, tree_models),
        lambda: _save_ridge(
            output, ridge.fit_pooled(filter_split(splits_df, "train"), predictors)
        ),
    )
    scored_df = derive(
        score_release(splits_df, release), **{RIDGE: ridge_model.prediction()}
    )
    scorecards_df = metrics.scorecards(scored_df, [], ALL_MODELS)
    metrics_df = output.write("metrics", selection.mark_best(scorecards_df, []))
    output.report(
        ranking=_collect_model_rows(selection.rank_candidates(metrics_df, [])),
        overfit_gaps=_collect_model_rows(
            selection.compute_overfit_gaps(metrics_df, [])
        ),
    )
    return metrics_df


def read_best_model(output: JobOutput) -> Row:
    """Read ``model_name`` and ``val_rmse`` for the model selected by ``train_on_saved_splits``."""
    schema = "model_name string, val_rmse double, is_best boolean"
    return (
        read_folder(output.spark, output.path("metrics"), schema)
        .filter("is_best")
        .first()
    )


def fit_tree_models(
    output: JobOutput,
    splits_df: DataFrame,
    predictors: Sequence[str],
    bins: int = BINS,
    exact: bool = False,
) -> Release:
    """Fit both boosters and the forest on saved splits, and report booster validation losses."""
    with training_set(splits_df, predictors, bins=bins, exact=exact) as dataset:
        fit_booster = partial(
            dataset.fit_booster, progress_dir=output.path(PROGRESS_FOLDER)
        )
        boosters, forest = run_concurrently(
            output.spark,
            lambda: fit_each(BOOSTER_SETTINGS, fit_booster),
            dataset.fit_forest,
        )
    output.report(
        val_losses={name: booster.val_losses for name, booster in boosters.items()}
    )
    release = {
        name: booster.model(name, predictors) for name, booster in boosters.items()
    }
    return release | {FOREST: forest}


def _fit_booster(
    output: JobOutput, splits_df: DataFrame, name: str, bins: int, exact: bool
) -> DataFrame:
    publish_splits(output, splits_df)
    saved_splits_df, predictors = read_splits(output)
    with training_set(saved_splits_df, predictors, bins=bins, exact=exact) as dataset:
        booster = dataset.fit_booster(
            BOOSTER_SETTINGS[name], output.path(PROGRESS_FOLDER)
        )
    output.report(val_losses={name: booster.val_losses})
    scored_df = _save_and_score(
        output, saved_splits_df, booster.model(name, predictors)
    )
    return derive(scored_df, tree_count=literal(booster.best_round))


def _learning_curve(spark: SparkSession, booster: Booster) -> DataFrame:
    skipped_rounds = [Round(None, None, None)] * (
        booster.settings.max_trees - booster.tree_count
    )
    train_loss, val_loss, attempt_no = zip(*booster.rounds, *skipped_rounds)
    round_no = range(len(attempt_no))
    best_round = booster.best_round
    columns = [
        round_no,
        attempt_no,
        train_loss,
        val_loss,
        [i <= best_round for i in round_no],
    ]
    names = [field.split()[0] for field in LEARNING_CURVE_SCHEMA.split(",")]
    return spark.createDataFrame(
        pa.table(columns, names), LEARNING_CURVE_SCHEMA
    ).coalesce(1)


def _save_and_score(
    output: JobOutput, splits_df: DataFrame, model: TreeModel
) -> DataFrame:
    reloaded = _save_trees(output, {model.name: model})
    scored_df = score(splits_df, {"predicted_return": reloaded[model.name]})
    return scored_df.select(
        *INSTRUMENT_MONTH_KEY, "split_name", LABEL, "predicted_return"
    )


def _save_trees(output: JobOutput, release: Release) -> Release:
    reloaded = (
        Registry.of(output.spark, release).save(output.path(MODEL_FOLDER)).load_live()
    )
    if reloaded != release:
        raise RuntimeError(
            f"the tree models saved in {output.root} differ from the fitted ones"
        )
    output.report(
        predictor_use={name: model.predictor_use() for name, model in release.items()}
    )
    return reloaded


def _save_ridge(output: JobOutput, model: ridge.RidgeModel) -> ridge.RidgeModel:
    ridge.save_model(output.spark, model, output.path(RIDGE_MODEL))
    reloaded = ridge.load_model(output.spark, output.path(RIDGE_MODEL))
    if reloaded != model:
        raise RuntimeError(
            f"the ridge model saved in {output.root} differs from the fitted one"
        )
    return reloaded


def _collect_model_rows(df: DataFrame) -> list[dict[str, Any]]:
    return collect_bounded(df, len(ALL_MODELS), "a comparison of models")
