"""A ``pyspark.ml`` pipeline that predicts next month's prices from panel rows.

The pipeline is saved as one artifact: the feature and price logic as SQL text, and the model with
its ordered predictor list and scaling. Later changes to the library's formulas therefore do not
affect a saved pipeline's predictions, and inference requires no refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from troycast.domain import FOREST, INSTRUMENT_KEY, LABEL, PREDICTORS, PRICE
from troycast.functions.numbers import all_non_null, nan_to_null, snap_to_zero
from troycast.functions.prices import clip_return, apply_log_return
from troycast.models import ridge
from troycast.models.boosting import BOOSTER_SETTINGS
from troycast.models.forest import DEFAULT_FOREST
from troycast.models.pooled import NoTrainRows, training_set
from troycast.models.registry import arrange_nodes, build_node_table
from troycast.models.scoring import score
from troycast.models.trees import TreeModel
from troycast.operators import features
from troycast.operators.frames import transform_columns, derive
from troycast.operators.resample import deduplicate_keep_first
from troycast.sources import folders

_PANEL_INPUTS = (PRICE, "cpi", "policy_rate", "yield_10y")


def build_forecaster(
    regressor: Estimator, keys: Sequence[str] = INSTRUMENT_KEY
) -> Pipeline:
    """Build a forecasting pipeline to fit on a panel.

    The fitted model returns a row for every month with no null predictors. Each row has the
    ``target_month``, its ``predicted_return``, the ``predicted_price`` after clipping, and the
    ``actual_price`` if the panel already contains a positive one.
    """
    key_cols = ", ".join([*keys, "month_start"])
    feature_exprs = ", ".join(
        f"{snap_to_zero(name)} AS {name}" for name in features.FEATURES
    )
    # As in ``frames.filter_without_pushdown``, filter with explode so that predicate pushdown
    # does not duplicate the feature expressions.
    feature_sql = f"""
        SELECT {key_cols}, {PRICE}, price_next, {feature_exprs}
        FROM ({features.build_measures_sql("__THIS__", keys)})
        LATERAL VIEW explode(if({all_non_null(PREDICTORS)}, array(true), NULL)) complete"""
    price_sql = f"""
        SELECT {key_cols}, add_months(month_start, 1) AS target_month, predicted_return,
            {apply_log_return(PRICE, clip_return("predicted_return"))} AS predicted_price,
            price_next AS actual_price
        FROM __THIS__"""
    stages = [
        PanelRows(keys=list(keys)),
        SQLTransformer(statement=feature_sql),
        regressor,
        SQLTransformer(statement=price_sql),
    ]
    return Pipeline(stages=stages)


def save_forecaster(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a fitted pipeline, marking it as current only after the write completes."""
    name = folders.make_unique_name("unit")
    model.write().session(spark).save(f"{model_dir}/{name}")
    folders.write_next_version(spark, f"{model_dir}/current", name)


def load_forecaster(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the most recently saved pipeline from ``model_dir``."""
    if (name := folders.read_latest_version(spark, f"{model_dir}/current")) is None:
        raise FileNotFoundError(f"no forecaster has been saved in {model_dir}")
    return PipelineModel.read().session(spark).load(f"{model_dir}/{name}")


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class _ParamsOnlyStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage whose only state is its params, passed as keyword arguments and saved as JSON."""

    _defaults: dict[str, Any] = {}

    def __init__(self, **kwargs: Any) -> None:
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**kwargs)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class _HasPredictors(_ParamsOnlyStage):
    predictors = _make_param("predictors", "the model's inputs, in its own order")

    def checked_predictors(self) -> tuple[str, ...]:
        """Return the predictors, raising an error if they include a label or a time key."""
        features.validate_no_leakage(self["predictors"])
        return tuple(self["predictors"])


class PanelRows(Transformer, _ParamsOnlyStage):
    """Converts NaN to null and, if ``row_id`` exists, keeps the first row per series and month."""

    keys = _make_param("keys", "the columns that identify a series")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key_cols = [*self["keys"], "month_start"]
        if "row_id" in dataset.columns:
            dataset = deduplicate_keep_first(dataset, key_cols, "row_id", _PANEL_INPUTS)
        return transform_columns(
            dataset.select(*key_cols, *_PANEL_INPUTS), _PANEL_INPUTS, nan_to_null
        )


class RidgeRegressor(Estimator, _HasPredictors):
    """Fits feature scaling and a ridge regression to the labelled rows of the train split."""

    penalty = _make_param(
        "penalty", "the weight of the squared coefficients in the loss"
    )
    _defaults = {"predictors": list(PREDICTORS), "penalty": ridge.PENALTY}

    def _fit(self, dataset: DataFrame) -> FittedRidge:
        predictors = self.checked_predictors()
        train_df = features.filter_split(_split_labelled_rows(dataset), "train")
        if (model := ridge.fit_pooled(train_df, predictors, self["penalty"])) is None:
            raise NoTrainRows("a linear model needs train rows")
        model_fields = vars(model.scaling) | {"coefficients": model.coefficients}
        params = {name: list(values) for name, values in model_fields.items()}
        return FittedRidge(**params, intercept=model.intercept)


class FittedRidge(Model, _HasPredictors):
    """Adds a linear model's ``predicted_return`` column using built-in Spark expressions."""

    means = _make_param("means", "each predictor's mean on the train rows")
    scales = _make_param("scales", "each predictor's deviation on the train rows")
    coefficients = _make_param(
        "coefficients", "the weight of each standardised predictor"
    )
    intercept = _make_param("intercept", "the prediction at the train means")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaling = ridge.Scaling(
            self.checked_predictors(), self["means"], self["scales"]
        )
        model = ridge.RidgeModel(scaling, self["coefficients"], self["intercept"])
        return derive(dataset, predicted_return=model.prediction())


class TreeRegressor(Estimator, _HasPredictors):
    """Fits the forest or a booster to the labelled feature rows of the train and val splits."""

    model_name = _make_param("model_name", "forest, boost_depthwise or boost_leafwise")
    settings = _make_param(
        "settings", "the settings that differ from that model's usual ones"
    )
    exact = _make_param("exact", "whether every threshold is tried")
    _defaults = {
        "predictors": list(PREDICTORS),
        "model_name": FOREST,
        "settings": {},
        "exact": False,
    }

    def _fit(self, dataset: DataFrame) -> FittedTrees:
        name = self["model_name"]
        predictors = self.checked_predictors()
        splits_df = folders.checkpoint(_split_labelled_rows(dataset))
        key_cols = splits_df.columns[: splits_df.columns.index("split_name")]
        with training_set(
            splits_df, predictors, key_cols, exact=self["exact"]
        ) as train_set:
            if name == FOREST:
                model = train_set.fit_forest(
                    replace(DEFAULT_FOREST, **self["settings"])
                )
            else:
                booster = train_set.fit_booster(
                    replace(BOOSTER_SETTINGS[name], **self["settings"])
                )
                model = booster.model(name, predictors)
        return FittedTrees(
            model_name=name,
            predictors=list(predictors),
            base_return=model.base_return,
            nodes=build_node_table(model).to_pylist(),
        )


class FittedTrees(Model, _HasPredictors):
    """Adds the ``predicted_return`` column from a forest or a booster."""

    model_name = _make_param("model_name", "forest, or the name of a booster")
    base_return = _make_param("base_return", "a booster's starting value")
    nodes = _make_param("nodes", "the model's rows of a node table")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = arrange_nodes(self["nodes"])
        model = TreeModel(
            self["model_name"], self.checked_predictors(), self["base_return"], trees
        )
        return score(dataset, {"predicted_return": model})


def _split_labelled_rows(df: DataFrame) -> DataFrame:
    return features.assign_splits(df.filter(f"isnotnull({LABEL})"))
