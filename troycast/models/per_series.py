"""Fit a full set of models independently for each series.

A series has at most one row per month across the splits (about 600 rows), so its models are fitted
within a single task and the series are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troycast.domain import ENSEMBLE, FOREST, LABEL, PREDICTORS, PRICE, RIDGE
from troycast.models.batches import to_numpy_columns
from troycast.models.boosting import BOOSTER_SETTINGS, BoostSettings, fit_each
from troycast.models.forest import DEFAULT_FOREST, ForestSettings
from troycast.models.histograms import Block, Labels, bin_numbers
from troycast.models.registry import Release, build_node_table
from troycast.models.ridge import TERMS_SCHEMA, Moments, RidgeModel
from troycast.models.short_series import ShortSeriesFitter
from troycast.models.trees import TreeScorer
from troycast.operators.frames import spread
from troycast.sources.tables import NODE_FIELDS, double_fields


def fit_per_series(
    splits_df: DataFrame,
    keys: Sequence[str],
    predictors: Sequence[str] = PREDICTORS,
    booster_settings: Mapping[str, BoostSettings] = BOOSTER_SETTINGS,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return one row per series in ``splits_df``, with its fitted models and their predictions.

    ``tree_models`` and ``ridge_terms`` hold the models, and ``scored`` holds the series' rows with
    each model's predicted return. All three are null if the series lacks train or validation rows.
    """
    numeric_fields = double_fields(
        PRICE, LABEL, *booster_settings, FOREST, ENSEMBLE, RIDGE
    )
    schema = f"""{splits_df.select(*keys).schema.toDDL()}, train_rows bigint, val_rows bigint,
        tree_models array<struct<model_name string, base_return double, predictors array<string>,
            nodes array<struct<{NODE_FIELDS}>>>>,
        ridge_terms array<struct<{TERMS_SCHEMA}>>,
        scored array<struct<split_name string, {numeric_fields}>>"""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    fitter = ShortSeriesFitter(predictors)

    def fit_series(group: pa.Table) -> pa.Table:
        rows = group.sort_by("month_start")
        series = _Series.of(rows, predictors)
        result = {key: rows.column(key)[:1] for key in keys}
        result |= {
            "train_rows": [series.is_train.sum()],
            "val_rows": [series.is_val.sum()],
        }
        if not (series.is_train.any() and series.is_val.any()):
            return pa.table(
                dict.fromkeys(arrow_schema.names, [None]) | result, arrow_schema
            )
        release = series.fit_trees(fitter, booster_settings, forest_settings)
        ridge = series.fit_ridge()
        passthrough_cols = {
            name: rows.column(name) for name in ("split_name", PRICE, LABEL)
        }
        result["tree_models"] = _to_nested_array([_build_model_table(release)])
        result["ridge_terms"] = _to_nested_array([ridge.terms()])
        result["scored"] = _to_nested_array(
            [pa.table(passthrough_cols | series.predict(release, ridge))]
        )
        return pa.table(result, arrow_schema)

    return spread(splits_df, keys).groupBy(*keys).applyInArrow(fit_series, schema)


def bin_for_exact_splits(
    features: np.ndarray, labels: np.ndarray, is_train: np.ndarray
) -> tuple[Block, Labels]:
    """Bin train and validation rows so that every split of the train rows is a candidate."""
    sorted_features = np.sort(features[is_train], axis=0).T
    train_labels = labels[is_train]
    midpoints = (sorted_features[:, :-1] + sorted_features[:, 1:]) / 2
    thresholds = np.where(
        midpoints < sorted_features[:, 1:], midpoints, sorted_features[:, :-1]
    )
    edges = np.column_stack([thresholds, np.full(len(sorted_features), np.inf)])
    label_stats = Labels(
        len(train_labels),
        len(labels) - len(train_labels),
        train_labels.mean(),
        train_labels.min(),
        train_labels.max(),
    )
    random_draws = np.random.default_rng(0).integers(
        2**64, size=len(train_labels), dtype=np.uint64
    )
    train_first = np.argsort(~is_train, kind="stable")
    bins = bin_numbers(edges, features[train_first].T)
    residuals = labels[train_first] - label_stats.mean
    return (
        Block(edges, bins, residuals, random_draws, label_stats.summing_unit),
        label_stats,
    )


@dataclass(frozen=True)
class _Series:
    """Task-local features, labels and split masks for one series."""

    predictors: tuple[str, ...]
    features: np.ndarray
    labels: np.ndarray
    is_train: np.ndarray
    is_val: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, predictors: Sequence[str]) -> _Series:
        *features, labels, split = to_numpy_columns(
            rows, [*predictors, LABEL, "split_name"]
        ).values()
        matrix = np.column_stack(features)
        return cls(tuple(predictors), matrix, labels, split == "train", split == "val")

    def fit_ridge(self) -> RidgeModel:
        columns = np.vstack([self.features.T, self.labels])[:, self.is_train]
        return RidgeModel.solve(Moments.of_columns(columns), self.predictors)

    def fit_trees(
        self,
        fitter: ShortSeriesFitter,
        booster_settings: Mapping[str, BoostSettings],
        forest_settings: ForestSettings,
    ) -> Release:
        fit_mask = self.is_train | self.is_val
        block, label_stats = bin_for_exact_splits(
            self.features[fit_mask], self.labels[fit_mask], self.is_train[fit_mask]
        )
        boosters = fit_each(
            booster_settings,
            lambda settings: fitter.booster(block, label_stats, settings),
        )
        release = {
            name: booster.model(name, self.predictors)
            for name, booster in boosters.items()
        }
        return release | {FOREST: fitter.forest(block, label_stats, forest_settings)}

    def predict(self, release: Release, ridge: RidgeModel) -> dict[str, np.ndarray]:
        columns = dict(zip(self.predictors, self.features.T))
        predictions = {
            name: TreeScorer(model).predict(columns) for name, model in release.items()
        }
        ensemble = sum(predictions.values()) / len(predictions)
        return predictions | {ENSEMBLE: ensemble, RIDGE: ridge.predict(self.features)}


def _build_model_table(release: Release) -> pa.Table:
    models = release.values()
    return pa.table(
        {
            "model_name": list(release),
            "base_return": [model.base_return for model in models],
            "predictors": [model.predictors for model in models],
            "nodes": _to_nested_array([build_node_table(model) for model in models]),
        }
    )


def _to_nested_array(tables: Sequence[pa.Table]) -> pa.Array:
    """Build a list array with one entry per table, holding that table's rows as structs."""
    offsets = np.cumsum([0, *map(len, tables)], dtype=np.int32)
    rows = pa.concat_tables(tables).to_struct_array().combine_chunks()
    return pa.ListArray.from_arrays(offsets, rows)
