"""Applying tree models to feature rows.

Hundreds of trees in one SQL expression would generate a method too large for the JVM to compile,
so rows are scored in Arrow batches. That needs no shuffle, and only the predictors are serialized
to Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.domain import ENSEMBLE, LABEL, TREE_MODELS
from troycast.functions.numbers import mean_non_null
from troycast.functions.sql import CUMULATIVE_FRAME, over
from troycast.models.batches import to_numpy_columns
from troycast.models.registry import Release
from troycast.models.trees import TreeModel, TreeScorer, build_scorers
from troycast.operators.frames import derive, project, summarize
from troycast.sources.tables import double_fields

_NULL_RETURN_SQL = "double(NULL)"


def score(features: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Add each model's predicted log return under its key; null if a predictor is missing."""
    if not models:
        return features
    inputs = sorted({name for model in models.values() for name in model.predictors})

    @F.arrow_udf(double_fields(*models))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorers = build_scorers(models.values())
        for batch in batches:
            columns = to_numpy_columns(pa.RecordBatch.from_struct_array(batch), inputs)
            predictions = {
                scorer: pa.array(
                    scorer.predict(columns),
                    mask=np.isnan(
                        [columns[name] for name in scorer.model.predictors]
                    ).any(axis=0),
                )
                for scorer in set(scorers)
            }
            yield pa.StructArray.from_arrays(
                [predictions[s] for s in scorers], list(models)
            )

    scored = features.withColumn(
        "returns", predict(F.expr(f"struct({', '.join(inputs)})"))
    )
    return scored.selectExpr(*features.columns, "returns.*")


def find_missing_predictors(
    release: Release, available: Sequence[str]
) -> dict[str, list[str]]:
    """Return the predictors missing from ``available`` for each model that lacks any."""
    missing = {
        name: [
            predictor for predictor in model.predictors if predictor not in available
        ]
        for name, model in release.items()
    }
    return {name: predictors for name, predictors in missing.items() if predictors}


def score_release(
    features: DataFrame, release: Release, *, lenient: bool = False
) -> DataFrame:
    """Add the three tree models' predictions (null if not in the release) and their mean."""
    null_columns = {
        name: _NULL_RETURN_SQL for name in TREE_MODELS if name not in release
    }
    return with_ensemble(
        derive(score(features, release), **null_columns), lenient=lenient
    )


def with_ensemble(scored: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Add ``ensemble``, the mean return of the three tree models, or null if any of them is null.

    With ``lenient``, average the non-null returns, for reports that tolerate a missing model.
    """
    strict_mean = f"({' + '.join(TREE_MODELS)}) / {len(TREE_MODELS)}"
    return derive(
        scored, **{ENSEMBLE: mean_non_null(TREE_MODELS) if lenient else strict_mean}
    )


def compute_losses_by_round(
    features: DataFrame, boosters: Mapping[str, TreeModel]
) -> DataFrame:
    """Compute each booster's ``val_loss`` (RMSE against the labels) after every boosting round."""
    inputs = sorted(
        {name for model in boosters.values() for name in model.predictors} | {LABEL}
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scorers = {name: TreeScorer(model) for name, model in boosters.items()}
        for batch in batches:
            columns = to_numpy_columns(batch, inputs)
            for name, scorer in scorers.items():
                base_error = scorer.model.base_return - columns[LABEL]
                sse = np.zeros(len(scorer.model.trees))
                for chunk, leaf_values in scorer.tree_results(columns):
                    sse += (
                        (base_error[chunk, None] + leaf_values.cumsum(axis=1)) ** 2
                    ).sum(axis=0)
                yield pa.record_batch(
                    {"model_name": [name], "n": [len(base_error)], "sums": [sse]}
                )

    partials = features.select(*inputs).mapInArrow(
        sum_squared_errors, "model_name string, n bigint, sums array<double>"
    )
    rounds = project(
        partials, "model_name", "n", "posexplode(sums) AS (tree_index, squared_error)"
    )
    # Decimal sums are order-independent, so rounds with equal loss stay exactly tied.
    losses = summarize(
        rounds,
        ["model_name", "tree_index"],
        val_loss="sqrt(double(sum(CAST(squared_error AS DECIMAL(38, 22)))) / sum(n))",
    )
    return project(losses, "model_name", round_no="tree_index + 1", val_loss="val_loss")


def apply_early_stopping(
    losses: DataFrame, keys: Sequence[str], patience: int
) -> DataFrame:
    """Keep rounds until the loss has not improved for ``patience`` rounds, and add ``is_best``."""
    window = over(keys, "round_no", CUMULATIVE_FRAME)
    with_best = derive(
        losses, best=f"min_by(round_no, struct(val_loss, round_no)) {window}"
    )
    stop_round = f"min(if(round_no - best >= {patience}, round_no, NULL)) {over(keys)}"
    truncated = derive(with_best, stop=stop_round).filter(
        "isnull(stop) OR round_no <= stop"
    )
    return derive(truncated, is_best=f"round_no = max(best) {over(keys)}").drop(
        "best", "stop"
    )
