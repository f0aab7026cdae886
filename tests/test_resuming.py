"""Resuming an interrupted boosting run produces the same model as an uninterrupted run."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests.support import write_tables
from troycast.domain import LABEL, PREDICTORS
from troycast.models.registry import Registry
from troycast.models.trees import TreeScorer
from troycast.plans import training

PREDICTOR_NAMES = ("a", "b")


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(2000).selectExpr("id", "sin(id) AS a", "cos(3 * id) AS b")
    split_expr = "if(id % 4 = 0, 'val', 'train') AS split_name"
    return df.selectExpr(
        "*", f"9 * a * a + 4 * b + sin(id * id) AS {LABEL}", split_expr
    )


def assert_same_fit(booster, expected):
    assert np.array_equal(booster.trees, expected.trees)
    assert booster.val_losses == expected.val_losses


def test_resumed_learning_curve_matches_uninterrupted_fit(spark, tiny_dir, tmp_path):
    resumed_dir = str(tmp_path / "resumed")
    baseline_dir = str(tmp_path / "plain")
    curve = training.resume_booster_fit(spark, tiny_dir, resumed_dir).toPandas()
    curve = curve.set_index("round_no").sort_index()
    training.fit_boosted_depthwise(spark, tiny_dir, baseline_dir)
    releases = [
        Registry.read(spark, f"{folder}/models").load_live()
        for folder in (resumed_dir, baseline_dir)
    ]
    assert releases[0] == releases[1]
    (model,), completed_rounds = releases[0].values(), curve.dropna()
    best_round = len(model.trees)
    assert (
        list(curve.index) == list(range(501))
        and best_round == completed_rounds.val_loss[1:].idxmin()
    )
    assert list(curve.kept) == [i <= best_round for i in curve.index]
    assert list(completed_rounds.index) == list(range(min(500, best_round + 50) + 1))
    assert list(completed_rounds.attempt_no) == [
        1 + (i > 30) + (i > 300) for i in completed_rounds.index
    ]

    for split_name, split_df in (
        spark.read.parquet(f"{baseline_dir}/splits").toPandas().groupby("split_name")
    ):
        columns = {name: split_df[name].to_numpy() for name in PREDICTORS}
        for round_no in (
            {0, best_round // 2, best_round} if split_name != "test" else ()
        ):
            scorer = TreeScorer(replace(model, trees=model.trees[:round_no]))
            errors = scorer.predict(columns) - split_df[LABEL]
            assert curve[f"{split_name}_loss"][round_no] == approx(
                (errors**2).mean(), rel=1e-9
            )


def test_job_fails_on_empty_training_set(spark, tmp_path):
    with pytest.raises(ValueError, match="train rows"):
        training.resume_booster_fit(spark, write_tables(tmp_path))
