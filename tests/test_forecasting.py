"""Tests for recursive monthly forecasts, using models with hand-computable predictions."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests.support import (
    month,
    read_table_rows,
    write_tables,
)
from troycast.domain import PREDICTORS, TREE_MODELS
from troycast.models.trees import LEAF, TreeModel, allocate_trees
from troycast.operators.frames import derive
from troycast.plans import forecasts
from troycast.sources.tables import SCHEMAS


def make_constant_growth_release(*growth_factors):
    """Build a release of three models that each predict a constant growth factor."""
    release = {}
    for name, factor in zip(TREE_MODELS, growth_factors):
        trees = allocate_trees(1, 0)
        trees[0, 0] = LEAF, 0.0, math.log(factor), 0.0
        release[name] = TreeModel(name, PREDICTORS, 0.0, trees)
    return release


def copy_tables_with_extra_predictor(target_dir, source_dir, predictor):
    """Copy the tables in ``source_dir``, adding a predictor to the live forest's registry entry."""
    tables = {name: read_table_rows(source_dir, name) for name in SCHEMAS}
    for model in tables["model_registry"]:
        if model["is_live"] and model["model_name"] == "forest":
            model["predictors"].append(predictor)
    return write_tables(target_dir, **tables)


def test_rejects_live_model_with_label_leakage(spark, tiny_dir, tmp_path):
    with pytest.raises(ValueError, match="forest gives the label away"):
        forecasts.answer_forecast_requests(
            spark, copy_tables_with_extra_predictor(tmp_path, tiny_dir, "return_next")
        )
