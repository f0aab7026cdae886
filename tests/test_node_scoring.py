"""Tests for scoring saved releases from node tables, and for strict and lenient ensembles."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tests.random_models import PREDICTOR_NAMES, random_trees
from tests.support import (
    NAN,
    make_df,
    get_physical_plan,
    read_job_report,
    read_table_rows,
    write_tables,
)
from troycast.domain import TREE_MODELS
from troycast.models import node_scoring, scoring
from troycast.models.registry import Registry, build_node_table
from troycast.models.trees import TreeModel, TreeScorer
from troycast.plans.evaluation import rescore_releases
from troycast.sources.tables import SCHEMAS, double_fields


def random_releases(count, depths):
    rng = np.random.default_rng(count)

    def make_model(name):
        trees = random_trees(rng, rng.integers(1, 4), rng.choice(depths))
        return TreeModel(
            name, tuple(rng.permutation(PREDICTOR_NAMES).tolist()), rng.normal(), trees
        )

    return [{name: make_model(name) for name in TREE_MODELS} for _ in range(count)]


def make_registry(spark, releases):
    """Build a registry from releases, scrambling node numbers so they do not encode position."""
    entries, tables = [], []
    for release_no, release in enumerate(releases):
        for model in release.values():
            model_id, nodes = len(entries), build_node_table(model).to_pydict()
            for name in ("node_no", "left_no", "right_no"):
                nodes[name] = [number * 7919 % 100_003 for number in nodes[name]]
            tables.append(
                pa.table({"model_id": [model_id] * len(nodes["gain"])} | nodes)
            )
            entries.append(
                (
                    model_id,
                    release_no,
                    model.name,
                    False,
                    model.base_return,
                    model.predictors,
                )
            )
    nodes = spark.createDataFrame(
        pa.concat_tables(tables).combine_chunks(), SCHEMAS["model_nodes"]
    )
    return Registry(
        make_df(spark, SCHEMAS["model_registry"], entries), nodes.union(nodes.limit(50))
    )


@pytest.mark.parametrize(
    ("count", "depths", "block_bytes"),
    [(1000, [0, 2, 3], 64 << 20), (12, [1, 9], 200_000)],
)
def test_scores_match_numpy_for_any_release_count(spark, count, depths, block_bytes):
    releases = random_releases(count, depths)
    columns = dict(
        zip(
            PREDICTOR_NAMES,
            np.random.default_rng(0).integers(-1, 5, (5, 30)).astype(float),
        )
    )
    df = spark.createDataFrame(pa.table(columns | {"id": range(30)}))
    scored = node_scoring.score_releases(
        df, make_registry(spark, releases), PREDICTOR_NAMES, block_bytes
    )
    plan = get_physical_plan(scored)
    assert ("row_block" in plan) == (count == 12)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    actual = scored.toArrow().sort_by(
        [("release_no", "ascending"), ("id", "ascending")]
    )
    for name in TREE_MODELS:
        expected = [TreeScorer(release[name]).predict(columns) for release in releases]
        np.testing.assert_allclose(
            actual[name].to_numpy(), np.concatenate(expected), atol=1e-14
        )


def test_missing_model_predictor_or_value_nulls_only_affected_models(spark):
    (release,) = random_releases(1, [2])
    leaf_tree = random_trees(np.random.default_rng(0), 1, 0)
    partial_release = {
        "boost_depthwise": TreeModel("boost_depthwise", ("b",), 0.0, leaf_tree),
        "forest": TreeModel("forest", ("b", "retired"), 0.0, leaf_tree),
    }
    df = make_df(
        spark,
        double_fields(*PREDICTOR_NAMES),
        [(a, 1.0, 1.0, 1.0, 1.0) for a in (1.0, None, NAN)],
    )
    scored = node_scoring.score_releases(
        df, make_registry(spark, [release, partial_release]), PREDICTOR_NAMES
    )
    counts = (
        scored.groupBy("release_no").agg(dict.fromkeys(TREE_MODELS, "count")).collect()
    )
    non_null_counts = {
        row.release_no: [row[f"count({name})"] for name in TREE_MODELS]
        for row in counts
    }
    assert non_null_counts == {0: [1, 1, 1], 1: [3, 0, 0]}


def test_scoring_deduplicates_rows_and_traverses_trees_without_lambdas(spark):
    (release,) = random_releases(1, [3])
    columns = dict(
        zip(
            PREDICTOR_NAMES,
            np.random.default_rng(1).integers(-1, 5, (5, 8)).astype(float),
        )
    )
    df = spark.createDataFrame(pa.table(columns | {"id": range(8)}))
    registry = make_registry(spark, [release])
    scored = node_scoring.score_releases(
        df.union(df), registry, PREDICTOR_NAMES, kept=["id"]
    )
    assert scored.columns == ["id", "release_no", *TREE_MODELS]
    assert "lambda" not in get_physical_plan(scored)
    actual = scored.toArrow().sort_by("id")
    for name, model in release.items():
        assert actual[name].to_numpy() == approx(
            TreeScorer(model).predict(columns), abs=1e-14
        )


def test_empty_registry_produces_no_rows(spark):
    tables = (
        make_df(spark, SCHEMAS[name], []) for name in ("model_registry", "model_nodes")
    )
    df = make_df(spark, double_fields(*PREDICTOR_NAMES), [(1.0,) * 5])
    assert node_scoring.score_releases(df, Registry(*tables), PREDICTOR_NAMES).isEmpty()


def test_ensemble_requires_all_three_models_unless_lenient(spark):
    returns = make_df(
        spark,
        double_fields(*TREE_MODELS),
        [(1.0, 2.0, 6.0), (1.0, None, 6.0), (None,) * 3],
    )
    strict, lenient = (
        [row.ensemble for row in scoring.with_ensemble(returns, lenient=flag).collect()]
        for flag in (False, True)
    )
    assert (strict, lenient) == ([3.0, None, None], [3.0, 3.5, None])
    (release,) = random_releases(1, [2])
    del release["forest"]
    row = scoring.score_release(
        make_df(spark, double_fields(*PREDICTOR_NAMES), [(1.0,) * 5]), release
    ).first()
    assert row.ensemble is None and row.boost_depthwise is not None


def test_rescoring_breaks_ties_by_latest_release(spark, tiny_dir, tmp_path, out_dir):
    def read_with_offset_copies(name, **offsets):
        rows = read_table_rows(tiny_dir, name)
        return rows + [
            row | {key: row[key] + offset for key, offset in offsets.items()}
            for row in rows
        ]

    data_dir = write_tables(
        tmp_path / "tables",
        stored_panels=read_table_rows(tiny_dir, "stored_panels"),
        model_registry=read_with_offset_copies(
            "model_registry", model_id=10**6, release_no=100
        ),
        model_nodes=read_with_offset_copies("model_nodes", model_id=10**6),
    )
    scorecards = rescore_releases(spark, data_dir, out_dir).toPandas()
    best = scorecards[scorecards.is_best].set_index("instrument_id")
    assert (best.release_no > 100).all()
    min_val_mae = scorecards.groupby("instrument_id").val_mae.min().dropna()
    assert len(best) == len(min_val_mae) and best.val_mae.to_dict() == approx(
        min_val_mae.to_dict()
    )

    unscorable = spark.read.parquet(f"{out_dir}/cannot_score").collect()
    assert all(row.unknown_predictors for row in unscorable)
    unscorable_keys = {
        (row.release_no, name)
        for row in unscorable
        for name in (row.model_name, "ensemble")
    }
    assert unscorable_keys == set(
        zip(
            scorecards.release_no[~scorecards.can_score],
            scorecards.model_name[~scorecards.can_score],
        )
    )
    assert read_job_report(out_dir, "rescore_releases")["cannot_score"] == {
        "models": len(unscorable)
    }
