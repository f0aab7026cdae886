"""Tree models stored in two tables: a registry of models by release, and their nodes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from troycast.domain import LEAKAGE_COLUMNS, PREDICTORS
from troycast.functions.sql import array_expr, case_when, is_in, literal, struct_expr
from troycast.models.trees import LEAF, MAX_DEPTH, TreeModel, allocate_trees
from troycast.operators.features import validate_no_leakage
from troycast.operators.frames import collect_bounded, derive, project
from troycast.sources.outputs import write_folder
from troycast.sources.tables import read_table, table_path

# The models of one release, keyed by name.
Release = dict[str, TreeModel]

# Loaded models are serialized with every scoring task, so their size is capped.
MAX_LOADED_MODELS = 300
MAX_LOADED_NODES = 500_000


@dataclass(frozen=True)
class Registry:
    """The ``model_registry`` and ``model_nodes`` tables."""

    models: DataFrame
    nodes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Registry:
        """Read the registry tables from ``folder``."""
        return cls(
            read_table(spark, folder, "model_registry"),
            read_table(spark, folder, "model_nodes"),
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        release: Release,
        release_no: int = 1,
        first_id: int = 1,
    ) -> Registry:
        """Build a registry containing a single release, marked as live."""
        indexed_models = list(enumerate(release.values(), first_id))
        entries = (
            struct_expr(
                model_id=f"bigint({model_id})",
                release_no=literal(release_no),
                model_name=literal(model.name),
                is_live="true",
                base_return=literal(model.base_return),
                predictors=literal(model.predictors),
            )
            for model_id, model in indexed_models
        )
        node_tables = {
            model_id: build_node_table(model) for model_id, model in indexed_models
        }
        nodes = pa.concat_tables(
            table.add_column(0, "model_id", pa.repeat(model_id, table.num_rows))
            for model_id, table in node_tables.items()
        )
        return cls(
            spark.sql(f"SELECT inline({array_expr(entries)})"),
            spark.createDataFrame(nodes).coalesce(1),
        )

    def save(self, folder: str) -> Registry:
        """Write both tables, nodes first, and return the registry read back from ``folder``."""
        write_folder(self.nodes, table_path(folder, "model_nodes"))
        write_folder(self.models, table_path(folder, "model_registry"))
        return Registry.read(self.models.sparkSession, folder)

    def live(self) -> Registry:
        """Return the registry filtered to live models."""
        return Registry(self.models.filter("is_live"), self.nodes)

    def load_releases(self) -> dict[int, Release]:
        """Collect all models to the driver, grouped by release number."""
        entries = collect_bounded(self.models, MAX_LOADED_MODELS, "the registry")
        nodes_df = self.nodes.filter(
            is_in("model_id", [entry["model_id"] for entry in entries])
        )
        nodes_by_model = defaultdict(list)
        for node in collect_bounded(nodes_df, MAX_LOADED_NODES, "the node table"):
            nodes_by_model[node["model_id"]].append(node)
        releases: dict[int, Release] = defaultdict(dict)
        for entry in entries:
            releases[entry["release_no"]][entry["model_name"]] = TreeModel(
                entry["model_name"],
                tuple(entry["predictors"]),
                entry["base_return"],
                arrange_nodes(nodes_by_model[entry["model_id"]]),
            )
        return dict(sorted(releases.items()))

    def load_live(self, *, strict: bool = True) -> Release:
        """Load the live release. If ``strict``, raise if any predictor is a label or time key."""
        releases = self.live().load_releases()
        if len(releases) != 1:
            raise ValueError(f"exactly one release must be live, not {list(releases)}")
        (release,) = releases.values()
        if strict:
            for model in release.values():
                validate_no_leakage(model.predictors, f"the live model {model.name}")
        return release


def check_manifests(
    models_df: DataFrame, known_predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Report each model's predictors that leak the label or are not in ``known_predictors``."""
    is_leakage = is_in("name", LEAKAGE_COLUMNS)
    checks_df = project(
        models_df,
        "model_id",
        forbidden=f"filter(predictors, name -> {is_leakage})",
        unknown_names=f"filter(predictors, name -> NOT ({is_leakage} OR {is_in('name', known_predictors)}))",
    )
    status = case_when(
        {"fail": "size(forbidden) > 0", "warn": "size(unknown_names) > 0"}, "pass"
    )
    return derive(checks_df, status=status)


def build_node_table(model: TreeModel) -> pa.Table:
    """Build a model's rows for the node table, without the ``model_id`` column."""
    tree_idx, slot, nodes = model.nodes()
    is_leaf = nodes["predictor_no"] == LEAF
    return pa.table(
        {
            "tree_no": (tree_idx + 1).astype(np.int32),
            "node_no": slot.astype(np.int32),
            "is_leaf": is_leaf,
            "predictor_no": nodes["predictor_no"].copy(),
            "threshold": nodes["threshold"].copy(),
            "left_no": np.where(is_leaf, -1, 2 * slot + 1).astype(np.int32),
            "right_no": np.where(is_leaf, -1, 2 * slot + 2).astype(np.int32),
            "leaf_value": nodes["leaf_value"].copy(),
            "gain": nodes["gain"].copy(),
        }
    )


def arrange_nodes(nodes: list[dict[str, Any]]) -> np.ndarray:
    """Arrange one model's node rows in binary heap layout, regardless of their stored numbering."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    tree_numbers = sorted({node["tree_no"] for node in nodes})
    levels = [
        [
            (tree_idx, 0, nodes_by_key[tree_no, 0])
            for tree_idx, tree_no in enumerate(tree_numbers)
        ]
    ]
    while levels[-1] and len(levels) <= MAX_DEPTH + 2:
        levels.append(
            [
                (
                    tree_idx,
                    2 * slot + offset,
                    nodes_by_key[node["tree_no"], node[child_col]],
                )
                for tree_idx, slot, node in levels[-1]
                if not node["is_leaf"]
                for offset, child_col in ((1, "left_no"), (2, "right_no"))
            ]
        )
    trees = allocate_trees(len(tree_numbers), max(len(levels) - 2, 0))
    for level in levels:
        for tree_idx, slot, node in level:
            predictor_no = LEAF if node["is_leaf"] else node["predictor_no"]
            trees[tree_idx, slot] = (
                predictor_no,
                node["threshold"],
                node["leaf_value"],
                node["gain"],
            )
    return trees
