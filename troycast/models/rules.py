"""Describe a decision tree as a table of split rules with per-node row statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from troycast.domain import LABEL
from troycast.functions.numbers import snap_to_zero
from troycast.functions.sql import literal, struct_expr
from troycast.models.trees import LEAF, TreeModel
from troycast.operators.frames import derive, project, summarize


def describe_tree(model: TreeModel, df: DataFrame, tree_no: int = 1) -> DataFrame:
    """Return the ``row_count``, ``mean_return`` and split of each node reached by at least one row.

    The root is node 0, and node k has left child 2k+1 and right child 2k+2. Leaves have a null
    ``predictor``, ``threshold`` and ``gain``.
    """
    tree = model.trees[tree_no - 1]

    def build_path_expr(*path: int) -> str:
        slot = path[-1]
        predictor_no, threshold, _, _ = tree[slot].tolist()
        if predictor_no == LEAF:
            return literal(path)
        left, right = (build_path_expr(*path, 2 * slot + offset) for offset in (1, 2))
        return f"if({model.predictors[predictor_no]} <= {literal(threshold)}, {left}, {right})"

    def build_split_entry(slot: int) -> str:
        predictor_no, threshold, _, gain = tree[slot].tolist()
        fields = {
            "predictor": model.predictors[predictor_no],
            "threshold": threshold,
            "gain": gain,
        }
        return f"{slot}, {struct_expr(**{name: literal(value) for name, value in fields.items()})}"

    entries = ", ".join(
        map(build_split_entry, np.flatnonzero(tree["predictor_no"] >= 0).tolist())
    )
    split_map = f"map({entries})::map<int, struct<predictor string, threshold double, gain double>>"
    node_visits_df = project(df, LABEL, node_no=f"explode({build_path_expr(0)})")
    node_stats_df = summarize(
        node_visits_df, ["node_no"], row_count="count(*)", mean_return=f"avg({LABEL})"
    )
    return project(
        derive(node_stats_df, split=f"try_element_at({split_map}, node_no)"),
        "node_no",
        "row_count",
        mean_return=snap_to_zero("mean_return"),
        predictor="split.predictor",
        threshold=snap_to_zero("split.threshold"),
        gain="split.gain",
    )
