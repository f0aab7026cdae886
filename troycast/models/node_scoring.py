"""Score any number of saved releases directly from the registry tables, entirely in the JVM.

Each tree is packed into one row and joined to the feature rows. A chain of projections, one per
level of the deepest tree, traverses the joined tree, and a partial aggregate sums the leaf values.
Whole-stage codegen fuses all three into one loop, so the (row, tree) pairs are never materialized
or shuffled. No model is collected, and the plan is the same for any number of releases and trees.
For a single release, ``scoring`` is faster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troycast.domain import FOREST, PREDICTORS, TREE_MODELS
from troycast.functions.numbers import nan_to_null
from troycast.functions.sql import array_expr, is_in, literal, struct_expr
from troycast.models.registry import Registry
from troycast.operators.frames import derive, project, summarize
from troycast.session import get_parallelism
from troycast.sources.folders import checkpoint

# Releases are joined in blocks of about this size, and broadcast if they all fit in one block.
BLOCK_BYTES = 64 << 20

# Upper bounds on the size of a packed tree: per node, per tree, and per model input.
_NODE_BYTES = 64
_TREE_BYTES = 256
_INPUT_BYTES = 8


def score_releases(
    features_df: DataFrame,
    registry: Registry,
    feature_cols: Sequence[str] = PREDICTORS,
    block_bytes: int = BLOCK_BYTES,
    kept: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per feature row and ``release_no``, with each tree model's log return.

    A prediction is null if the release lacks the model, if the model lists a predictor that is not
    in ``feature_cols``, or if the row is missing a value for one of the model's predictors.

    ``kept`` lists the input columns to pass through (all by default; fewer is faster). They must
    uniquely identify each distinct row. Duplicate rows are deduplicated.
    """
    kept = list(kept or features_df.columns)
    trees_df = checkpoint(_build_model_trees(registry, feature_cols))
    stats = summarize(
        trees_df, [], bytes="sum(packed_bytes)", levels="max(levels)"
    ).first()
    values = [nan_to_null(name) for name in feature_cols]
    null_indices = array_expr(
        f"if(isnull({value}), {idx}, -1)" for idx, value in enumerate(values)
    )
    inputs_df = project(
        features_df,
        *kept,
        row_values=array_expr(values),
        gaps=f"array_remove({null_indices}, -1)",
    )
    traversal_df = _cross_join_trees(
        inputs_df, trees_df, blocks=math.ceil((stats.bytes or 1) / block_bytes)
    )
    child_idx = (
        "if(get(row_values, node.input) <= node.threshold, node.on_left, node.on_right)"
    )
    for _ in range(stats.levels or 0):
        traversal_df = derive(traversal_df, node=f"get(nodes, {child_idx})")
    has_missing_input = "size(gaps) > 0 AND arrays_overlap(gaps, inputs)"
    predictions_df = summarize(
        derive(traversal_df, leaf=f"if({has_missing_input}, NULL, node.value)"),
        [*kept, "release_no", "model_no"],
        log_return="max(base_return) + max(weight) * avg(leaf)",
    )
    pivot_exprs = {
        name: f"max(if(model_no = {model_no}, log_return, NULL))"
        for model_no, name in enumerate(TREE_MODELS)
    }
    return summarize(predictions_df, [*kept, "release_no"], **pivot_exprs)


def find_unscorable_models(
    registry: Registry, feature_cols: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return models with predictors not in ``feature_cols``, listed in ``unknown_predictors``."""
    unknown_expr = f"filter(predictors, name -> NOT {is_in('name', feature_cols)})"
    models_df = project(
        registry.models, "release_no", "model_name", unknown_predictors=unknown_expr
    )
    return models_df.filter("size(unknown_predictors) > 0")


def _cross_join_trees(
    inputs_df: DataFrame, trees_df: DataFrame, blocks: int
) -> DataFrame:
    """Cross join rows with trees, partitioned so that a task handles one block of releases."""
    keyed_trees_df = derive(
        trees_df, release_block=f"int(pmod(xxhash64(release_no), {blocks}))"
    )
    inputs_df = derive(inputs_df, release_block=f"explode(sequence(0, {blocks - 1}))")
    if blocks == 1:
        return inputs_df.join(F.broadcast(keyed_trees_df), "release_block")
    parallelism = get_parallelism(inputs_df.sparkSession)
    join_keys = ["release_block", "row_block"]
    inputs_df = derive(inputs_df, row_block=f"int(pmod(xxhash64(*), {parallelism}))")
    keyed_trees_df = derive(
        keyed_trees_df, row_block=f"explode(sequence(0, {parallelism - 1}))"
    )
    left_df, right_df = (
        df.repartition(blocks * parallelism, *join_keys)
        for df in (inputs_df, keyed_trees_df)
    )
    return left_df.join(right_df.hint("merge"), join_keys)


def _build_model_trees(registry: Registry, feature_cols: Sequence[str]) -> DataFrame:
    """Build one row per tree. A model predicts ``base_return + weight * mean(leaf values)``.

    The model's ``inputs`` and each node's ``input`` are indices into ``feature_cols``. If a
    predictor is missing from it, the model's trees have null ``nodes``. Trees are sorted so that
    identical models sum their leaf values in the same order.
    """

    def index_expr(name_expr: str, names: Sequence[str]) -> str:
        return f"int(array_position({literal(names)}, {name_expr})) - 1"

    models_df = derive(
        registry.models.filter(is_in("model_name", TREE_MODELS)),
        inputs=f"transform(predictors, name -> coalesce({index_expr('name', feature_cols)}, -1))",
    )
    tree_counts_df = summarize(
        registry.nodes, ["model_id"], tree_count="count(DISTINCT tree_no)"
    )
    passthrough_fields = {
        name: f"node.{name}" for name in ("threshold", "on_left", "on_right", "value")
    }
    remapped_node = struct_expr(input="get(inputs, node.input)", **passthrough_fields)
    trees_df = derive(
        _pack_trees(registry.nodes).join(
            models_df.join(tree_counts_df, "model_id"), "model_id"
        ),
        nodes=f"if(array_contains(inputs, -1), NULL, transform(nodes, node -> {remapped_node}))",
    )
    is_forest = f"model_name = {literal(FOREST)}"
    return project(
        trees_df.repartition("model_id").sortWithinPartitions("model_id", "tree_no"),
        "release_no",
        "inputs",
        "nodes",
        "levels",
        node="get(nodes, start)",
        model_no=index_expr("model_name", TREE_MODELS),
        base_return=f"if({is_forest}, 0D, base_return)",
        weight=f"if({is_forest}, 1, tree_count)",
        packed_bytes=f"""{_TREE_BYTES} + {_INPUT_BYTES} * size(inputs)
            + {_NODE_BYTES} * coalesce(array_size(nodes), 0)""",
    )


def _pack_trees(nodes_df: DataFrame) -> DataFrame:
    """Pack each tree into one row, with child pointers stored as indices into ``nodes``.

    Leaves point to themselves, so a traversal from ``start`` ends on its leaf after ``levels`` or
    more steps.
    """
    node_expr = "struct(node_no, is_leaf, predictor_no, threshold, left_no, right_no, leaf_value)"
    trees_df = summarize(
        nodes_df,
        ["model_id", "tree_no"],
        listed=f"sort_array(collect_set({node_expr}))",
    )

    def node_index_expr(node_no: str) -> str:
        return f"int(array_position(numbers, {node_no})) - 1"

    linked_node = struct_expr(
        input="if(node.is_leaf, 0, node.predictor_no)",
        threshold="node.threshold",
        on_left=f"if(node.is_leaf, own_place, {node_index_expr('node.left_no')})",
        on_right=f"if(node.is_leaf, own_place, {node_index_expr('node.right_no')})",
        value="node.leaf_value",
    )
    indexed_df = derive(
        derive(trees_df, numbers="listed.node_no"),
        start=node_index_expr("0"),
        nodes=f"transform(listed, (node, own_place) -> {linked_node})",
    )
    split_nodes = "filter(level.places, at -> nodes[at].on_left <> at)"
    children = f"flatten(transform({split_nodes}, at -> array(nodes[at].on_left, nodes[at].on_right)))"
    next_level = struct_expr(
        places=f"array_distinct({children})", depth="level.depth + 1"
    )
    depth = f"""aggregate(
        nodes,
        {struct_expr(places="array(start)", depth="-1")},
        (level, unused) -> if(size(level.places) = 0, level, {next_level}),
        level -> level.depth)"""
    return project(indexed_df, "model_id", "tree_no", "nodes", "start", levels=depth)
