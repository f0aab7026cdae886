"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from troycast.llm.partitioning import with_group_totals
from troycast.llm.staging import Stage
from troycast.operators.frames import project, summarize


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``node`` and ``other``.

    The root is the component's smallest node and has no row of its own. The edge count never grows,
    and even long chains converge in few iterations. ``input_edges`` is read several times, so it
    should be materialized as a table.
    """
    edges = project(
        input_edges, node="greatest(node, other)", root="least(node, other)"
    )
    edges = edges.filter("node != root")
    while not _is_forest_of_stars(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    with_min = with_group_totals(
        symmetric_edges, ["centre"], "neighbour", lowest="min(neighbour)"
    )
    return project(
        with_min.filter("neighbour > centre"),
        node="neighbour",
        root="least(lowest, centre)",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_totals(edges, ["node"], "root", lowest="min(root)")
    return project(
        with_min, node="if(root = lowest, node, root)", root="lowest"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, is_leaf)"
    )
    node_stats = summarize(
        endpoints, ["member"], is_leaf="any(is_leaf)", degree="count(*)"
    )
    return node_stats.filter("is_leaf AND degree > 1").count() == 0
