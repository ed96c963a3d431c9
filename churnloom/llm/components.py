"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from churnloom.llm.frames import Workspace, with_group_aggregates


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to `root`, the smallest node in its component.

    Iterates until every component is a star, which takes about log(component size) rounds. Neighbours
    are aggregated to their minimum and never collected, so high-degree nodes are safe.
    """
    edges = workspace.settle(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        neighbours = with_group_aggregates(
            _symmetrize_edges(edges), "node", "other", least=F.min("other")
        )
        large_star = neighbours.filter("other > node").selectExpr(
            "other AS node", "least(least, node) AS other"
        )
        parents = with_group_aggregates(
            workspace.settle(large_star.distinct()),
            "node",
            "other",
            least=F.min("other"),
        )
        small_star = parents.selectExpr(
            "explode(array(node, other)) AS node", "least AS other"
        )
        edges = workspace.settle(_canonicalize_edges(small_star))
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    non_loop_edges = edges.filter("node != other")
    return non_loop_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0
