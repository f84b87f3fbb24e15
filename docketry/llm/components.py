"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation and a join, so the neighbours of a high-degree node are never collected in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from docketry.operators.workspace import Workspace
from docketry.storage.scratch import ScratchTable


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (`node`, `component`) rows, where `component` is the smallest reachable node id.

    The smallest node of each component has no row. `edges` has two columns of node ids. Edge
    direction, duplicates, self-loops and nulls are ignored. The result is valid until `workspace`
    is closed.
    """
    edge_table = ScratchTable(_orient_edges(edges, *edges.columns))
    while not _is_star_forest(edge_table.rows):
        with edge_table as graph, Workspace() as step_workspace:
            edge_table = ScratchTable(
                _small_star(
                    step_workspace.table(_large_star(graph, step_workspace)),
                    step_workspace,
                )
            )
    return workspace.enter_context(edge_table).toDF("node", "component")


def _orient_edges(edges: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    oriented_edges = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return oriented_edges.where("high > low").distinct()


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(graph: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = workspace.lookup(_min_neighbours(graph), "high").extend(
        graph, "low"
    )
    return _orient_edges(edges_with_min, "high", coalesce("least", "low"))


def _small_star(graph: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = workspace.lookup(_min_neighbours(graph), "high").extend(graph)
    return _orient_edges(edges_with_min, expr("if(low = least, high, low)"), "least")


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = graph.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("is_inner")
    )
    return nodes.where("is_inner").count() == 0
