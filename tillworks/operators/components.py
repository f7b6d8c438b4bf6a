"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Path lengths roughly halve in each
step, the edge count never grows, and the neighbours of a high-degree node are only ever aggregated with `min`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.storage.scratch import Workspace, materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    joined_df = lookup(edges, _get_min_parents(edges), {"parent": "node"}, "left")
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to that node's minimum parent."""
    joined_df = lookup(edges, _get_min_parents(edges), "node")
    return joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has two parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, has_parent)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("sum(has_parent) > 0 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to its `root`, the smallest node in its component.

    Roots and nodes that have only self-loops are omitted.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    with Workspace() as workspace:
        edges = workspace.store(
            "edges",
            pairs.selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS parent"
            ),
        )
        while not _has_converged(edges):
            edges = workspace.store("edges", _small_star(_large_star(edges)))
        return materialize(edges.withColumnRenamed("parent", "root"))
