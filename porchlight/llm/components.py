"""Connected components for graphs that are already mostly star-shaped, such as graphs of duplicate documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr

from porchlight.sources.scratch import stage


def link_to_component_min(edges: DataFrame) -> DataFrame:
    """Link each node directly to its component's minimum node, given edges from a ``node`` to a ``lower`` node.

    The minimum node itself has no output row. Each iteration moves both endpoints of every edge to their minimum
    neighbours, halving chain lengths (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components",
    2019). Both sides of the joins are materialized, which lets Spark split the skewed partition of a large star.
    """
    edges = stage(edges)
    while not edges.isEmpty():
        parents = stage(
            edges.groupBy("node").agg(
                F.min("lower").alias("parent"), count("*").alias("degree")
            )
        )
        endpoints = (
            edges.join(parents, "node")
            .join(
                parents.selectExpr("node AS lower", "parent AS onward"), "lower", "left"
            )
            .withColumns(
                {
                    "other": coalesce("onward", "lower"),
                    "moved": expr("degree > 1 OR isnotnull(onward)"),
                }
            )
        )
        new_edges = endpoints.selectExpr(
            "explode(array(node, greatest(parent, other))) AS node",
            "least(parent, other) AS lower",
            "moved",
        )
        new_edges = stage(
            new_edges.filter("node != lower")
            .groupBy("node", "lower")
            .agg(bool_or("moved").alias("moved"))
        )
        edges = new_edges.drop("moved")
        if new_edges.filter("moved").isEmpty():
            break
    return edges
