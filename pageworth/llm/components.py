"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators.lookups import look_up
from pageworth.runtime import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to its component's smallest node, `root`.

    Roots themselves are omitted. Each iteration hooks every node to its smallest neighbour and
    applies path halving (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Iterations are checkpointed, never add edges, and run until convergence.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = _orient_edges(edges.withColumn("moved", F.lit(True)))
    while True:
        edges = checkpointer.advance(_hook_and_halve, edges)
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("other").alias("root"))


def _hook_and_halve(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
    grandparents = parents.toDF("other", "grandparent")
    edges = look_up(look_up(edges, parents, ["node"]), grandparents, ["other"], "left")
    updated_edges = edges.selectExpr(
        "if(other = parent, node, parent) AS node",
        "coalesce(grandparent, other) AS other",
        "other != parent OR grandparent IS NOT NULL AS moved",
    )
    return (
        _orient_edges(updated_edges)
        .groupBy("node", "other")
        .agg(F.max("moved").alias("moved"))
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other", "moved"
    )
