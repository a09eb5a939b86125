"""Connected components for graphs of any size, using DataFrame operations.

Each iteration points every node at its smallest neighbour, halves the depth of the resulting trees and
reattaches all other edges to the parents (after Liu and Tarjan, "Simple concurrent labeling algorithms for
connected components", 2019). The edge count never grows, a clique takes one iteration, and a chain of n
nodes takes O(log n). Each iteration is materialized, so losing an executor only recomputes part of one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.operators.layout import salted_join
from pointfold.workspace import drop_materialized, materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node; a component's id is its smallest node.

    ``raw_edges`` has two columns of the same orderable type. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored.
    """
    edges = materialize(
        _canonical_edges(raw_edges.toDF("a", "b"), F.col("a"), F.col("b"))
    )
    while True:
        nodes = materialize(_find_parents(edges))
        if nodes.filter(
            (F.col("parent") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            drop_materialized(edges)
            return nodes.select("node", F.col("parent").alias("component"))
        next_edges = materialize(_lift(edges, nodes))
        drop_materialized(edges, nodes)
        edges = next_edges


def _canonical_edges(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return (
        rows.filter(a != b)
        .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
        .distinct()
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), F.count("*").alias("degree")
    )


def _lift(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        parents = nodes.toDF(endpoint, f"{endpoint}_parent", "degree")
        edges = salted_join(edges, parents, [endpoint], count="degree").drop("degree")
    is_tree_edge = F.col("high_parent") == F.col("low")
    return _canonical_edges(
        edges,
        F.col("low_parent"),
        F.when(is_tree_edge, F.col("high")).otherwise(F.col("high_parent")),
    )
