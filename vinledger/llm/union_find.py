"""Distributed union-find using only DataFrame operations.

Implements the connect, shortcut and alter loop from Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). The edge count never grows, and a component of n nodes
converges in O(log^2 n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinledger.runtime import Materialize


def find_roots(links: DataFrame, materialize: Materialize) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `links` has two id columns. It is read twice, so it should already be materialized.
    """
    edges = _orient_edges(links, *map(F.col, links.columns), F.lit(True))
    while not edges.filter("moved").isEmpty():
        edges = materialize(_compress_paths(edges, materialize))
    return edges.select("node", F.col("parent").alias("root"))


def _compress_paths(edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Link each node to its min parent's min parent, and move its other edges to its min parent."""
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    grandparents = min_parents.toDF("parent", "above")
    is_min_parent = F.col("parent") == F.col("lowest")
    altered_edges = _orient_edges(
        edges.join(min_parents, "node").join(grandparents, "parent", "left"),
        F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest")),
        F.coalesce("above", "parent"),
        ~is_min_parent | F.col("above").isNotNull(),
    )
    return altered_edges.groupBy("node", "parent").agg(
        F.bool_or("moved").alias("moved")
    )


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"),
        F.least(src, dst).alias("parent"),
        moved.alias("moved"),
    )
