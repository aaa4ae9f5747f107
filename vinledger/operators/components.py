"""Connected components of a graph whose nodes are 64-bit ids.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), so the number of iterations is logarithmic in path length. Between iterations,
each task also contracts the components within its own partition. Edges are range-partitioned by id
and related ids tend to be close, so local contraction alone usually resolves most of the graph.

Throughout this module, an edge points from a `node` to a `parent` with a lower id.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinledger.operators.joins import lookup_join
from vinledger.runtime import Materialize, materialize, scratch_tables

# A task contracts this many Arrow batches at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to the lowest id in its `component`, omitting that lowest node itself."""
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).cast("long").alias("node"),
        F.least(src_col, dst_col).cast("long").alias("parent"),
    )
    with scratch_tables(edges.sparkSession) as checkpoint:
        graph = _contract_locally(oriented_edges, checkpoint)
        while not _has_converged(graph):
            graph = _contract_locally(
                _small_star(checkpoint(_large_star(graph, checkpoint))), checkpoint
            )
        return materialize(graph.withColumnRenamed("parent", "component"))


def _min_parents(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(graph: DataFrame, checkpoint: Materialize) -> DataFrame:
    """Redirect every edge to its parent's minimum parent.

    Materializing the minimum parents lets adaptive execution split stars too small to be salted.
    """
    grandparents = checkpoint(_min_parents(graph)).withColumnRenamed("node", "parent")
    joined = lookup_join(graph, grandparents, ["parent"], "left", spread_by=["node"])
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    joined = lookup_join(graph, _min_parents(graph), ["node"], spread_by=["parent"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _has_converged(graph: DataFrame) -> bool:
    """Check whether every component is a star: each node with a parent has exactly one edge."""
    endpoints = graph.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    return degrees.filter(F.col("has_parent") & (F.col("edges") > 1)).count() == 0


def _contract_locally(graph: DataFrame, checkpoint: Materialize) -> DataFrame:
    partitioned = graph.repartitionByRange("node", "parent").sortWithinPartitions(
        "node", "parent"
    )
    return checkpoint(
        partitioned.mapInArrow(_build_local_stars, "node long, parent long")
    )


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges with stars that connect the same nodes, using a vectorized union-find."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        src, dst = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (unmerged := src != dst).any():
            src, dst = src[unmerged], dst[unmerged]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
            src, dst = root[src], root[dst]
        is_child = ids[root] != ids
        yield pa.record_batch({"node": ids[is_child], "parent": ids[root[is_child]]})
