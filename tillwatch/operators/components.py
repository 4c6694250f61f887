"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import salted_join
from tillwatch.storage import materialize

_EDGE_SCHEMA = "high bigint, low bigint"


def connected_components(
    edge_list: DataFrame, edges_in_memory: int = 2_000_000
) -> DataFrame:
    """Label each non-isolated ``node`` with ``root``, the smallest node of its component.

    ``edge_list`` has two columns of non-null integer node ids. Large-star and small-star steps
    alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), converging in
    a polylogarithmic number of iterations regardless of graph diameter. Each step is an aggregation
    and a salted join, so a high-degree node's neighbours are not shuffled to a single task. Between
    iterations, each partition contracts its edges locally, ``edges_in_memory`` at a time, which
    eliminates most iterations.
    """
    endpoints = [F.col(name).cast("bigint") for name in edge_list.columns]
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    while True:
        simple_edges = edges.filter(F.col("high") != F.col("low")).distinct()
        edges = materialize(_contract_locally(simple_edges, edges_in_memory))
        if _is_star_forest(edges):
            break
        edges = _small_star(materialize(_large_star(edges)))
    node = F.explode(F.array("high", "low")).alias("node")
    return edges.select(node, F.col("low").alias("root")).distinct()


def union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (``left``, ``right``) pair using vectorized union-find.

    Both ``parent`` and the result map each element to the smallest member of its set.
    """
    while (parent[left] != parent[right]).any():
        roots = np.stack([parent[left], parent[right]])
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
    )
    return edges.select(F.inline(directions))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    neighbour_bounds = nodes.agg(
        F.min("other").alias("least"), F.max("other").alias("greatest")
    )
    not_converged = (F.col("least") < F.col("node")) & (
        F.col("least") != F.col("greatest")
    )
    return neighbour_bounds.filter(not_converged).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _contract_locally(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Contract the edges in each chunk of a partition into stars, preserving connectivity."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [col.to_numpy() for col in pa.Table.from_batches(batches).columns]
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        parent = union_sets(np.arange(len(nodes)), *np.split(node_idx, 2))
        is_leaf = nodes != nodes[parent]
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent][is_leaf]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_in_memory:
                yield build_stars(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield build_stars(chunk)

    return edges.mapInArrow(contract_partition, _EDGE_SCHEMA)
