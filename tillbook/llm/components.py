"""Distributed connected components, used by the operators that cluster near duplicates."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least

from tillbook.operators.joins import lookup_join, rows_per_task
from tillbook.sources.scratch import IterationState

EDGE_SCHEMA = "node long, root long"


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``range(n_nodes)``."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_local_roots(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract_edges(edges: DataFrame, n_edges: int) -> DataFrame:
    """Contract each task-sized block of edges so its nodes point to the smallest node in their local component."""
    block_size = rows_per_task(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_size:
                yield _build_star_edges(buffer)
                buffer = []
        if buffer:
            yield _build_star_edges(buffer)

    return edges.coalesce(max(math.ceil(n_edges / block_size), 1)).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    min_neighbours = directed_edges.groupBy("centre").agg(
        least(F.min("other"), col("centre")).alias("smallest")
    )
    return lookup_join(directed_edges, min_neighbours, ["centre"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    directed_edges = edges.toDF("centre", "other").unionByName(
        edges.toDF("other", "centre")
    )
    larger_neighbours = _with_min_neighbour(directed_edges).filter("other > centre")
    return larger_neighbours.select("other", "smallest").toDF("node", "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    directed_edges = _with_min_neighbour(edges.toDF("centre", "other"))
    return directed_edges.selectExpr(
        "if(other = smallest, centre, other) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) converge
    in O(log^2 n) iterations on any graph and never collect a node's neighbours in one task.
    Contracting blocks of edges before each iteration avoids most of those iterations.
    """
    state = IterationState("components")
    edges, metrics = state.save(edges.toDF("node", "root"), count=count("*"))
    while True:
        edges, _ = state.save(
            _contract_edges(edges, metrics["count"]), count=count("*")
        )
        if _is_star_forest(edges):
            return edges
        edges, _ = state.save(_large_star(edges), count=count("*"))
        edges, metrics = state.save(_small_star(edges), count=count("*"))


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, value_column: str
) -> DataFrame:
    """Replace ``value_column`` with its minimum over each connected component. Expects one row per ``node``."""
    roots = connected_components(edges)
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    non_root_min = (
        nodes.join(roots, "node")
        .groupBy("root")
        .agg(F.min(value_column).alias("least"))
    )
    component_min = non_root_min.join(
        nodes.select(col("node").alias("root"), value_column), "root"
    )
    component_min = component_min.select(
        "root", least("least", value_column).alias("least")
    )
    return (
        lookup_join(members, component_min, ["root"], "left")
        .withColumn(value_column, coalesce("least", value_column))
        .drop("least")
    )
