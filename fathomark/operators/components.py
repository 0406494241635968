"""Compute connected components in a number of passes independent of the graph's diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), after an initial pass that labels small subgraphs locally within each task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from fathomark import session
from fathomark.operators.skew import repartition_groups, spread_join
from fathomark.sources.workspace import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` to `nodes` (node, ...) that uniquely identifies each connected component.

    `edges` has endpoint columns `a` and `b`, plus `block`. Nodes are partitioned into blocks of
    bounded size; `block` is the block containing both endpoints, or null for a cross-block edge.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    n_edges = edges.count()
    labelled = nodes.withColumn("label", col("node"))
    if n_edges <= session.get_slice_row_limit(spark):
        return _relabel(labelled, "label", _label_partitions(edges, lit(0)), n_edges)
    n_buckets = max(
        session.get_shuffle_partitions(spark),
        math.ceil(n_edges / session.get_task_row_limit(spark)),
    )
    bucket = pmod(xxhash64("block"), lit(n_buckets))
    local_labels = materialize(
        _label_partitions(edges.filter("block IS NOT NULL"), bucket)
    )
    global_labels = _label_components(
        _contract_edges(edges.filter("block IS NULL"), local_labels, n_edges), depth=0
    )
    return _relabel(
        _relabel(labelled, "label", local_labels, n_edges),
        "label",
        global_labels,
        n_edges,
    )


def _label_components(edges: DataFrame, depth: int) -> DataFrame:
    """Return (node, label) for every edge endpoint, using recursive contraction."""
    edges = materialize(edges)
    n_edges = edges.count()
    if n_edges <= session.get_task_row_limit(edges.sparkSession):
        return _label_partitions(edges, lit(0))
    # Map each node to the node with the lowest hash among itself and its neighbours. Each round
    # removes a roughly constant fraction of the nodes, even on a long chain.
    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    min_hash_node = min_by("other", xxhash64(lit(depth), "other")).alias("label")
    representatives = materialize(adjacency.groupBy("node").agg(min_hash_node))
    contracted_labels = _label_components(
        _contract_edges(edges, representatives, n_edges), depth + 1
    )
    return materialize(_relabel(representatives, "label", contracted_labels, n_edges))


def _relabel(df: DataFrame, column: str, labels: DataFrame, n_edges: int) -> DataFrame:
    """Replace the node IDs in `column` with their labels, leaving unmatched IDs unchanged.

    `labels` must be derived from at most `n_edges` edges.
    """
    labels = labels.select(col("node").alias(column), col("label").alias("_new"))
    joined = spread_join(df, labels, [column], "left", lookup_rows=2 * n_edges)
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _contract_edges(edges: DataFrame, labels: DataFrame, n_edges: int) -> DataFrame:
    edges = edges.select("a", "b")
    for endpoint in ("a", "b"):
        edges = _relabel(edges, endpoint, labels, n_edges)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_partitions(edges: DataFrame, partition_key: Column) -> DataFrame:
    grouped = repartition_groups(
        edges.select("a", "b", partition_key.alias("lot")), ["lot"]
    ).groupBy("lot")
    return grouped.applyInArrow(_label_local_components, "node bigint, label bigint")


def _label_local_components(edges: pa.Table) -> pa.Table:
    """Label each node with the minimum node ID in its component of this subgraph."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = union_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "label": nodes[roots]})


def union_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Run union-find over the edges in `endpoints` (shape 2 x n) and return the updated roots.

    `roots` maps each index to the minimum index in its component.
    """
    while True:
        low, high = np.sort(roots[endpoints], axis=0)
        if np.array_equal(low, high):
            return roots
        np.minimum.at(roots, high, low)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
