"""Distributed connected components of an edge list, without collecting it on one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillcast.llm.arrays import columns_to_numpy
from tillcast.settings import MAX_TASK_ROWS
from tillcast.sources.files import materialize


def connected_components(input_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, identified by its smallest node id.

    ``input_df`` is an edge list with two id columns. Tasks first contract bounded sets of edges
    to stars with union-find; then each node's edges are rewired to its smallest neighbour, which
    roughly halves path lengths. This repeats until the graph is a star forest. Each iteration is
    materialized, which truncates the lineage and lets adaptive query execution split joins that
    are skewed on a large component's root.
    """
    max_edges_per_task = MAX_TASK_ROWS.get(input_df.sparkSession)

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= max_edges_per_task:
                yield _reduce_to_star_edges(pending)
                pending = []
        if pending:
            yield _reduce_to_star_edges(pending)

    edges_df = materialize(_orient_edges_descending(input_df))
    num_partitions = max(1, math.ceil(edges_df.count() / max_edges_per_task))
    while True:
        edges_df = materialize(
            edges_df.coalesce(num_partitions).mapInArrow(
                contract_edges, "node long, component long"
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _shortcut_edges(edges_df)


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node connected to each."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return nodes, nodes[roots]


def _reduce_to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = find_local_roots(
        *columns_to_numpy(pa.concat_batches(batches), "node", "component")
    )
    return pa.record_batch(
        {"node": nodes[nodes != roots], "component": roots[nodes != roots]}
    )


def _orient_edges_descending(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.toDF("one", "other").filter("one != other")
    return endpoints_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS component"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, component, 0, 1) AS (node, down, up)"
    )
    violations_df = (
        endpoints_df.groupBy("node")
        .agg(expr("sum(down) + max(up)").alias("n"))
        .filter("n > 1")
    )
    return not violations_df.count()


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = materialize(
        edges_df.groupBy("node").agg(F.min("component").alias("parent"))
    )
    joined_df = edges_df.join(parents_df, "node").join(
        parents_df.toDF("component", "above"), "component", "left"
    )
    rewired_df = joined_df.selectExpr(
        "if(component = parent, node, parent)", "coalesce(above, component)"
    )
    return _orient_edges_descending(rewired_df).distinct()
