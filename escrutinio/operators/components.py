"""Connected components of a graph of any size and diameter.

Follows the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Before each iteration, every task contracts its local edges, so a graph whose
components do not span partitions needs no iterations at all.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.cluster import materialize
from escrutinio.operators.batches import rebatch
from escrutinio.operators.groups import join_summary


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Map nodes 0 to `n_nodes` - 1 to the smallest node in their component, using only task-local edges."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_local_components(edges: DataFrame, edges_per_slab: int) -> DataFrame:
    """Replace each batch of edges with edges from its nodes to the smallest node in their batch-local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, edges_per_slab):
            nodes = pa.chunked_array(batch[0].chunks + batch[1].chunks).unique().sort()
            src, dst = (
                pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns
            )
            root = local_connected_components(src, dst, len(nodes))
            children = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(children), nodes.take(root[children])], ["child", "parent"]
            )

    node_type = edges.dtypes[0][1]
    return materialize(
        edges.mapInArrow(contract_partition, f"child {node_type}, parent {node_type}")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_child) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy(F.col("child").alias("node")).agg(
        F.min("parent").alias("lowest")
    )
    return join_summary(
        edges, min_parents.withColumnRenamed("node", join_key), [join_key], "left"
    )


def _large_small_star_step(edges: DataFrame) -> DataFrame:
    large_star = (
        _with_min_parent(edges, "parent")
        .selectExpr("child", "coalesce(lowest, parent) AS parent")
        .distinct()
    )
    small_star = _with_min_parent(large_star, "child").selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )
    return small_star.distinct()


def connected_components(
    edges: DataFrame, edges_per_slab: int = 1_000_000
) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's smallest node.

    `edges` has two string or numeric columns. Nodes with only self-loops are omitted, like isolated nodes.
    """
    stars = _contract_local_components(edges, edges_per_slab)
    while not _is_star_forest(stars):
        stars = _contract_local_components(
            _large_small_star_step(stars), edges_per_slab
        )
    roots = stars.select("parent").distinct().select("parent", "parent")
    return stars.union(roots).toDF("node", "component")
