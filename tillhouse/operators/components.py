"""Connected components for graphs of any size and shape.

Alternates the large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and the number of iterations is
logarithmic in the length of the longest path. Before each iteration, every task applies path
compression to its own edges, so only paths that cross partitions require a shuffle.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.lookup import build_aggregate_lookup, lookup
from tillhouse.storage.scratch import pin
from tillhouse.workers import prepare_workers

# Number of Arrow batches a task holds in memory at once: one million edges by default.
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) pairs, where `root` is the smallest id in the node's component.

    `edges` has two columns of integer node ids and is undirected. Root nodes get no output row.
    """
    prepare_workers(edges.sparkSession)
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    parent_edges = pin(
        _compress_local_paths(
            non_loop_edges.selectExpr("greatest(a, b) as node", "least(a, b) as root")
        )
    )
    while not _has_converged(parent_edges):
        parent_edges = pin(
            _compress_local_paths(_small_star(pin(_large_star(parent_edges))))
        )
    return parent_edges


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph."""
    root = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return root


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node reachable within its task, preserving the components."""

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_IN_MEMORY)):
            nodes, endpoints = np.unique(
                np.concatenate(chunk.columns), return_inverse=True
            )
            root = find_local_components(len(nodes), *endpoints.reshape(2, -1))
            has_parent = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[has_parent], "root": nodes[root[has_parent]]}
            )

    return edges.distinct().mapInArrow(compress_paths, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    parent_edges = edges.selectExpr("node as root", "root as further")
    joined = lookup(
        edges, build_aggregate_lookup(parent_edges, ["root"], further=F.min("further"))
    )
    return joined.selectExpr("node", "coalesce(further, root) as root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its smaller neighbours, to the smallest of them."""
    joined = lookup(
        edges, build_aggregate_lookup(edges, ["node"], smallest=F.min("root"))
    )
    return joined.selectExpr(
        "if(root = smallest, node, root) as node", "smallest as root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    return (
        edges.selectExpr("stack(2, node, root, root, node) as (node, neighbour)")
        .groupBy("node")
        .agg(expr("min(neighbour) < node and count(*) > 1 as unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
