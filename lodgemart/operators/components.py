"""Connected components by iterative graph contraction.

Each iteration assigns new hashed priorities and merges every node into the highest-priority node
found connected to it, which shrinks any graph, long chains included, by a constant factor
(Łącki, Mirrokni and Włodarczyk, 2018). A task follows all the edges in its partition, not just
one hop, so the fewer partitions the graph spans, the faster it converges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import lookup_join
from lodgemart.session import register_pickle_by_value_module
from lodgemart.sources.scratch import staged

register_pickle_by_value_module(__name__)

# Approximate number of edges a task processes at a time, regardless of partition size.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, the lowest reachable node id.

    ``edges`` has two non-null bigint columns and is treated as undirected.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    root_mappings = []
    for iteration in count():
        roots = staged(_find_roots(edges, iteration, edges_per_chunk))
        root_mappings.append(roots)
        contracted = _relabel(_relabel(edges, "a", roots), "b", roots).filter("a != b")
        edges = staged(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        if edges.isEmpty():
            break
    labels = root_mappings.pop()
    while root_mappings:
        labels = _relabel(root_mappings.pop(), "leader", labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, "leader").select("node", "component")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, roots.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_roots(edges: DataFrame, iteration: int, edges_per_chunk: int) -> DataFrame:
    """Map each ``node`` to a ``leader``, the highest-priority connected node any task finds."""
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        # Rebalancing co-locates a node's edges, unless it has too many for one task.
        .hint("rebalance", "a")
        .selectExpr(
            "*",
            *(
                f"xxhash64({endpoint}, {iteration}) AS {endpoint}_priority"
                for endpoint in "ab"
            ),
        )
        .mapInArrow(
            partial(_find_roots_by_chunk, edges_per_chunk), "node bigint, leader bigint"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64(leader, {iteration})) AS leader"))
    )


def _find_roots_by_chunk(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, row_count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            chunk.append(batch.slice(start, size))
            row_count += chunk[-1].num_rows
            if row_count >= size:
                yield _find_local_roots(pa.Table.from_batches(chunk))
                chunk, row_count = [], 0
    if chunk:
        yield _find_local_roots(pa.Table.from_batches(chunk))


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Find roots within a chunk. Nodes are indexed by priority, so the lowest index is the root."""
    ids = np.append(edges["a"], edges["b"])
    priorities = np.append(edges["a_priority"], edges["b_priority"])
    nodes, first_indices, endpoints = np.unique(
        ids, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_indices])
    nodes = nodes[priority_order]
    endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
    roots = union_find(np.arange(len(nodes)), endpoints)
    return pa.record_batch({"node": nodes, "leader": nodes[roots]})


def union_find(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Run a vectorised union-find on 2 x N ``endpoints`` and return each index's lowest root."""
    while True:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return roots
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
