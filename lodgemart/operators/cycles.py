"""Strongly connected components: maximal sets of mutually reachable nodes.

Nodes with no incoming or no outgoing edge are trimmed. Each remaining node is then labelled with
its highest-priority ancestor and its highest-priority descendant. If the two labels are equal, its
component is resolved. Every other component consists of nodes that share both labels, so only the
edges between such nodes are kept for the next iteration, which uses new priorities.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import lookup_join, union_all
from lodgemart.session import run_in_parallel
from lodgemart.sources.scratch import staged

# Trimming repeats while it removes at least this fraction of the edges. Label propagation breaks
# up a long chain in far fewer iterations than trimming it from its ends would.
MIN_TRIM_FRACTION = 0.1


def strongly_connected_components(arrows: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (lowest node id) and ``size`` for multi-node components.

    ``arrows`` holds distinct directed edges as two non-null bigint columns, tail and head.
    """
    arrows = staged(arrows.toDF("tail", "head").filter("tail != head"))
    component_dfs = [
        arrows.selectExpr("tail AS node", "tail AS component", "0L AS size").limit(0)
    ]
    for step in count():
        arrows = _trim_graph(arrows)
        if arrows.isEmpty():
            return union_all(component_dfs)
        components, arrows = _split_components(arrows, step)
        component_dfs.append(components)


def _trim_graph(arrows: DataFrame) -> DataFrame:
    previous_count = float("inf")
    edge_count = arrows.count()
    while 0 < edge_count <= (1 - MIN_TRIM_FRACTION) * previous_count:
        arrows = staged(_drop_sources_and_sinks(arrows))
        previous_count = edge_count
        edge_count = arrows.count()
    return arrows


def _drop_sources_and_sinks(arrows: DataFrame) -> DataFrame:
    """Keep only edges between nodes that have both incoming and outgoing edges."""
    endpoints = arrows.selectExpr("stack(2, tail, true, head, false) AS (node, leaves)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("min(leaves) != max(leaves) AS passable")
    )
    for endpoint in ("tail", "head"):
        internal_nodes = nodes.filter("passable").selectExpr(f"node AS {endpoint}")
        arrows = lookup_join(arrows, internal_nodes, endpoint, "left_semi")
    return arrows


def _split_components(arrows: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Run one labelling pass and return the resolved components and remaining candidate edges."""
    directions = arrows.select("tail", "head"), arrows.select("head", "tail")
    searches = [partial(_propagate_labels, direction, step) for direction in directions]
    upstream, downstream = run_in_parallel(arrows.sparkSession, searches)
    labels = upstream.toDF("node", "upstream").join(
        downstream.toDF("node", "downstream"), "node"
    )

    is_resolved = F.col("upstream") == F.col("downstream")
    resolved = labels.filter(is_resolved)
    unresolved = labels.filter(~is_resolved)
    component_stats = resolved.groupBy("upstream").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    components = lookup_join(resolved, component_stats.filter("size > 1"), "upstream")

    arrows = lookup_join(arrows, unresolved.withColumnRenamed("node", "tail"), "tail")
    head_labels = unresolved.withColumnRenamed("node", "head")
    arrows = lookup_join(arrows, head_labels, head_labels.columns, "left_semi").select(
        "tail", "head"
    )
    return components.select("node", "component", "size"), staged(arrows)


def _propagate_labels(arrows: DataFrame, step: int) -> DataFrame:
    """Label each node with the highest-priority node that reaches it, including itself.

    Each node also reads the label of its current best ancestor (pointer jumping), so labels
    propagate along long paths in fewer iterations.
    """
    arrows = arrows.toDF("speaker", "node")
    nodes = arrows.selectExpr("stack(2, node, speaker) AS node").distinct()
    labels = staged(nodes.withColumn("best", F.col("node")))
    best_label = F.expr(f"min_by(best, xxhash64(best, {step})) AS best")
    while True:
        augmented_edges = arrows.unionByName(labels.toDF("node", "speaker"))
        messages = lookup_join(
            augmented_edges, labels.toDF("speaker", "best"), "speaker"
        ).drop("speaker")
        by_node = union_all(
            [messages, labels.withColumn("before", F.col("best"))]
        ).groupBy("node")
        updated = staged(by_node.agg(best_label, F.max("before").alias("before")))
        labels = updated.drop("before")
        if updated.filter("best != before").isEmpty():
            return labels
