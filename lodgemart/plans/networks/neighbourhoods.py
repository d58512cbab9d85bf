"""Neighbourhood detection by density-based clustering of property locations.

Implements grid-based DBSCAN (Ester et al., 1996). Each grid cell (``huddle``) is small enough that
all its points are neighbours, so in a cell with at least ``min_neighbours`` points all are core
points and need no range query. A cell's core points share a cluster, so the one with the lowest id
(``anchor``) represents them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.filters import has_valid_coordinates, all_not_null
from lodgemart.operators.components import connected_components
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join
from lodgemart.operators.proximity import (
    AXES,
    bounding_box,
    huddle,
    in_range,
    find_neighbourhoods,
    project_to_lattice,
    find_points_near_probes,
)
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables


def property_density_clusters(
    spark: SparkSession,
    source: Source,
    range_km: float = 0.3,
    min_neighbours: int = 5,
    crowd: int = 32,
) -> DataFrame:
    """Label each property with valid coordinates as a core, border or noise point.

    A core point has at least ``min_neighbours`` points within ``range_km``, itself included.
    Connected core points form a cluster, identified by their lowest id. A border point is within
    range of a core point and is assigned the lowest such cluster id.

    In cells with more than ``crowd`` core points, only the anchor runs a range query. This can miss
    an edge between two such cells, so nearby ones that end up in different clusters are then
    searched exhaustively. The result is exact for any value of ``crowd``.
    """
    tables = open_tables(spark, source)
    properties = tables.once(
        "property", "latitude", "longitude", where=has_valid_coordinates()
    )
    points = checkpointed(
        _classify_core_points(
            project_to_lattice(properties, range_km), min_neighbours, crowd
        )
    )
    probes = points.filter("NOT crowded OR property_id = node")
    neighbours = find_points_near_probes(
        probes, points.filter("core").select("node", *AXES)
    )
    edges = checkpointed(
        neighbours.selectExpr("node", "other.node AS anchor", "core").distinct()
    )
    clusters = _assign_cluster_ids(edges)
    merge_candidates = checkpointed(
        _find_dense_cores_near_other_clusters(points, clusters)
    )
    if not merge_candidates.isEmpty():
        clusters = _assign_cluster_ids(
            edges.union(checkpointed(_build_core_edges(merge_candidates, crowd)))
        )
    kind = (
        F.when(F.col("core"), "core")
        .when(all_not_null("cluster_id"), "border")
        .otherwise("noise")
    )
    labelled = lookup_join(points, clusters, "node", "left")
    return labelled.select("property_id", kind.alias("kind"), "cluster_id")


def _classify_core_points(
    points: DataFrame, min_neighbours: int, crowd: int
) -> DataFrame:
    """Add ``core``, ``crowded`` and ``node`` (the anchor for core points, else the point's id)."""
    gridded = points.withColumn("huddle", huddle())
    core_cells = (
        gridded.groupBy("huddle").count().filter(F.col("count") >= min_neighbours)
    )
    unclassified = null_safe_lookup_join(gridded, core_cells, "huddle", "left_anti")
    neighbour_counts = (
        find_points_near_probes(unclassified, points.select(*AXES))
        .groupBy(*gridded.columns)
        .count()
    )
    cores = null_safe_lookup_join(gridded, core_cells, "huddle").union(neighbour_counts)
    cores = cores.filter(F.col("count") >= min_neighbours).select(
        "property_id", "huddle"
    )
    anchors = cores.groupBy("huddle").agg(
        F.min("property_id").alias("anchor"), (F.count("*") > crowd).alias("crowded")
    )
    return points.join(
        null_safe_lookup_join(cores, anchors, "huddle"), "property_id", "left"
    ).selectExpr(
        *points.columns,
        "anchor IS NOT NULL AS core",
        "crowded IS TRUE AS crowded",
        "coalesce(anchor, property_id) AS node",
    )


def _assign_cluster_ids(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the lowest ``cluster_id`` among its adjacent anchors."""
    components = connected_components(edges.filter("core").select("node", "anchor"))
    return (
        lookup_join(edges, components.toDF("anchor", "component"), "anchor", "left")
        .groupBy("node")
        .agg(F.min(F.coalesce("component", "anchor")).alias("cluster_id"))
    )


def _find_dense_cores_near_other_clusters(
    points: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return core points of dense cells with bounding boxes in range but in different clusters."""
    dense_cores = points.filter("crowded").select("node", *AXES)
    boxes = dense_cores.groupBy("node").agg(*bounding_box()).join(clusters, "node")
    # If two boxes are in range, their lower corners are less than three times the range apart.
    corners = boxes.selectExpr("*", *(f"{axis}_low div 3 AS {axis}" for axis in AXES))
    boxes_in_range = in_range(
        "greatest({0}_low - other.{0}_high, other.{0}_low - {0}_high, 0)"
    )
    cross_cluster_pairs = (
        find_points_near_probes(corners, corners)
        .filter("cluster_id != other.cluster_id")
        .filter(boxes_in_range)
    )
    return lookup_join(
        dense_cores, cross_cluster_pairs.select("node").distinct(), "node", "left_semi"
    )


def _build_core_edges(cores: DataFrame, crowd: int) -> DataFrame:
    """Build edges so that any two core points in range of each other are connected."""
    neighbourhoods = find_neighbourhoods(cores, crowd)
    edges = neighbourhoods.pairs().selectExpr("node", "other.node AS anchor")
    if neighbourhoods.blocks is not None:
        # A core point in range of an entire block connects all of the block's members.
        block_matches = neighbourhoods.blocks.select("block", "node")
        connected_members = lookup_join(
            neighbourhoods.members,
            block_matches.select("block").distinct(),
            "block",
            "left_semi",
        )
        block_anchors = neighbourhoods.members.groupBy("block").agg(
            F.min("node").alias("anchor")
        )
        block_edges = lookup_join(
            block_matches.union(connected_members.select("block", "node")),
            block_anchors,
            "block",
        )
        edges = edges.union(block_edges.select("node", "anchor"))
    return edges.distinct().withColumn("core", F.lit(True))
