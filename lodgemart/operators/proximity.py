"""Geospatial fixed-radius neighbour search that avoids enumerating all matching pairs.

Locations are projected onto a 3D integer lattice, where the date line and the poles need no
special handling and distance comparisons are exact. Space is divided into grid cells, and dense
cells are subdivided recursively. A probe is compared with individual points only in sparse cells.
A dense cell that lies entirely within range is reported as one *block*, regardless of its size, so
the work per probe scales with the boundary of its search circle, not the number of points inside.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lodgemart.operators.joins import null_safe_lookup_join, union_all
from lodgemart.session import shuffle_partitions
from lodgemart.sources.scratch import checkpointed

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# The lattice is scaled so that the search radius is 2**27 units. A level n cell is 2**n units wide.
RANGE_LEVEL = 27
RANGE = 2**RANGE_LEVEL
LEVELS = range(RANGE_LEVEL + 1, -1, -2)


class Neighbourhoods(NamedTuple):
    """The neighbours of each point, each represented exactly once, individually or in a block.

    ``visits`` pairs each probe with every ``cell`` whose points (``residents``) need individual
    distance checks. ``blocks`` pairs each probe with every ``block`` that is entirely in range,
    with ``at_home`` set if the block contains the probe. ``members`` holds the points of each
    block. The last two are None if there are no dense cells.
    """

    visits: DataFrame
    residents: DataFrame
    blocks: DataFrame | None
    members: DataFrame | None

    def pairs(self) -> DataFrame:
        """Pair each probe with every in-range point of ``residents``, as the struct ``other``."""
        return _join_in_range(self.visits, self.residents)

    def meetings(self, probes_per_group: int) -> GroupedData:
        """Group each cell's points, flagged ``resident``, with about ``probes_per_group`` probes.

        A cell with more probes is salted into several groups, with its points replicated to each.
        """
        probes = self.visits.withColumn("resident", F.lit(False))
        points = self.residents.withColumn("resident", F.lit(True))
        num_salts = F.ceil(F.expr("count_if(NOT resident)") / probes_per_group).alias(
            "parties"
        )
        combined = probes.unionByName(points)
        cell_stats = combined.groupBy("cell").agg(
            num_salts, F.bool_or("resident").alias("inhabited")
        )
        probe_salt = F.array(1 + F.pmod(F.xxhash64(*probes.columns), "parties"))
        salts = F.when(F.col("resident"), F.sequence(F.lit(1), "parties")).otherwise(
            probe_salt
        )
        return (
            null_safe_lookup_join(
                combined, cell_stats.filter("inhabited AND parties > 0"), "cell"
            )
            .select(*probes.columns, F.explode(salts).alias("party"))
            .repartition(shuffle_partitions(combined.sparkSession), "cell", "party")
            .groupBy("cell", "party")
        )


def project_to_lattice(locations: DataFrame, range_km: float) -> DataFrame:
    """Replace ``latitude`` and ``longitude`` with lattice coordinates for a great-circle range."""
    radius = RANGE / (2 * math.sin(range_km / (2 * EARTH_RADIUS_KM)))
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    coordinates = {
        axis: F.rint(d * radius).cast("bigint") for axis, d in zip(AXES, unit_vector)
    }
    return locations.withColumns(coordinates).drop("latitude", "longitude")


def huddle() -> Column:
    """Return a point's cell at a level where all its points are within range of each other."""
    return _cell(RANGE_LEVEL - 1)


def bounding_box() -> list[Column]:
    """Return min and max aggregates for each axis: ``x_low``, ``x_high`` and so on."""
    return [F.expr(f"min({axis}) AS {axis}_low") for axis in AXES] + [
        F.expr(f"max({axis}) AS {axis}_high") for axis in AXES
    ]


def in_range(delta_template: str) -> Column:
    """Check whether a distance is in range, given a SQL template for its delta on axis ``{0}``."""
    squared_distance = " + ".join(
        f"({delta_template}) * ({delta_template})".format(axis) for axis in AXES
    )
    return F.expr(f"{squared_distance} <= {RANGE**2}")


def find_points_near_probes(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each probe with every point in range, as the struct ``other``.

    The number of probes per ``huddle()`` cell must be bounded. Each point then matches a bounded
    number of probes, so the result is linear rather than quadratic in the number of points.
    """
    probe_cells = _cells_in_range(_repartition_probes(probes), LEVELS[0]).select(
        *probes.columns, "cell"
    )
    return _join_in_range(probe_cells, points.withColumn("cell", _cell(LEVELS[0])))


def find_neighbourhoods(points: DataFrame, crowd: int) -> Neighbourhoods:
    """Find the neighbours of each point, subdividing cells with more than ``crowd`` points.

    ``points`` is read repeatedly, so checkpoint it first.
    """
    probes = _repartition_probes(points)
    remaining_points = points
    sparse_probes = []
    sparse_points = []
    blocks = []
    members = []
    for level in LEVELS:
        probe_cells = _cells_in_range(probes, level).select(*points.columns, "cell")
        point_cells = remaining_points.withColumn("cell", _cell(level))
        dense_cells = checkpointed(_find_dense_cells(point_cells, level, crowd))
        if dense_cells.isEmpty():
            sparse_probes.append(probe_cells)
            sparse_points.append(point_cells)
            break
        sparse_probes.append(
            null_safe_lookup_join(probe_cells, dense_cells, "cell", "left_anti")
        )
        sparse_points.append(
            null_safe_lookup_join(point_cells, dense_cells, "cell", "left_anti")
        )
        dense_points = null_safe_lookup_join(
            points.withColumn("cell", _cell(level)), dense_cells, "cell"
        )
        members.append(dense_points.select(*points.columns, "block"))

        dense_probes = null_safe_lookup_join(probe_cells, dense_cells, "cell")
        intersects_box = in_range("greatest({0}_low - {0}, {0} - {0}_high, 0)")
        covers_box = in_range("greatest({0} - {0}_low, {0}_high - {0})")
        is_own_cell = (F.col("cell") == _cell(level)).alias("at_home")
        blocks.append(
            dense_probes.filter(covers_box).select(
                *points.columns, "block", is_own_cell
            )
        )
        probes = dense_probes.filter(intersects_box & ~covers_box)
        # Coincident points are all in range or all out of range, so their cell is never subdivided.
        is_divisible = " OR ".join(f"{axis}_low < {axis}_high" for axis in AXES)
        remaining_points = dense_points.filter(is_divisible).select(*points.columns)

    outputs = sparse_probes, sparse_points, blocks, members
    return Neighbourhoods(*(union_all(dfs) if dfs else None for dfs in outputs))


def _cell(level: int, index_template: str = "shiftright({0}, {level})") -> Column:
    indices = ", ".join(
        f"{index_template.format(axis, level=level)} AS {axis}" for axis in AXES
    )
    return F.expr(f"struct({level} AS level, {indices})")


def _repartition_probes(probes: DataFrame) -> DataFrame:
    """Repartition explicitly: probes are small but costly, so byte size understates the work."""
    return probes.repartition(shuffle_partitions(probes.sparkSession), *probes.columns)


def _cells_in_range(probes: DataFrame, level: int) -> DataFrame:
    """Pair each probe with every ``cell`` in range.

    Below the top level, the search is limited to the parent cell's bounding box.
    """
    for axis in AXES:
        low = f"{axis} - {RANGE}"
        high = f"{axis} + {RANGE}"
        if level != LEVELS[0]:
            low = f"greatest({low}, {axis}_low)"
            high = f"least({high}, {axis}_high)"
        indices = f"sequence(shiftright({low}, {level}), shiftright({high}, {level}))"
        probes = probes.selectExpr("*", f"explode({indices}) AS {axis}_index")
    corner = f"shiftleft({{0}}_index, {level})"
    delta_template = f"greatest({corner} - {{0}}, {{0}} - {corner} - {2**level - 1}, 0)"
    return probes.filter(in_range(delta_template)).withColumn(
        "cell", _cell(level, "{0}_index")
    )


def _find_dense_cells(point_cells: DataFrame, level: int, crowd: int) -> DataFrame:
    """Return cells with more than ``crowd`` points, each with a ``block`` id and bounding box."""
    cell_stats = point_cells.groupBy("cell").agg(
        F.count("*").alias("size"), *bounding_box()
    )
    block_id = F.monotonically_increasing_id() * (LEVELS[0] + 1) + level
    return (
        cell_stats.filter(F.col("size") > crowd)
        .drop("size")
        .withColumn("block", block_id)
    )


def _join_in_range(probe_cells: DataFrame, point_cells: DataFrame) -> DataFrame:
    other = F.struct(*(column for column in point_cells.columns if column != "cell"))
    candidates = null_safe_lookup_join(
        probe_cells, point_cells.select("cell", other.alias("other")), "cell"
    )
    return candidates.filter(in_range("{0} - other.{0}")).drop("cell")
