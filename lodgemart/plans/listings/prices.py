"""Listing price history and price comparison with nearby competitors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import PRICE_TYPE, coalesce_zero, rounded_ratio
from lodgemart.functions.filters import (
    is_available,
    has_valid_coordinates,
    has_positive_price,
    all_not_null,
)
from lodgemart.operators.dimensions import join_property
from lodgemart.operators.joins import union_all
from lodgemart.operators.proximity import (
    AXES,
    RANGE,
    Neighbourhoods,
    find_neighbourhoods,
    project_to_lattice,
)
from lodgemart.operators.scans import (
    next_value,
    group_sum,
    ordered_scan,
    previous_non_null,
    running_sum,
)
from lodgemart.session import register_pickle_by_value_module
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables

register_pickle_by_value_module(__name__)

COMPETITOR_STATS_SCHEMA = (
    "listing_id bigint, rivals bigint, cheaper bigint, cents bigint"
)
# Small enough for a task's working arrays to fit in the CPU cache.
COMPARISON_BATCH_SIZE = 2**16


def relisting_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each property's SCD Type 2 price history from its relistings, without gaps or overlaps.

    A relisting at the same price extends the period. For listings with the same creation time, the
    one with the highest id is used. The current period has a null ``valid_to``.
    """
    relistings = (
        open_tables(spark, source)["listing"]
        .filter(has_positive_price() & all_not_null("property_id", "created_at"))
        .groupBy("property_id", F.col("created_at").alias("valid_from"))
        .agg(
            F.max("listing_id").alias("listing_id"),
            F.max_by("price_per_night", "listing_id").alias("price_per_night"),
        )
    )
    scan_kwargs = {"by": ["property_id"], "order": ["valid_from"]}
    with_old_price = ordered_scan(
        relistings, **scan_kwargs, old_price=previous_non_null("price_per_night")
    )
    price_changes = checkpointed(
        with_old_price.filter("price_per_night IS DISTINCT FROM old_price")
    )
    return ordered_scan(
        price_changes, **scan_kwargs, valid_to=next_value("valid_from")
    ).selectExpr(
        "property_id",
        "valid_from",
        "valid_to",
        "listing_id",
        "price_per_night",
        "price_per_night - old_price AS price_change",
    )


def nearby_price_comparison(
    spark: SparkSession, source: Source, range_km: float = 0.5, crowd: int = 8192
) -> DataFrame:
    """Compare each Available listing's price with those of other properties within ``range_km``.

    The result is exact at any listing density; ``crowd`` only affects performance.
    """
    tables = open_tables(spark, source)
    listings = tables["listing"].filter(is_available() & has_positive_price())
    with_coordinates = join_property(
        tables, listings, "latitude", "longitude", where=has_valid_coordinates()
    )
    cents_expr = "bigint(price_per_night * 100) AS cents"
    listing_points = checkpointed(
        project_to_lattice(with_coordinates, range_km).selectExpr(
            "listing_id", "property_id", cents_expr, "x", "y", "z"
        )
    )
    neighbourhoods = find_neighbourhoods(listing_points, crowd)
    cell_stats = neighbourhoods.meetings(crowd).applyInArrow(
        _aggregate_cell_competitors, COMPETITOR_STATS_SCHEMA
    )
    partial_stats = [listing_points.select("listing_id"), cell_stats]
    if neighbourhoods.blocks is not None:
        partial_stats.append(
            _aggregate_block_competitors(listing_points, neighbourhoods)
        )
    mean_price = rounded_ratio(F.sum("cents"), 100 * F.sum("rivals"), PRICE_TYPE)
    return (
        union_all(partial_stats)
        .groupBy("listing_id")
        .agg(
            coalesce_zero(F.sum("rivals")).alias("competitors"),
            coalesce_zero(F.sum("cheaper")).alias("cheaper_competitors"),
            mean_price.alias("avg_competitor_price"),
        )
    )


def _aggregate_cell_competitors(meeting: pa.Table) -> pa.Table:
    """Aggregate a cell's competitors for each query listing. Emits only partial sums, not pairs."""
    listing_ids, property_ids, cents, is_candidate = (
        meeting[name].to_numpy()
        for name in ("listing_id", "property_id", "cents", "resident")
    )
    coords = np.column_stack([meeting[axis] for axis in AXES])
    coords = (coords - coords[0]) / RANGE
    squared_norms = (coords**2).sum(axis=1)
    cross_term_factors = -2 * coords[is_candidate].T
    thresholds = 1 - squared_norms[is_candidate]
    candidate_property_ids = property_ids[is_candidate]
    candidate_prices = cents[is_candidate].astype(float)
    sums = np.zeros((3, len(listing_ids)), np.int64)
    query_indices = np.flatnonzero(~is_candidate)
    for batch in np.array_split(
        query_indices,
        1 + len(query_indices) * len(candidate_prices) // COMPARISON_BATCH_SIZE,
    ):
        is_competitor = (
            coords[batch] @ cross_term_factors + squared_norms[batch, None]
            <= thresholds
        )
        is_competitor &= property_ids[batch, None] != candidate_property_ids
        is_cheaper = is_competitor & (
            candidate_prices < cents[batch, None].astype(float)
        )
        sums[:, batch] = (
            is_competitor.sum(axis=1),
            is_cheaper.sum(axis=1),
            is_competitor @ candidate_prices,
        )
    stats = pa.table(
        [listing_ids, *sums], names=["listing_id", "rivals", "cheaper", "cents"]
    )
    return stats.filter(sums[0] > 0)


def _aggregate_block_competitors(
    listing_points: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute each listing's partial ``rivals``, ``cheaper`` and ``cents`` sums over whole blocks.

    The listing is sorted with the block's prices, ahead of ties, so the running count gives the
    number of cheaper ones. If the block includes its own property, that is subtracted the same way.
    """
    query_columns = ["cents", "listing_id", "0L AS count"]
    entries = union_all(
        [
            neighbourhoods.members.groupBy("block", "cents").count(),
            neighbourhoods.blocks.selectExpr("block", *query_columns, "1 AS sign"),
            listing_points.groupBy("property_id", "cents").count(),
            neighbourhoods.blocks.filter("at_home").selectExpr(
                "property_id", *query_columns, "-1 AS sign"
            ),
        ]
    )
    running_totals = ordered_scan(
        checkpointed(entries),
        by=["block", "property_id"],
        order=["cents", "count", "listing_id"],
        below=running_sum("count"),
        size=group_sum("count"),
        worth=group_sum(F.col("count") * F.col("cents")),
    )
    return running_totals.filter(all_not_null("listing_id")).selectExpr(
        "listing_id",
        "sign * size AS rivals",
        "sign * below AS cheaper",
        "sign * worth AS cents",
    )
