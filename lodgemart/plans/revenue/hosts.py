"""Host scorecards and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import TOTAL_TYPE, coalesce_zero, sum_or_zero
from lodgemart.functions.filters import all_not_null
from lodgemart.operators.dimensions import (
    listing_ratings,
    get_listing_revenue,
    mean_rating,
    get_property_by_listing,
)
from lodgemart.operators.joins import lookup_join, union_all
from lodgemart.operators.scans import group_sum, ordered_scan, row_number, running_sum
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, Tables, open_tables


def host_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize portfolio, revenue, reviews and host-initiated cancellations per host.

    Hosts with no activity are included. Each source is aggregated separately and then summed per
    host, so a booking with multiple reviews or cancellations is not double-counted.
    """
    tables = open_tables(spark, source)
    listing_hosts = get_property_by_listing(tables, "host_id")
    listings = listing_hosts.join(get_listing_revenue(tables), "listing_id", "left")
    metric_sources = [
        tables.keys("host", "host_id").withColumn("is_host", F.lit(True)),
        tables.once("property", "host_id"),
        listings.join(listing_ratings(tables), "listing_id", "left"),
        _count_host_cancellations(tables, listing_hosts),
    ]
    totals = (
        union_all(metric_sources)
        .groupBy("host_id")
        .agg(
            F.bool_or("is_host").alias("is_host"),
            F.count("property_id").alias("property_count"),
            F.count("listing_id").alias("listing_count"),
            coalesce_zero(F.sum("bookings")).alias("total_bookings"),
            sum_or_zero("revenue").alias("total_revenue"),
            coalesce_zero(F.sum("review_count")).alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
            coalesce_zero(F.sum("cancelled")).alias("host_cancellations"),
        )
    )
    return totals.filter("is_host").select(
        "host_id",
        "property_count",
        "listing_count",
        "total_bookings",
        "total_revenue",
        "review_count",
        mean_rating(),
        "host_cancellations",
    )


def _count_host_cancellations(tables: Tables, listing_hosts: DataFrame) -> DataFrame:
    """Count each listing's bookings cancelled by its own host, as ``host_id`` and ``cancelled``."""
    cancellations = tables["cancellation"].selectExpr(
        "booking_id", "cancelled_by AS host_id"
    )
    return (
        lookup_join(
            cancellations.distinct(), tables.once("booking", "listing_id"), "booking_id"
        )
        .groupBy("listing_id", "host_id")
        .agg(F.count("*").alias("cancelled"))
        .join(listing_hosts, ["listing_id", "host_id"])
        .drop("listing_id")
    )


def host_revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all hosts with positive revenue and compute their cumulative market share."""
    tables = open_tables(spark, source)
    revenue_by_host = checkpointed(
        get_listing_revenue(tables)
        .join(
            get_property_by_listing(tables, "host_id", where=all_not_null("host_id")),
            "listing_id",
        )
        .groupBy("host_id")
        .agg(F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))
        .filter("revenue > 0")
    )
    ranked_hosts = ordered_scan(
        revenue_by_host.withColumn("highest_first", -F.col("revenue")),
        by=[],
        order=["highest_first", "host_id"],
        revenue_rank=row_number(),
        so_far=running_sum("revenue"),
        market=group_sum("revenue"),
    )
    return ranked_hosts.selectExpr(
        "host_id",
        "revenue",
        "revenue_rank",
        "so_far::decimal(30,2) AS cumulative_revenue",
        "double(so_far) / double(market) AS cumulative_share",
    )
