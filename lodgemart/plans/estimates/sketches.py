"""Booking statistics computed from fixed-size sketches that support map-side merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import month_start
from lodgemart.functions.filters import has_revenue_status, all_not_null
from lodgemart.operators.dimensions import LOCATION_COLUMNS, get_property_by_listing
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, open_tables

# 2**14 registers take 16 KB and give a standard error of 0.8%.
LOG2_REGISTERS = 14
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_guests(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Estimate distinct guests per country and month, per country, and overall.

    One HyperLogLog sketch per country and month is stored as ``guest_sketches``. The rollup
    totals, which have a null month or country, are unions of the stored sketches. Any other range
    of months can be computed the same way without rescanning the bookings.
    """
    tables = open_tables(spark, source)
    required = ["guest_id", "booking_date"]
    bookings = tables.once(
        "booking",
        "listing_id",
        *required,
        where=has_revenue_status() & all_not_null(*required),
    )
    countries = get_property_by_listing(
        tables, "country", where=all_not_null("country")
    )
    sketches = (
        lookup_join(bookings, countries, "listing_id")
        .groupBy("country", month_start("booking_date").alias("month"))
        .agg(F.hll_sketch_agg("guest_id", LOG2_REGISTERS).alias("sketch"))
    )
    with Store(spark, out).transaction() as txn:
        txn.replace("guest_sketches", sketches)
    guest_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        txn.read("guest_sketches")
        .rollup("country", "month")
        .agg(guest_count.alias("guests"))
    )


def approx_booking_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of booking value per city.

    Each percentile is an amount observed in that city. The booking count is exact.
    """
    tables = open_tables(spark, source)
    has_value = has_revenue_status() & all_not_null("total_amount")
    bookings = tables.once("booking", "listing_id", "total_amount", where=has_value)
    quantiles = F.percentile_approx(
        "total_amount", list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        lookup_join(
            bookings, get_property_by_listing(tables, *LOCATION_COLUMNS), "listing_id"
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.count("*").alias("bookings"),
            *(quantiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_booking_heavy_hitters(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Return the listings and guests that account for at least ``1 / one_in`` of all bookings.

    An estimate would be acceptable, but the counts are exact: a frequency sketch cannot detect
    duplicate bookings, and counting by id costs less than the deduplication needed first.
    """
    bookings = open_tables(spark, source).once("booking", "listing_id", "guest_id")
    counts = (
        bookings.selectExpr("listing_id AS listing", "guest_id AS guest")
        .unpivot([], ["listing", "guest"], "kind", "entity_id")
        .filter(all_not_null("entity_id"))
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("bookings"))
    )
    totals_by_kind = counts.groupBy("kind").agg(F.sum("bookings").alias("total"))
    is_heavy_hitter = F.col("bookings") * one_in >= F.col("total")
    return (
        counts.join(F.broadcast(totals_by_kind), "kind")
        .filter(is_heavy_hitter)
        .drop("total")
    )
