"""Dimension lookups and per-listing aggregates shared across jobs.

Facts are aggregated to one row per listing before any join. Map-side partial aggregation absorbs
skew from hot listings, and names and locations are never shuffled with individual bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.amounts import RATING_TYPE, rounded_ratio
from lodgemart.functions.filters import (
    has_revenue_status,
    has_valid_rating,
    all_not_null,
)
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.tables import Tables

LOCATION_COLUMNS = ["country", "city"]


def join_property(
    tables: Tables, listings: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Inner join listings to the properties matching ``where``, adding the given ``columns``."""
    properties = tables.once("property", "property_id", *columns, where=where)
    return lookup_join(listings, properties, "property_id")


def get_property_by_listing(
    tables: Tables, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return only ``listing_id`` and the given property columns for each listing."""
    joined = join_property(tables, tables["listing"], *columns, where=where)
    return joined.select("listing_id", *columns)


def get_user_names_by_role(tables: Tables, role: str) -> DataFrame:
    """Return ``<role>_id`` and ``<role>_name`` for guests or hosts with a matching user."""
    role_users = tables["users"].join(tables.keys(role), "user_id", "left_semi")
    return role_users.selectExpr(f"user_id AS {role}_id", f"full_name AS {role}_name")


def aggregate_ratings(reviews: DataFrame) -> DataFrame:
    """Compute ``review_count`` and ``rating_sum`` per ``listing_id``."""
    return reviews.groupBy("listing_id").agg(
        F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def mean_rating() -> Column:
    """Compute ``avg_rating`` from the output of ``aggregate_ratings``; null without reviews."""
    return rounded_ratio("rating_sum", "review_count", RATING_TYPE).alias("avg_rating")


def listing_ratings(tables: Tables) -> DataFrame:
    """Return rating totals for each listing that has a review rated 1 to 5."""
    return aggregate_ratings(
        tables.once("review", "listing_id", "rating", where=has_valid_rating())
    )


def aggregate_revenue(bookings: DataFrame) -> DataFrame:
    """Compute the number of ``bookings`` and total ``revenue`` per ``listing_id``."""
    return bookings.groupBy("listing_id").agg(
        F.count("*").alias("bookings"), F.sum("total_amount").alias("revenue")
    )


def get_listing_revenue(tables: Tables) -> DataFrame:
    """Return revenue totals for each listing that has a Confirmed or Completed booking."""
    return aggregate_revenue(
        tables.once("booking", "listing_id", "total_amount", where=has_revenue_status())
    )


def get_booking_refunds(tables: Tables) -> DataFrame:
    """Return the total ``refunded`` for each ``booking_id`` with at least one cancellation."""
    cancellations = tables.once("cancellation", "booking_id", "refund_amount")
    return cancellations.groupBy("booking_id").agg(
        F.sum("refund_amount").alias("refunded")
    )


def get_amenity_names(tables: Tables) -> DataFrame:
    """Return each listing's non-null amenity names. A name may repeat within a listing."""
    names = tables.once("amenity", "amenity_name", where=all_not_null("amenity_name"))
    return lookup_join(tables.once("listing_amenity"), names, "amenity_id").drop(
        "amenity_id"
    )


def get_amenity_sets(tables: Tables) -> DataFrame:
    """Return sorted ``amenity_ids`` per listing with amenities. The catalogue bounds array size."""
    listing_amenities = lookup_join(
        tables.once("listing_amenity"), tables.keys("amenity"), "amenity_id"
    )
    amenity_ids = F.sort_array(F.collect_set("amenity_id"))
    return listing_amenities.groupBy("listing_id").agg(amenity_ids.alias("amenity_ids"))
