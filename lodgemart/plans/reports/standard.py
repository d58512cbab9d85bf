"""The ten standard reports.

Each report deduplicates its input and uses exact string matching, so it can run on raw landing
tables as well as on a loaded store. Null ordering is explicit for nullable sort keys. Large reports
use an ID as the final sort key, because tied rows would otherwise all go to one partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import PRICE_TYPE, TOTAL_TYPE, rounded_ratio
from lodgemart.functions.calendar import AS_OF, month_start, stay_nights
from lodgemart.functions.filters import (
    is_available,
    has_revenue_status,
    is_stay,
    all_not_null,
)
from lodgemart.operators.dimensions import (
    listing_ratings,
    get_listing_revenue,
    mean_rating,
    get_property_by_listing,
    get_user_names_by_role,
    join_property,
)
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join
from lodgemart.plans.reports.read_model import active_listings
from lodgemart.sources.tables import Source, open_tables


def top_rated_listings(
    spark: SparkSession, source: Source, min_reviews: int = 2, k: int = 5
) -> DataFrame:
    """Return the ``k`` top-rated listings of any status with at least ``min_reviews`` reviews.

    Listings are ranked by rounded rating, with ties broken by higher review count, then lower ID.
    """
    tables = open_tables(spark, source)
    return (
        listing_ratings(tables)
        .filter(F.col("review_count") >= min_reviews)
        .join(get_property_by_listing(tables, "title", "city"), "listing_id")
        .select("listing_id", "title", "city", mean_rating(), "review_count")
        .orderBy(F.desc("avg_rating"), F.desc("review_count"), "listing_id")
        .limit(k)
    )


def host_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate Confirmed and Completed bookings and revenue per host, highest revenue first.

    Revenue is the booked amount and ignores payments and refunds. It is null, and sorts first,
    for a host whose booking amounts are all null.
    """
    tables = open_tables(spark, source)
    return (
        get_listing_revenue(tables)
        .join(get_property_by_listing(tables, "host_id"), "listing_id")
        .groupBy("host_id")
        .agg(
            F.sum("bookings").alias("total_bookings"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        )
        .join(get_user_names_by_role(tables, "host"), "host_id")
        .select("host_name", "host_id", "total_bookings", "total_revenue")
        .orderBy(F.desc_nulls_first("total_revenue"), "host_id")
    )


def listing_occupancy(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute each listing's booked nights as a percentage of the days since it was created.

    Future and overlapping nights are included, so the percentage can exceed 100. A listing without
    stays has null ``nights_booked`` and sorts last. ``days_listed`` is always at least 1.
    """
    tables = open_tables(spark, source)
    stays = tables.once(
        "booking", "listing_id", "check_in_date", "check_out_date", where=is_stay()
    )
    nights_booked = stays.groupBy("listing_id").agg(
        F.sum(stay_nights()).alias("nights_booked")
    )
    days_listed = F.greatest(
        F.datediff(F.lit(as_of), F.col("created_at").cast("date")), F.lit(1)
    )
    occupancy_pct = rounded_ratio(
        F.col("nights_booked") * 100, "days_listed", TOTAL_TYPE
    )
    return (
        join_property(tables, tables["listing"], "title")
        .join(nights_booked, "listing_id", "left")
        .select(
            "listing_id", "title", "nights_booked", days_listed.alias("days_listed")
        )
        .withColumn("occupancy_pct", occupancy_pct)
        .orderBy(F.desc_nulls_last("occupancy_pct"), "listing_id")
    )


def guest_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cancellation count and total refunds per guest, highest count first.

    Cancellations are attributed to ``cancelled_by``, who may differ from the booking's guest.
    """
    tables = open_tables(spark, source)
    cancellation_totals = (
        tables.once("cancellation", "cancelled_by", "refund_amount")
        .groupBy(F.col("cancelled_by").alias("guest_id"))
        .agg(
            F.count("*").alias("cancellations"),
            F.sum("refund_amount").alias("total_refunded"),
        )
    )
    return (
        cancellation_totals.join(get_user_names_by_role(tables, "guest"), "guest_id")
        .select("guest_name", "guest_id", "cancellations", "total_refunded")
        .orderBy(F.desc("cancellations"), "guest_id")
    )


def popular_amenities(spark: SparkSession, source: Source) -> DataFrame:
    """Count Available listings per amenity, highest count first.

    Amenities are grouped by name, so a listing with two amenities of the same name counts twice.
    """
    tables = open_tables(spark, source)
    available_listings = tables.once("listing", "listing_id", where=is_available())
    listing_amenities = lookup_join(
        tables.once("listing_amenity"), available_listings, "listing_id"
    )
    return (
        listing_amenities.groupBy("amenity_id")
        .count()
        .join(tables["amenity"], "amenity_id")
        .groupBy("amenity_name")
        .agg(F.sum("count").alias("listing_count"))
        .orderBy(F.desc("listing_count"))
    )


def monthly_totals(bookings: DataFrame) -> DataFrame:
    """Aggregate ``bookings`` and ``revenue`` by booking month."""
    month = month_start("booking_date").cast("timestamp_ntz")
    return bookings.groupBy(month.alias("month")).agg(
        F.count("*").alias("bookings"), F.sum("total_amount").alias("revenue")
    )


def monthly_booking_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate Confirmed and Completed bookings and their revenue by booking month.

    Months without bookings are omitted. Null booking dates form a final row with a null month.
    """
    tables = open_tables(spark, source)
    revenue_bookings = tables.once(
        "booking", "booking_date", "total_amount", where=has_revenue_status()
    )
    return monthly_totals(revenue_bookings).orderBy(F.asc_nulls_last("month"))


def city_nightly_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the average nightly price per city over listings of any status, highest first.

    Cities are grouped by name only. A city with no priced listings has a null average and sorts
    first.
    """
    tables = open_tables(spark, source)
    avg_price = rounded_ratio(
        F.sum("price_per_night"), F.count("price_per_night"), PRICE_TYPE
    )
    return (
        join_property(tables, tables["listing"], "city")
        .groupBy("city")
        .agg(
            F.count("*").alias("listing_count"), avg_price.alias("avg_price_per_night")
        )
        .orderBy(F.desc_nulls_first("avg_price_per_night"))
    )


def payment_status_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payment count and total amount for each status present, highest total first."""
    payments = open_tables(spark, source).once("payment", "payment_status", "amount")
    return (
        payments.groupBy("payment_status")
        .agg(F.count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))
        .orderBy(F.desc_nulls_first("total_amount"))
    )


def unreviewed_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return Completed stays with no review, latest check-out first, for a reminder campaign.

    There is one row per stay, so a guest who reviewed a different stay still appears.
    """
    tables = open_tables(spark, source)
    is_completed = F.col("booking_status") == "Completed"
    completed_bookings = tables.by_key(
        "booking", "guest_id", "check_out_date", where=is_completed
    )
    reviewed_booking_ids = tables["review"].select("booking_id").distinct()
    unreviewed_bookings = completed_bookings.join(
        reviewed_booking_ids, "booking_id", "left_anti"
    )
    return (
        lookup_join(
            unreviewed_bookings, get_user_names_by_role(tables, "guest"), "guest_id"
        )
        .select("guest_name", "booking_id", "check_out_date")
        .orderBy(F.desc_nulls_first("check_out_date"), "booking_id")
    )


def best_value_listings(
    spark: SparkSession, source: Source, min_rating: float = 4
) -> DataFrame:
    """Return well-rated Available listings priced below their city average, highest rating first.

    The average covers all active listings in the city, reviewed or not. To avoid rounding, the
    comparison is evaluated as ``price * count < sum``.
    """
    tables = open_tables(spark, source)
    listings = active_listings(tables).filter(all_not_null("city", "price_per_night"))
    city_totals = listings.groupBy("city").agg(
        F.sum("price_per_night").alias("city_sum"), F.count("*").alias("city_count")
    )
    ratings = listing_ratings(tables).select(
        "listing_id", mean_rating(), "review_count"
    )
    well_rated_listings = listings.join(
        ratings.filter(F.col("avg_rating") >= min_rating), "listing_id"
    )
    return (
        null_safe_lookup_join(well_rated_listings, city_totals, "city")
        .filter(F.col("price_per_night") * F.col("city_count") < F.col("city_sum"))
        .orderBy(F.desc("avg_rating"), "listing_id")
        .select("title", "city", "price_per_night", "avg_rating", "review_count")
    )
