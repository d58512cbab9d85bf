"""Audit bookings for consistency with listings, other bookings, reviews and cancellations.

In all of these audits, a check produces no finding if a value it needs is null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.amounts import TOTAL_TYPE
from lodgemart.functions.calendar import AS_OF, stay_nights
from lodgemart.functions.filters import (
    is_confirmed,
    has_revenue_status,
    is_stay,
    all_not_null,
)
from lodgemart.operators.availability import BOOKED
from lodgemart.operators.dimensions import get_property_by_listing
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join
from lodgemart.sources.tables import Source, open_tables


def _explode_findings(**conditions: str) -> Column:
    """Return a generator column that emits one ``finding`` per named SQL condition that is true."""
    findings_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(
        f"explode(split(nullif(concat_ws(',', {findings_sql}), ''), ',')) AS finding"
    )


def overlapping_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Find double bookings: stays that overlap other stays at the same listing.

    To avoid a pairwise self-join, running totals over the listing's calendar are looked up at
    check-in and check-out. They give a stay's shared nights and its overlap count (other stays
    that start before it ends, minus those that have ended by its start). The calendar has at most
    one row per day, even for the busiest listing.
    """
    stays = open_tables(spark, source).once(
        "booking",
        "listing_id",
        "check_in_date",
        "check_out_date",
        where=is_stay() & all_not_null("listing_id"),
    )
    events_expr = (
        "stack(2, check_in_date, 1, 0, check_out_date, 0, 1) AS (day, arrives, leaves)"
    )
    by_day = Window.partitionBy("listing_id").orderBy("day")
    was_overbooked = F.lag(F.col("arrived") - F.col("departed")).over(by_day) > 1
    overlap_nights = F.when(
        was_overbooked, F.datediff("day", F.lag("day").over(by_day))
    ).otherwise(0)
    calendar = (
        stays.selectExpr("listing_id", events_expr)
        .groupBy("listing_id", "day")
        .agg(F.sum("arrives").alias("arriving"), F.sum("leaves").alias("leaving"))
        .withColumns(
            {
                "arrived": F.sum("arriving").over(by_day),
                "departed": F.sum("leaving").over(by_day),
            }
        )
        .withColumn("shared", F.sum(overlap_nights).over(by_day))
    )
    # Most stays have no overlap and are filtered out by the first join.
    has_no_overlap = F.expr("arrived - departed = 1") & (
        F.lead("leaving").over(by_day) == 1
    )
    check_in_totals = (
        calendar.withColumn("alone", has_no_overlap)
        .filter("NOT alone")
        .selectExpr(
            "listing_id", "day AS check_in_date", "departed", "shared AS shared_before"
        )
    )
    check_out_totals = calendar.filter("leaving > 0 AND shared > 0").selectExpr(
        "listing_id", "day AS check_out_date", "arrived - arriving AS arrived", "shared"
    )
    stays = null_safe_lookup_join(
        stays, check_in_totals, ["listing_id", "check_in_date"]
    )
    return null_safe_lookup_join(
        stays, check_out_totals, ["listing_id", "check_out_date"]
    ).selectExpr(
        "booking_id",
        "listing_id",
        "arrived - departed - 1 AS overlap_count",
        "int(shared - shared_before) AS shared_nights",
    )


def booking_terms_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings that exceed the listing's capacity or whose total is not nights * price."""
    tables = open_tables(spark, source)
    listing_terms = tables.once("listing", "max_guests", "price_per_night")
    list_price = F.when(stay_nights() > 0, stay_nights() * F.col("price_per_night"))
    bookings = tables.once(
        "booking",
        "listing_id",
        "check_in_date",
        "check_out_date",
        "no_of_guests",
        "total_amount",
    )
    bookings_with_terms = lookup_join(bookings, listing_terms, "listing_id").select(
        "booking_id",
        list_price.cast(TOTAL_TYPE).alias("list_price"),
        *(
            F.col(name).cast(TOTAL_TYPE)
            for name in ("total_amount", "max_guests", "no_of_guests")
        ),
    )
    checks_expr = """stack(2,
        'over_capacity', max_guests, no_of_guests, no_of_guests > max_guests,
        'amount_differs', list_price, total_amount, total_amount != list_price
    ) AS (finding, expected, actual, found)"""
    return (
        bookings_with_terms.selectExpr("booking_id", checks_expr)
        .filter("found")
        .drop("found")
        .distinct()
    )


def review_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find reviews that are inconsistent with their booking.

    Flags reviews with a mismatched guest or listing, reviews of stays that were not completed,
    reviews dated before check-out, and every review of a booking after the first.
    """
    tables = open_tables(spark, source)
    first_reviews = (
        tables["review"]
        .groupBy("booking_id")
        .agg(F.min("review_id").alias("first_review"))
    )
    bookings = (
        tables.by_key(
            "booking", "guest_id", "listing_id", "booking_status", "check_out_date"
        )
        .withColumnsRenamed({"guest_id": "booked_by", "listing_id": "booked_listing"})
        .join(first_reviews, "booking_id")
    )
    findings = _explode_findings(
        other_guest="guest_id != booked_by",
        other_listing="listing_id != booked_listing",
        not_completed="booking_status != 'Completed'",
        before_check_out="date(review_date) < check_out_date",
        second_review="review_id > first_review",
    )
    reviews = tables.once(
        "review", "booking_id", "guest_id", "listing_id", "review_date"
    )
    reviews_with_bookings = lookup_join(reviews, bookings, "booking_id")
    return reviews_with_bookings.select("review_id", findings, "booking_id").distinct()


def cancellation_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose status, refunds and cancellation records are inconsistent.

    Flags Cancelled bookings with no cancellation record, records for bookings that are not
    Cancelled, refunds exceeding the total, cancellations dated before the booking, and
    cancellations by anyone other than the booking's guest, admin or host.
    """
    tables = open_tables(spark, source)
    bookings = tables.once(
        "booking",
        "guest_id",
        "listing_id",
        "admin_id",
        "booking_date",
        "booking_status",
        "total_amount",
    )
    cancellations = tables.once(
        "cancellation",
        "booking_id",
        "cancelled_by",
        "cancellation_date",
        "refund_amount",
    )
    with_bookings = lookup_join(cancellations, bookings, "booking_id")
    with_hosts = lookup_join(
        with_bookings, get_property_by_listing(tables, "host_id"), "listing_id", "left"
    )
    is_authorized = "(cancelled_by IN (guest_id, admin_id, host_id)) IS TRUE"
    inconsistencies = (
        with_hosts.groupBy("booking_id", "booking_status", "total_amount")
        .agg(
            F.sum("refund_amount").alias("refunded"),
            F.expr("bool_or(cancellation_date < booking_date) AS too_early"),
            F.expr(
                f"bool_or(cancelled_by IS NOT NULL AND NOT {is_authorized}) AS stranger"
            ),
        )
        .select(
            "booking_id",
            _explode_findings(
                not_cancelled="booking_status IS DISTINCT FROM 'Cancelled'",
                refund_above_total="refunded > total_amount",
                before_booking="too_early",
                by_stranger="stranger",
            ),
        )
    )
    cancelled = tables.once(
        "booking", "booking_id", where=F.col("booking_status") == "Cancelled"
    )
    with_record = tables["cancellation"].select("booking_id").distinct()
    missing_record = cancelled.join(with_record, "booking_id", "left_anti")
    return inconsistencies.unionByName(
        missing_record.withColumn("finding", F.lit("no_record"))
    )


def stale_booked_listings(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find listings still marked Booked that have no Confirmed stay ending after ``as_of``.

    The availability rule never resets a listing's status, so these stay needlessly hidden from
    guests. ``idle_days`` is the number of days since the last check-out, or null if there is none.
    """
    tables = open_tables(spark, source)
    has_ended = F.col("check_out_date") <= as_of
    stays = (
        tables["booking"]
        .filter(has_revenue_status() & all_not_null("check_out_date"))
        .groupBy("listing_id")
        .agg(
            F.bool_or(is_confirmed() & ~has_ended).alias("still_booked"),
            F.max(F.when(has_ended, F.col("check_out_date"))).alias("last_check_out"),
        )
    )
    idle_days = F.datediff(F.lit(as_of), "last_check_out")
    return (
        tables.once(
            "listing", "listing_id", where=F.col("availability_status") == BOOKED
        )
        .join(stays, "listing_id", "left")
        .filter("still_booked IS NOT TRUE")
        .select("listing_id", "last_check_out", idle_days.alias("idle_days"))
    )
