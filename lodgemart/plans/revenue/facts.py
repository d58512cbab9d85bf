"""Denormalized booking fact table for analysts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.calendar import stay_nights
from lodgemart.functions.filters import is_payment_completed, has_valid_rating
from lodgemart.operators.dimensions import get_booking_refunds, get_property_by_listing
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, open_tables


def booking_fact_table(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write ``booking_facts``: one row per booking with its city, host, amounts and latest rating.

    Payments, refunds and reviews are each pre-aggregated to one row per booking, which avoids
    join fan-out and lets all three joins share the same partitioning.
    """
    tables = open_tables(spark, source)
    completed_payments = tables.once(
        "payment", "booking_id", "amount", where=is_payment_completed()
    )
    payment_totals = completed_payments.groupBy("booking_id").agg(
        F.sum("amount").alias("paid")
    )
    latest_rating = F.max_by("rating", F.struct("review_date", "review_id"))
    ratings = (
        tables["review"]
        .filter(has_valid_rating())
        .groupBy("booking_id")
        .agg(latest_rating.alias("rating"))
    )
    stay_columns = ["guest_id", "listing_id", "check_in_date", "check_out_date"]
    bookings = (
        tables.by_key("booking", *stay_columns, "booking_status", "total_amount")
        .join(payment_totals, "booking_id", "left")
        .join(get_booking_refunds(tables), "booking_id", "left")
        .join(ratings, "booking_id", "left")
    )
    listing_properties = get_property_by_listing(tables, "host_id", "city")
    facts = lookup_join(bookings, listing_properties, "listing_id", "left").select(
        "booking_id",
        "guest_id",
        "listing_id",
        "host_id",
        "city",
        "booking_status",
        F.when(stay_nights() > 0, stay_nights()).alias("nights"),
        "total_amount",
        coalesce_zero("paid").alias("paid"),
        coalesce_zero("refunded").alias("refunded"),
        "rating",
    )
    with Store(spark, out).transaction() as txn:
        txn.replace("booking_facts", facts)
    return txn.read("booking_facts")
