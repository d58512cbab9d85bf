"""The availability rule: inserting a Confirmed booking marks its listing Booked.

Only inserts trigger the rule. It ignores dates and the previous status and never resets a listing,
so it is idempotent and independent of how bookings are ordered or batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.filters import is_confirmed

BOOKED = "Booked"


def get_confirmed_listing_ids(new_bookings: DataFrame) -> DataFrame:
    """Return the distinct ``listing_id`` values that have a Confirmed booking."""
    return new_bookings.filter(is_confirmed()).select("listing_id").distinct()


def mark_booked(listings: DataFrame, new_bookings: DataFrame) -> DataFrame:
    """Return all listings with the availability rule applied and other columns unchanged."""
    updates_df = get_confirmed_listing_ids(new_bookings).withColumn(
        "_mark", F.lit(BOOKED)
    )
    joined_df = listings.join(updates_df, "listing_id", "left")
    status = F.coalesce("_mark", "availability_status")
    return joined_df.withColumn("availability_status", status).select(*listings.columns)


def get_newly_booked_listings(
    listings: DataFrame, new_bookings: DataFrame
) -> DataFrame:
    """Return only the listings that change to Booked, with their updated status."""
    unbooked_df = listings.filter(~F.col("availability_status").eqNullSafe(BOOKED))
    changed_df = unbooked_df.join(
        get_confirmed_listing_ids(new_bookings), "listing_id", "left_semi"
    )
    return changed_df.withColumn("availability_status", F.lit(BOOKED))


def get_status_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each listing's ``old_status`` and current ``availability_status``."""
    old_status_df = before_df.selectExpr(
        "listing_id", "availability_status AS old_status"
    )
    return old_status_df.join(
        after_df.select("listing_id", "availability_status"), "listing_id"
    )
