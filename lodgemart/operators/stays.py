"""Listing calendars, built from stays that may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.filters import is_stay, all_not_null


def aggregate_daily_arrivals(bookings: DataFrame) -> DataFrame:
    """Aggregate stays to one row per listing and ``check_in_date``.

    ``check_out_date`` is the latest check-out among that day's arrivals. ``taken_until`` is the
    latest check-out among all earlier arrivals, or null on a listing's first row. Aggregating by
    day before the window limits each partition to one row per day, even for the busiest listing.
    """
    daily_arrivals = (
        bookings.filter(is_stay() & all_not_null("listing_id"))
        .groupBy("listing_id", "check_in_date")
        .agg(F.max("check_out_date").alias("check_out_date"))
    )
    listing_window = Window.partitionBy("listing_id").orderBy("check_in_date")
    preceding_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_arrivals.withColumn(
        "taken_until", F.max("check_out_date").over(preceding_window)
    )
