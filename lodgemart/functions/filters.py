"""Shared filter predicates for the marketplace tables. Statuses must match exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The booking statuses that count towards revenue and occupancy.
REVENUE_STATUSES = ("Confirmed", "Completed")


def has_revenue_status() -> Column:
    """Match Confirmed or Completed bookings."""
    return F.col("booking_status").isin(*REVENUE_STATUSES)


def is_confirmed() -> Column:
    """Match Confirmed bookings. Only this status marks a listing as Booked on insert."""
    return F.col("booking_status") == "Confirmed"


def is_stay() -> Column:
    """Match Confirmed or Completed bookings of at least one night."""
    return has_revenue_status() & (F.col("check_out_date") > F.col("check_in_date"))


def is_available() -> Column:
    """Match listings with status Available."""
    return F.col("availability_status") == "Available"


def has_positive_price() -> Column:
    """Match listings with a positive nightly price."""
    return F.col("price_per_night") > 0


def has_valid_rating() -> Column:
    """Match reviews with a rating from 1 to 5, inclusive."""
    return F.col("rating").between(1, 5)


def is_payment_completed() -> Column:
    """Match payments with status Completed."""
    return F.col("payment_status") == "Completed"


def is_payment_failed() -> Column:
    """Match payments with status Failed."""
    return F.col("payment_status") == "Failed"


def has_valid_coordinates() -> Column:
    """Match properties with in-range coordinates, excluding the placeholder (0, 0)."""
    return F.expr(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
        " AND NOT (latitude = 0 AND longitude = 0)"
    )


def all_not_null(*columns: str) -> Column:
    """Match rows with no nulls in ``columns``. Unlike ``dropna``, this pushes down to Parquet."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
