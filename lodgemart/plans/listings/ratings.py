"""Point-in-time listing ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import RATING_TYPE, rounded_ratio
from lodgemart.functions.filters import has_valid_rating, all_not_null
from lodgemart.operators.joins import union_all
from lodgemart.operators.scans import ordered_scan, previous_non_null, running_sum
from lodgemart.sources.tables import Source, open_tables


def rating_at_booking_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rating of each booking's listing as of the time the booking was made.

    Implements an as-of join as a union and ordered scan: a listing's bookings and reviews are sorted
    by time, and each booking gets the running totals of the reviews strictly before it.
    """
    tables = open_tables(spark, source)
    required_columns = ["listing_id", "review_date"]
    events = [
        tables.once("booking", "listing_id", "booking_date").selectExpr(
            "listing_id", "booking_date AS time", "0 AS is_review", "booking_id AS id"
        ),
        tables.once(
            "review",
            *required_columns,
            "rating",
            where=has_valid_rating() & all_not_null(*required_columns),
        ).selectExpr(
            "listing_id",
            "review_date AS time",
            "1 AS is_review",
            "review_id AS id",
            "rating",
        ),
    ]
    running_totals = ordered_scan(
        union_all(events),
        by=["listing_id"],
        order=["time", "is_review", "id"],
        prior_reviews=running_sum("is_review"),
        prior_sum=running_sum("rating"),
        latest_rating=previous_non_null("rating"),
    )
    return running_totals.filter("is_review = 0").select(
        F.col("id").alias("booking_id"),
        "prior_reviews",
        rounded_ratio("prior_sum", "prior_reviews", RATING_TYPE).alias(
            "prior_avg_rating"
        ),
        "latest_rating",
    )
