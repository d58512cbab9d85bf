"""Booking pace and cancellation rates by lead time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.amounts import sum_or_zero
from lodgemart.functions.calendar import AS_OF, CALENDAR_START, lead_days
from lodgemart.functions.filters import all_not_null
from lodgemart.operators.dimensions import get_booking_refunds
from lodgemart.sources.tables import Source, open_tables


def booking_pace(
    spark: SparkSession,
    source: Source,
    since: date = CALENDAR_START,
    as_of: date = AS_OF,
    days_ahead: Sequence[int] = (0, 7, 30, 90),
) -> DataFrame:
    """Count on-the-books bookings for each night in ``[since, as_of)`` at each lead time.

    A booking is on the books from its booking date until its earliest cancellation date. For a
    fixed lead time it covers one contiguous interval of nights, so it emits +1 at the start and
    -1 at the end, and a running sum over a date spine gives the count for each night.
    """
    tables = open_tables(spark, source)
    num_nights = (as_of - since).days

    def to_day_offset(column: str) -> Column:
        return F.datediff(F.col(column).cast("date"), F.lit(since)).cast("bigint")

    cancellations = tables["cancellation"].groupBy("booking_id")
    cancellations = cancellations.agg(F.min("cancellation_date").alias("cancelled_at"))
    exploded_lead_times = F.explode(F.lit(list(days_ahead)))
    lead_time = F.col("days_ahead")
    interval_start = F.greatest(
        to_day_offset("check_in_date"),
        to_day_offset("booking_date") + lead_time,
        F.lit(0),
    )
    interval_end = F.least(
        to_day_offset("check_out_date"),
        to_day_offset("cancelled_at") + lead_time,
        F.lit(num_nights),
    )
    date_columns = ["check_in_date", "check_out_date", "booking_date"]
    deltas = (
        tables.by_key("booking", *date_columns, where=all_not_null(*date_columns))
        .join(cancellations, "booking_id", "left")
        .withColumn("days_ahead", exploded_lead_times)
        .select(
            "days_ahead", interval_start.alias("opens"), interval_end.alias("closes")
        )
        .filter("opens < closes")
        .selectExpr("days_ahead", "stack(2, opens, 1, closes, -1) AS (night, step)")
    )
    date_spine = spark.range(0, num_nights, 1, 1).selectExpr("id AS night", "0 AS step")
    running_window = Window.partitionBy("days_ahead").orderBy("night")
    return (
        deltas.filter(F.col("night") < num_nights)
        .unionByName(date_spine.withColumn("days_ahead", exploded_lead_times))
        .groupBy("days_ahead", "night")
        .agg(F.sum("step").alias("step"))
        .select(
            F.date_add(F.lit(since), F.col("night").cast("int")).alias("stay_date"),
            "days_ahead",
            F.sum("step").over(running_window).alias("on_the_books"),
        )
    )


def cancellation_by_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cancellation rate and total refunds per booking lead-time band."""
    tables = open_tables(spark, source)
    lead_time = lead_days()
    is_cancelled = F.col("booking_status") == "Cancelled"
    lead_band = (
        F.when(lead_time >= 90, "90+")
        .when(lead_time >= 30, "30-89")
        .when(lead_time >= 7, "7-29")
        .when(lead_time >= 0, "0-6")
        .otherwise("unknown")
    )
    return (
        tables.by_key("booking", "check_in_date", "booking_date", "booking_status")
        .join(get_booking_refunds(tables), "booking_id", "left")
        .groupBy(lead_band.alias("lead_band"))
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_cancelled).alias("cancelled"),
            (F.count_if(is_cancelled) / F.count("*")).alias("cancellation_rate"),
            sum_or_zero(F.when(is_cancelled, F.col("refunded"))).alias("refunded"),
        )
    )
