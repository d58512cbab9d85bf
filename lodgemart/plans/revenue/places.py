"""Revenue by city, state and country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.amounts import TOTAL_TYPE, coalesce_zero, sum_or_zero
from lodgemart.functions.calendar import (
    AS_OF,
    CALENDAR_START,
    start_of_day,
    month_start,
    month_sequence,
)
from lodgemart.functions.filters import has_revenue_status, all_not_null
from lodgemart.operators.dimensions import LOCATION_COLUMNS, get_property_by_listing
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.tables import Source, open_tables


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up bookings, guests and revenue by city, state and country, with a grand total.

    ``grain`` distinguishes subtotal rows from null locations. Guests are an exact distinct count
    at each grain, so unlike bookings and revenue they are not additive.
    """
    tables = open_tables(spark, source)
    region_columns = ["country", "state", "city"]
    revenue_bookings = tables.once(
        "booking", "listing_id", "guest_id", "total_amount", where=has_revenue_status()
    )
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("state") == 1, "country")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        lookup_join(
            revenue_bookings,
            get_property_by_listing(tables, *region_columns),
            "listing_id",
        )
        .groupBy(*region_columns, "guest_id")
        .agg(F.count("*").alias("visits"), F.sum("total_amount").alias("spend"))
        .rollup(*region_columns)
        .agg(
            grain.alias("grain"),
            F.sum("visits").alias("bookings"),
            F.count_distinct("guest_id").alias("guests"),
            sum_or_zero("spend").alias("revenue"),
        )
        .select("grain", *region_columns, "bookings", "guests", "revenue")
    )


def city_revenue_growth(
    spark: SparkSession,
    source: Source,
    since: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return gap-filled monthly revenue per city, with trailing three-month totals and YoY growth.

    Covers bookings made in ``[since, as_of)``. Growth is null in the first year and whenever
    revenue for the same month of the prior year is not positive.
    """
    tables = open_tables(spark, source)
    booking_date = F.col("booking_date")
    in_period = (
        has_revenue_status()
        & (booking_date >= start_of_day(since))
        & (booking_date < start_of_day(as_of))
    )
    revenue_bookings = tables.once(
        "booking", "listing_id", "booking_date", "total_amount", where=in_period
    )
    months = month_sequence(F.lit(since), F.lit(as_of - timedelta(days=1)))
    monthly_revenue = (
        lookup_join(
            revenue_bookings,
            get_property_by_listing(
                tables, *LOCATION_COLUMNS, where=all_not_null(*LOCATION_COLUMNS)
            ),
            "listing_id",
        )
        .groupBy(*LOCATION_COLUMNS, month_start("booking_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "by_month"
            )
        )
        .withColumn("month", F.explode(months))
        .select(
            *LOCATION_COLUMNS,
            "month",
            coalesce_zero(F.expr("by_month[month]")).alias("revenue"),
        )
    )
    city_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("month")
    trailing_revenue = F.sum("revenue").over(city_window.rowsBetween(-2, 0))
    prior_year_revenue = F.lag("revenue", 12).over(city_window)
    yoy_growth = (F.col("revenue") - prior_year_revenue).cast(
        "double"
    ) / prior_year_revenue.cast("double")
    return monthly_revenue.withColumns(
        {
            "trailing_revenue": trailing_revenue.cast(TOTAL_TYPE),
            "yearly_growth": F.when(prior_year_revenue > 0, yoy_growth),
        }
    )
