"""Listing occupancy and vacancy. A night covered by overlapping stays is counted once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero, rounded_ratio
from lodgemart.functions.calendar import AS_OF, CALENDAR_START, calendar_months_between
from lodgemart.operators.dimensions import LOCATION_COLUMNS, join_property
from lodgemart.operators.joins import union_all
from lodgemart.operators.stays import aggregate_daily_arrivals
from lodgemart.sources.tables import Source, open_tables


def listing_vacancy_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gap between a listing's stays, from the first vacant day to the next check-in."""
    daily_arrivals = aggregate_daily_arrivals(open_tables(spark, source)["booking"])
    return daily_arrivals.filter("taken_until < check_in_date").selectExpr(
        "listing_id",
        "taken_until AS gap_start",
        "check_in_date AS gap_end",
        "datediff(check_in_date, taken_until) AS gap_nights",
    )


def city_monthly_occupancy(
    spark: SparkSession,
    source: Source,
    since: date = CALENDAR_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute occupied nights as a percentage of offered nights per city and month, up to ``as_of``.

    A listing is offered every night from its creation date. To avoid exploding to one row per night,
    offered periods and stays are counted as date intervals and then split at month boundaries.
    """
    tables = open_tables(spark, source)
    listed_from = F.greatest(F.col("created_at").cast("date"), F.lit(since))
    listings = join_property(tables, tables["listing"], *LOCATION_COLUMNS).select(
        "listing_id",
        *LOCATION_COLUMNS,
        listed_from.alias("start"),
        F.lit(as_of).alias("end"),
    )
    # Clip each interval to exclude nights already covered by earlier check-ins.
    occupied = (
        aggregate_daily_arrivals(tables["booking"])
        .join(listings, "listing_id")
        .withColumn("start", F.greatest("start", "check_in_date", "taken_until"))
        .withColumn("end", F.least("end", "check_out_date"))
        .withColumn("occupied", F.lit(1))
    )
    offered = listings.groupBy(*LOCATION_COLUMNS, "start", "end").agg(
        F.count("*").alias("offered")
    )
    max_month_offset = calendar_months_between("start", F.date_sub("end", 1))
    nights = F.datediff(
        F.least("end", F.add_months("month", 1)), F.greatest("start", "month")
    )
    occupancy_pct = rounded_ratio(
        100 * F.col("occupied_nights"), "offered_nights", "decimal(5,2)"
    )
    return (
        union_all([offered, occupied])
        .filter(F.col("start") < F.col("end"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month", F.add_months(F.trunc("start", "month"), "step"))
        .groupBy(*LOCATION_COLUMNS, "month")
        .agg(
            F.sum(nights * F.col("offered")).alias("offered_nights"),
            coalesce_zero(F.sum(nights * F.col("occupied"))).alias("occupied_nights"),
        )
        .withColumn("occupancy_pct", occupancy_pct)
    )
