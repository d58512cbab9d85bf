"""Monthly booking forecasts per city."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.calendar import calendar_months_between
from lodgemart.functions.filters import has_revenue_status, all_not_null
from lodgemart.operators.dimensions import LOCATION_COLUMNS, get_property_by_listing
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables

HORIZON = 6
# Exponential decay factor applied per month when computing a city's market share.
MONTHLY_DECAY = 0.95


def forecast_city_bookings(
    spark: SparkSession, source: Source, first_month: date = date(2025, 7, 1)
) -> DataFrame:
    """Return forecast and actual bookings per city for the six months from ``first_month``.

    The forecast is top-down and uses only earlier bookings. City-level counts are noisy, so
    seasonality and growth are estimated market-wide and allocated by each city's recent share.
    """
    tables = open_tables(spark, source)
    start = F.lit(first_month.replace(day=1))
    bookings = tables.once(
        "booking", "listing_id", "booking_date", where=has_revenue_status()
    )
    step = F.col("step")
    booking_count = F.col("count")
    monthly = checkpointed(
        lookup_join(
            bookings,
            get_property_by_listing(
                tables, *LOCATION_COLUMNS, where=all_not_null(*LOCATION_COLUMNS)
            ),
            "listing_id",
        )
        .groupBy(
            *LOCATION_COLUMNS,
            calendar_months_between(start, "booking_date").alias("step"),
        )
        .count()
        .filter(step < HORIZON)
    )
    # Safe to collect: one row per calendar month, regardless of table size.
    market_totals = dict(
        monthly.filter(step < 0).groupBy("step").sum("count").collect()
    )
    market_weight = (
        sum(count * MONTHLY_DECAY**-month for month, count in market_totals.items())
        or 1.0
    )
    weight = F.sum(F.when(step < 0, booking_count * F.pow(F.lit(MONTHLY_DECAY), -step)))
    actuals = [
        coalesce_zero(F.sum(F.when(step == offset, booking_count)))
        for offset in range(HORIZON)
    ]
    forecast = (
        F.lit(forecast_market_bookings(market_totals))[step]
        * F.col("weight")
        / market_weight
    )
    return (
        monthly.groupBy(*LOCATION_COLUMNS)
        .agg(weight.alias("weight"), F.array(*actuals).alias("actuals"))
        .filter(all_not_null("weight"))
        .select("*", F.posexplode("actuals").alias("step", "actual_bookings"))
        .select(
            *LOCATION_COLUMNS,
            F.add_months(start, step).alias("month"),
            "actual_bookings",
            forecast.alias("forecast_bookings"),
        )
    )


def forecast_market_bookings(history: Mapping[int, int]) -> list[float]:
    """Forecast market-wide bookings for months 0 to 5 from months -1, -2 and so on.

    Scales the same month of the prior year by the year-over-year growth of the last six months.
    Falls back to the mean of the last six months when there is not enough history.
    """
    recent = [history.get(month, 0) for month in range(-HORIZON, 0)]
    prior_year = [history.get(month - 12, 0) for month in range(-HORIZON, 0)]
    if not all(prior_year):
        observed_months = min(HORIZON, -min(history, default=-1))
        return [sum(recent) / observed_months] * HORIZON
    growth = sum(recent) / sum(prior_year)
    return [history.get(month - 12, 0) * growth for month in range(HORIZON)]
