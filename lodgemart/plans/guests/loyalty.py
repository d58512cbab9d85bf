"""Guest loyalty metrics, based on Confirmed and Completed bookings with a guest and a date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.amounts import TOTAL_TYPE, sum_or_zero
from lodgemart.functions.calendar import (
    AS_OF,
    start_of_day,
    month_start,
    calendar_months_between,
)
from lodgemart.functions.filters import has_revenue_status, all_not_null
from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.operators.scans import (
    group_sum,
    ordered_scan,
    previous_non_null,
    row_number,
    running_sum,
)
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, Tables, open_tables

MAX_SCORE = 5
# The metric behind each RFM score, signed so that higher is better.
RFM_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "bookings",
    "spend_score": "spend",
}


def _guest_bookings(tables: Tables, *columns: str) -> DataFrame:
    required_columns = ["guest_id", "booking_date"]
    is_eligible = has_revenue_status() & all_not_null(*required_columns)
    return tables.once(
        "booking", *required_columns, "total_amount", *columns, where=is_eligible
    )


def guest_activity(tables: Tables, as_of: date, spend_amount: Column) -> DataFrame:
    """Aggregate bookings before ``as_of`` into ``recency_days``, ``bookings`` and ``spend`` per guest."""
    return (
        _guest_bookings(tables)
        .filter(F.col("booking_date") < start_of_day(as_of))
        .groupBy("guest_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("booking_date").cast("date")).alias(
                "recency_days"
            ),
            F.count("*").alias("bookings"),
            sum_or_zero(spend_amount).alias("spend"),
        )
    )


def guest_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly active guests and revenue for cohorts defined by first booking month."""
    guest_window = Window.partitionBy("guest_id")
    cohort_window = Window.partitionBy("cohort_month")
    return (
        _guest_bookings(open_tables(spark, source))
        .groupBy("guest_id", month_start("booking_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn("cohort_month", F.min("month").over(guest_window))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_guests"), sum_or_zero("spend").alias("revenue"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max("active_guests").over(cohort_window))
        .select(
            "cohort_month", "months_since", "active_guests", "cohort_size", "revenue"
        )
    )


def guest_value_scores(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Score each guest from 1 to 5 on recency, frequency and spend (RFM), for loyalty campaigns.

    A score is the guest's exact quintile, based on the number of guests ranked strictly lower, so
    ties get the same score. Only distinct values are ranked. This yields at most fifteen score
    thresholds, which are collected and applied to the guests without a shuffle.
    """
    tables = open_tables(spark, source)
    guests = checkpointed(guest_activity(tables, as_of, F.col("total_amount")))
    metrics = guests.selectExpr(
        *(f"({expr})::{TOTAL_TYPE} AS {name}" for name, expr in RFM_EXPRESSIONS.items())
    )
    value_counts = (
        metrics.unpivot([], list(RFM_EXPRESSIONS), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = ordered_scan(
        value_counts,
        ["name"],
        ["merit"],
        upto=running_sum("count"),
        size=group_sum("count"),
    )
    thresholds = (
        ranked.groupBy(
            "name", F.expr(f"1 + {MAX_SCORE} * (upto - count) div size AS score")
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )
    scores = dict.fromkeys(RFM_EXPRESSIONS, F.lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = F.when(
            F.expr(RFM_EXPRESSIONS[name]) >= threshold, score
        ).otherwise(scores[name])
    return guests.withColumns(scores)


def guest_booking_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each guest's bookings, adding days since the last, running spend and a return-visit flag."""
    bookings = _guest_bookings(open_tables(spark, source), "listing_id")
    sort_keys = ["booking_date", "booking_id"]
    visit_keys = ["guest_id", "listing_id"]
    sequenced = ordered_scan(
        bookings,
        by=["guest_id"],
        order=sort_keys,
        booking_number=row_number(),
        previous_date=previous_non_null("booking_date"),
        running_spend=running_sum("total_amount"),
    )
    repeat_visits = (
        bookings.groupBy(*visit_keys)
        .agg(
            F.min(F.struct(*sort_keys)).alias("first"),
            F.count("listing_id").alias("visits"),
        )
        .filter("visits > 1")
        .select(*visit_keys, F.col("first.booking_id").alias("first_visit"))
    )
    return null_safe_lookup_join(
        sequenced, repeat_visits, visit_keys, "left"
    ).selectExpr(
        "booking_id",
        "guest_id",
        "booking_number",
        "datediff(date(booking_date), date(previous_date)) AS days_since_previous",
        f"running_spend::{TOTAL_TYPE} AS running_spend",
        "(booking_id != first_visit) IS TRUE AS return_visit",
    )
