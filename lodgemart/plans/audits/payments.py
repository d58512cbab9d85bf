"""Payment audits: reconciliation, duplicate charges and recovery from failed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import TOTAL_TYPE, coalesce_zero
from lodgemart.functions.calendar import seconds_between
from lodgemart.functions.filters import (
    is_payment_completed,
    has_revenue_status,
    is_payment_failed,
    all_not_null,
)
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join
from lodgemart.operators.ranking import exact_median
from lodgemart.operators.scans import ordered_scan, previous_non_null
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the amounts due and paid per booking, including payments for unknown bookings.

    Nothing is due for a booking without a revenue status, so any amount paid shows as overpaid.
    """
    tables = open_tables(spark, source)
    payments = (
        tables.once("payment", "booking_id", "amount", "payment_status")
        .filter(all_not_null("booking_id"))
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum(F.when(is_payment_completed(), F.col("amount"))).alias("paid"),
        )
    )
    due = F.when(has_revenue_status(), F.col("total_amount")).otherwise(0).alias("due")
    amounts_due = (
        tables["booking"].select("booking_id", due).dropDuplicates(["booking_id"])
    )
    balance = (F.col("due") - coalesce_zero("paid")).cast(TOTAL_TYPE)
    outcome = (
        F.when(F.isnull("booked"), "no_booking")
        .when(F.isnull("due"), "no_total")
        .when(balance == 0, "settled")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        amounts_due.withColumn("booked", F.lit(True))
        .join(payments, "booking_id", "full")
        .select(
            "booking_id",
            coalesce_zero("payment_count").alias("payment_count"),
            coalesce_zero("paid").alias("paid"),
            F.col("due").cast(TOTAL_TYPE),
            balance.alias("balance"),
            outcome.alias("outcome"),
        )
    )


def duplicate_charges(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Find Completed payments repeated for the same booking and amount within ``within_seconds``.

    Each row references the immediately preceding payment, which may itself be a duplicate.
    """
    charge_keys = ["booking_id", "amount"]
    is_candidate = is_payment_completed() & all_not_null(*charge_keys, "payment_date")
    with_previous = ordered_scan(
        open_tables(spark, source).once(
            "payment", "payment_date", *charge_keys, where=is_candidate
        ),
        by=charge_keys,
        order=["payment_date", "payment_id"],
        previous_payment_id=previous_non_null("payment_id"),
        previous_date=previous_non_null("payment_date"),
    )
    gap_seconds = seconds_between(F.col("previous_date"), F.col("payment_date"))
    return with_previous.filter(gap_seconds <= within_seconds).select(
        "payment_id", "previous_payment_id", *charge_keys
    )


def payment_retry_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Report failed and recovered bookings and median recovery time by failed payment method.

    A booking's failure is its first Failed payment, and its recovery is the next Completed payment
    by any method. Both use min aggregations, so duplicate rows do not affect the result.
    """
    tables = open_tables(spark, source)
    required_columns = ["booking_id", "payment_date"]
    first_payment = F.min(F.struct("payment_date", "payment_id", "payment_method"))
    failures = (
        tables["payment"]
        .filter(is_payment_failed() & all_not_null(*required_columns))
        .groupBy("booking_id")
        .agg(first_payment.alias("failure"))
        .select("booking_id", "failure.*")
        .toDF("booking_id", "failed_at", "failed_id", "payment_method")
    )
    completed = tables.once(
        "payment",
        *required_columns,
        where=is_payment_completed() & all_not_null(*required_columns),
    )
    recoveries = (
        lookup_join(completed, failures, "booking_id")
        .filter(
            "payment_date > failed_at OR (payment_date = failed_at AND payment_id > failed_id)"
        )
        .groupBy("booking_id")
        .agg(F.min("payment_date").alias("paid_at"))
    )
    recovery_seconds = seconds_between(F.col("failed_at"), F.col("paid_at"))
    recovery_times = checkpointed(
        failures.join(recoveries, "booking_id", "left").select(
            "payment_method", recovery_seconds.alias("wait")
        )
    )
    counts = recovery_times.groupBy("payment_method").agg(
        F.count("*").alias("failed_bookings"),
        F.count("wait").alias("recovered_bookings"),
    )
    medians = exact_median(recovery_times, ["payment_method"], "wait")
    return null_safe_lookup_join(counts, medians, "payment_method", "left").select(
        *counts.columns, F.col("median").cast("double").alias("median_wait_seconds")
    )
