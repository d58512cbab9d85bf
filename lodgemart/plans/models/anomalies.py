"""Anomaly detection for booking payments and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.filters import (
    is_payment_completed,
    has_revenue_status,
    is_payment_failed,
)
from lodgemart.model import PAYMENT
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.rules import find_unique_violations
from lodgemart.sources.scratch import staged
from lodgemart.sources.tables import Source, Tables, open_tables

# Each signal is 0 or null for a normal booking and increases with severity. Amounts are normalised
# by a quarter of the booking total, so that cheap and expensive stays are comparable.
SIGNALS = {
    "failed_attempts": "failures",
    "many_charges": "charges - 1",
    "overpaid": "(collected - due) / quarter",
    "underpaid": "(due - collected) / quarter",
    "refund_above_payments": "(refunded - received) / quarter",
    "refund_on_standing_booking": "int(stands AND refunded > 0)",
    "repeated_refunds": "refunds - 1",
    "negative_amount": "int(least(lowest_payment, lowest_refund, total_amount) < 0)",
    "paid_before_booking": "int(first_payment < booking_date)",
    "shared_transaction_ref": "shared_refs",
    "suspended_guest": "int(status = 'Suspended')",
    "new_account": "int(datediff(date(booking_date), date(created_at)) < 1)",
}


def payment_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every booking for payment and refund anomalies, highest score first.

    Uses outlier detection by empirical tail probabilities (Li et al., 2022), with no hand-tuned
    weights. Each signal contributes its surprisal in bits: 10 if only one booking in 1024 is at
    least as extreme. ``reasons`` lists the signals that fired.
    """
    # Bucket signals on a log2 scale to bound the size of the tail probability table.
    grades = [
        f"int(ceil(log2(1 + greatest({sql}, 0)))) AS {name}"
        for name, sql in SIGNALS.items()
    ]
    output_columns = ["booking_id", "guest_id", "total_amount", "collected", "refunded"]
    graded = staged(
        _build_payment_features(open_tables(spark, source)).selectExpr(
            *output_columns, *grades
        )
    )
    reasons = F.concat_ws(",", *(F.when(F.col(name) > 0, name) for name in SIGNALS))
    return graded.select(
        *output_columns,
        _total_surprisal(graded).alias("anomaly_score"),
        reasons.alias("reasons"),
    ).orderBy(F.desc("anomaly_score"), "booking_id")


def _total_surprisal(graded: DataFrame) -> Column:
    """Build an expression that sums the surprisal, in bits, of a booking's signal grades."""
    tail_count = F.sum("count").over(
        Window.partitionBy("signal").orderBy(F.desc("grade"))
    )
    surprisals = (
        graded.unpivot([], list(SIGNALS), "signal", "grade")
        .filter("grade > 0")
        .groupBy("signal", "grade")
        .count()
        .select("signal", "grade", F.log2(graded.count() / tail_count))
    )
    bits = dict.fromkeys(SIGNALS, F.lit(0.0))
    for signal, grade, surprisal in surprisals.collect():
        bits[signal] = F.when(F.col(signal) == grade, surprisal).otherwise(bits[signal])
    return sum(bits.values())


def _build_payment_features(tables: Tables) -> DataFrame:
    """Enrich each booking with payment and refund aggregates and guest account attributes."""
    was_received = F.col("payment_status").isin("Completed", "Refunded")
    duplicate_refs = (
        find_unique_violations(tables["payment"], PAYMENT, "transaction_ref")
        .select("payment_id")
        .distinct()
    )
    payments = (
        tables.by_key(
            "payment", "booking_id", "amount", "payment_date", "payment_status"
        )
        .join(
            duplicate_refs.withColumn("shares_ref", F.lit(True)), "payment_id", "left"
        )
        .groupBy("booking_id")
        .agg(
            F.count_if(is_payment_failed()).alias("failures"),
            F.count_if(is_payment_completed()).alias("charges"),
            F.count("shares_ref").alias("shared_refs"),
            F.sum(F.when(is_payment_completed(), F.col("amount"))).alias("collected"),
            F.sum(F.when(was_received, F.col("amount"))).alias("received"),
            F.min("amount").alias("lowest_payment"),
            F.min("payment_date").alias("first_payment"),
        )
    )
    refunds = (
        tables.once("cancellation", "booking_id", "refund_amount")
        .groupBy("booking_id")
        .agg(
            F.count_if(F.col("refund_amount") > 0).alias("refunds"),
            F.sum("refund_amount").alias("refunded"),
            F.min("refund_amount").alias("lowest_refund"),
        )
    )
    bookings = (
        tables.by_key(
            "booking", "guest_id", "booking_date", "booking_status", "total_amount"
        )
        .join(payments, "booking_id", "left")
        .join(refunds, "booking_id", "left")
    )
    guests = tables["users"].selectExpr("user_id AS guest_id", "status", "created_at")
    return lookup_join(bookings, guests, "guest_id", "left").withColumns(
        {
            **{
                column: coalesce_zero(column)
                for column in ("collected", "received", "refunded")
            },
            "stands": has_revenue_status(),
            "due": F.when(has_revenue_status(), F.col("total_amount")).otherwise(0),
            "quarter": F.greatest(F.col("total_amount").cast("double"), F.lit(1)) / 4,
        }
    )
