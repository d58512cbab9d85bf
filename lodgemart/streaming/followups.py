"""Find bookings that need follow-up by joining two streams whose events can arrive in any order."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgemart.functions.calendar import AS_OF
from lodgemart.functions.filters import (
    is_payment_completed,
    has_revenue_status,
    all_not_null,
)
from lodgemart.operators.joins import lookup_join, union_all
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import read_stream
from lodgemart.streaming.sink import prepare, write_to_store

PAYMENT_TIMEOUT = "INTERVAL 24 HOURS"
REVIEW_REMINDER_DAYS = 7

PAYMENTS_SCHEMA = "booking_id bigint, payment_id bigint, payment_date timestamp_ntz"
PAYMENT_FLAGS_SCHEMA = f"{PAYMENTS_SCHEMA}, booking_date timestamp_ntz, unpaid boolean"
REMINDERS_SCHEMA = "booking_id bigint, guest_id bigint, remind_on date"


def start_unpaid_bookings_stream(
    bookings: DataFrame, payments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Record each booking's earliest on-time payment in ``payment_flags``, or flag it as unpaid.

    A payment that arrives before its booking is buffered in ``early_payments`` until matched.
    Spark's stream-stream outer join is unsuitable here because it emits unmatched rows only after
    the watermark has passed.
    """
    booking_cols = ["booking_id", "booking_date"]
    payment_cols = ["booking_id", "payment_id", "payment_date"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_events = txn.stage(batch_df.distinct())
        stored_flags = txn.read_matching("payment_flags", new_events, "booking_id")
        buffered_payments = txn.read_matching(
            "early_payments", new_events, "booking_id"
        )
        events = union_all([new_events, stored_flags, buffered_payments])
        known_bookings = (
            events.filter(all_not_null("booking_date")).select(*booking_cols).distinct()
        )
        candidate_payments = events.filter(all_not_null("payment_id")).select(
            *payment_cols
        )
        on_time = lookup_join(candidate_payments, known_bookings, "booking_id").filter(
            f"payment_date BETWEEN booking_date AND booking_date + {PAYMENT_TIMEOUT}"
        )
        flags = (
            union_all(
                [
                    known_bookings,
                    on_time.withColumn(
                        "payment", F.struct("payment_date", "payment_id")
                    ),
                ]
            )
            .groupBy(*booking_cols)
            .agg(F.min("payment").alias("payment"))
            .selectExpr(*booking_cols, "payment.*", "payment IS NULL AS unpaid")
        )
        unmatched = lookup_join(
            new_events.filter(all_not_null("payment_id")),
            known_bookings,
            "booking_id",
            "left_anti",
        )
        matched = lookup_join(
            buffered_payments, known_bookings, "booking_id", "left_semi"
        )
        buffer_updates = union_all(
            [unmatched, matched.withColumn("matched", F.lit(True))]
        )
        txn.together(
            partial(txn.upsert, "payment_flags", flags, ["booking_id"]),
            partial(
                txn.upsert,
                "early_payments",
                buffer_updates,
                ["payment_id"],
                F.col("matched"),
            ),
        )

    prepare(store, payment_flags=PAYMENT_FLAGS_SCHEMA, early_payments=PAYMENTS_SCHEMA)
    streams = [
        bookings.filter(has_revenue_status() & all_not_null(*booking_cols)).select(
            *booking_cols
        ),
        payments.filter(is_payment_completed() & all_not_null(*payment_cols)).select(
            *payment_cols
        ),
    ]
    return write_to_store(
        "unpaid_bookings", union_all(streams), store, process_batch, every
    )


def stream_unpaid_bookings(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return each revenue booking with its first payment within 24 hours, or flagged ``unpaid``."""
    store = Store(spark, out)
    bookings, payments = (
        read_stream(spark, source, name) for name in ("booking", "payment")
    )
    start_unpaid_bookings_stream(bookings, payments, store).awaitTermination()
    return store.read("payment_flags").select("booking_id", "payment_id", "unpaid")


def start_review_reminders_stream(
    bookings: DataFrame, reviews: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one reminder per completed stay in ``review_reminders``, due a week after check-out.

    The reminder is deleted if a review has a null date or predates the due date. Both streams are
    aggregated into a small per-booking state using only min and max, so duplicates have no effect.
    """
    stays = bookings.filter(F.col("booking_status") == "Completed").select(
        "booking_id",
        "guest_id",
        F.date_add("check_out_date", REVIEW_REMINDER_DAYS).alias("remind_on"),
    )
    review_dates = reviews.filter(all_not_null("booking_id")).selectExpr(
        "booking_id",
        "date(review_date) AS reviewed_on",
        "review_date IS NULL AS undated",
    )
    booking_states = (
        union_all([stays.filter(all_not_null("guest_id", "remind_on")), review_dates])
        .groupBy("booking_id")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("guest_id", "remind_on", "undated")
            ),
            F.min("reviewed_on").alias("reviewed_on"),
        )
        .filter(all_not_null("remind_on"))
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_reviewed = F.expr("undated OR reviewed_on < remind_on")
        txn.upsert("review_reminders", batch_df, ["booking_id"], remove=is_reviewed)

    prepare(store, review_reminders=REMINDERS_SCHEMA)
    return write_to_store(
        "review_reminders", booking_states, store, process_batch, every
    )


def stream_review_reminders(
    spark: SparkSession, source: str, out: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Return reminders due by ``as_of`` for stays not reviewed within a week of check-out."""
    store = Store(spark, out)
    bookings, reviews = (
        read_stream(spark, source, name) for name in ("booking", "review")
    )
    start_review_reminders_stream(bookings, reviews, store).awaitTermination()
    return store.read("review_reminders").filter(F.col("remind_on") <= as_of)
