"""Sessionize bookings by guest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgemart.functions.amounts import TOTAL_TYPE, sum_or_zero
from lodgemart.functions.filters import all_not_null
from lodgemart.operators.joins import union_all
from lodgemart.sources.store import Snapshot, Store, Transaction
from lodgemart.sources.tables import read_stream
from lodgemart.streaming.sink import deduplicate_stream, prepare, write_to_store

# An inactivity gap of at least this duration ends a session.
SESSION_GAP = "30 minutes"

SESSIONS_SCHEMA = f"""guest_id bigint, first_booked timestamp_ntz, last_booked timestamp_ntz,
    bookings bigint, total_amount {TOTAL_TYPE}, first_day date, last_day date"""
# Parquet predicate pushdown works on dates but not timestamp_ntz, so dates are stored too. The key
# starts with first_day to keep files in chronological order when the store compacts them.
SESSION_DATE_COLUMNS = {
    "first_day": "date(first_booked)",
    "last_day": "date(last_booked)",
}
SESSION_KEY = ["first_day", "guest_id", "first_booked"]


def start_guest_booking_sessions_stream(
    bookings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each guest's sessions, including single-booking ones, in the ``sessions`` table.

    Bookings in the same 30-minute tumbling window always share a session, so each batch is first
    aggregated to one interval per guest and window, which bounds the row count for skewed guests.
    The intervals are then merged with adjacent stored sessions, which a late booking may bridge.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        intervals = txn.stage(
            batch_df.groupBy("guest_id", F.window("booking_date", SESSION_GAP))
            .agg(
                F.min("booking_date").alias("first_booked"),
                F.max("booking_date").alias("last_booked"),
                F.count("*").alias("bookings"),
                sum_or_zero("total_amount").alias("total_amount"),
            )
            .drop("window")
        )
        guest_bounds = intervals.groupBy("guest_id").agg(
            F.expr(f"min(first_booked) - INTERVAL {SESSION_GAP} AS earliest"),
            F.expr(f"max(last_booked) + INTERVAL {SESSION_GAP} AS latest"),
        )
        date_range = guest_bounds.selectExpr(
            "string(date(min(earliest)))", "string(date(max(latest)))"
        ).first()
        stored_sessions = (
            read_sessions_between(txn, *date_range)
            .join(guest_bounds, "guest_id")
            .filter("last_booked > earliest AND first_booked < latest")
            .selectExpr(*intervals.columns, "true AS stored")
        )
        merged = _merge_sessions(union_all([intervals, stored_sessions]))
        updates = merged.withColumns(
            {name: F.expr(expr) for name, expr in SESSION_DATE_COLUMNS.items()}
        )
        txn.upsert(
            "sessions",
            updates.sortWithinPartitions(*SESSION_KEY),
            SESSION_KEY,
            F.isnull("bookings"),
        )

    prepare(store, sessions=SESSIONS_SCHEMA)
    required_cols = ["guest_id", "booking_date"]
    valid_bookings = bookings.filter(all_not_null(*required_cols)).select(
        "booking_id", *required_cols, "total_amount"
    )
    return write_to_store(
        "guest_booking_sessions",
        deduplicate_stream(valid_bookings),
        store,
        process_batch,
        every,
    )


def read_sessions_between(
    snapshot: Snapshot, first_day: str | None, last_day: str | None
) -> DataFrame:
    """Read stored sessions that overlap a date range, skipping row groups outside it."""
    overlaps = (F.col("last_day") >= first_day) & (F.col("first_day") <= last_day)
    return snapshot.read("sessions").filter(overlaps)


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge intervals into sessions, adding key-only tombstones for superseded stored sessions."""
    guest_window = Window.partitionBy("guest_id").orderBy("first_booked")
    max_previous_end = F.max("last_booked").over(
        guest_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.expr(
        f"if(first_booked < busy_until + INTERVAL {SESSION_GAP}, NULL, first_booked)"
    )
    sessionized = intervals.withColumn("busy_until", max_previous_end)
    sessionized = sessionized.withColumn(
        "start", F.max(new_session_start).over(guest_window)
    )
    sessions = sessionized.groupBy(
        "guest_id", F.col("start").alias("first_booked")
    ).agg(
        F.max("last_booked").alias("last_booked"),
        F.sum("bookings").alias("bookings"),
        F.sum("total_amount").alias("total_amount"),
    )
    tombstones = sessionized.filter("stored AND first_booked > start").select(
        "guest_id", "first_booked"
    )
    return union_all([sessions, tombstones])


def stream_guest_booking_sessions(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return guest sessions of two or more bookings with gaps of less than 30 minutes."""
    store = Store(spark, out)
    start_guest_booking_sessions_stream(
        read_stream(spark, source, "booking"), store
    ).awaitTermination()
    return store.read("sessions").filter("bookings > 1").drop(*SESSION_DATE_COLUMNS)
