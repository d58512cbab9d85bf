"""Update listing availability from the booking stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgemart.functions.filters import is_confirmed
from lodgemart.operators.availability import (
    get_newly_booked_listings,
    get_status_changes,
)
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import load_tables, read_stream
from lodgemart.streaming.sink import prepare, write_to_store


def start_listing_availability_stream(
    bookings: DataFrame, listings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Mark a listing as Booked in the ``listing`` table when it receives a Confirmed booking.

    The table is initialized from ``listings``. The update is idempotent, so the query is stateless.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        confirmed = txn.stage(batch_df.distinct())
        txn.upsert(
            "listing",
            get_newly_booked_listings(txn.read("listing"), confirmed),
            ["listing_id"],
        )

    prepare(store, listing=listings)
    confirmed = bookings.filter(is_confirmed()).select("listing_id", "booking_status")
    return write_to_store(
        "listing_availability", confirmed, store, process_batch, every
    )


def stream_listing_availability(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Process available bookings and return each listing's status with a ``changed`` flag."""
    store = Store(spark, out)
    initial_listings = load_tables(spark, source)["listing"]
    bookings = read_stream(spark, source, "booking")
    start_listing_availability_stream(
        bookings, initial_listings, store
    ).awaitTermination()
    return get_status_changes(initial_listings, store.read("listing")).selectExpr(
        "listing_id",
        "availability_status",
        "NOT availability_status <=> old_status AS changed",
    )
