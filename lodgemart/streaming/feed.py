"""Stream the booking change feed. Lines are applied in ``feed_seq`` order, not arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.model import BOOKING, BOOKING_FEED
from lodgemart.operators.availability import mark_booked
from lodgemart.operators.joins import filter_by_batch_keys, union_all
from lodgemart.operators.rules import filter_referenced_parents
from lodgemart.plans.feed.inserts import validate_inserts, refuse_later_duplicates
from lodgemart.plans.feed.lines import PAYLOAD_COLUMNS, is_operation, quarantined
from lodgemart.plans.feed.merge import (
    apply_changes,
    deleted_bookings,
    to_change_records,
    net_changes,
    validate_lines,
)
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Tables, load_tables, read_stream
from lodgemart.streaming.sink import prepare, write_to_store

BY_BOOKING = BOOKING.key
BY_LINE = BOOKING_FEED.key
PARSED_LINE_SCHEMA = StructType(
    [*BOOKING_FEED.schema, *(BOOKING.schema[c] for c in PAYLOAD_COLUMNS)]
)


def start_booking_changes_stream(
    feed: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Apply inserts, updates and deletes to the ``booking`` table, initialized from the source.

    The ``net_changes`` table holds the cumulative net change per booking. Each micro-batch is
    merged into it, and only the bookings in that batch are recomputed and rewritten.
    Skipped lines go to ``quarantine``, and IDs for cascading deletes go to ``deleted_bookings``.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines = txn.stage(validate_lines(batch_df.distinct()))
        changes = to_change_records(lines)
        if "net_changes" in txn:
            changes = changes.unionByName(
                txn.read_matching("net_changes", changes, *BY_BOOKING)
            )
        else:
            txn.keep_copy("booking", "landed_booking")
        net_changes_df = txn.stage(net_changes(changes))
        initial_bookings = txn.read_matching(
            "landed_booking", net_changes_df, *BY_BOOKING
        )
        changed = apply_changes(initial_bookings, net_changes_df, "right")
        deleted = deleted_bookings(initial_bookings.select(*BY_BOOKING), net_changes_df)
        txn.together(
            partial(txn.upsert, "booking", changed, BY_BOOKING, remove=F.col("gone")),
            partial(txn.upsert, "net_changes", net_changes_df, BY_BOOKING),
            partial(txn.upsert, "deleted_bookings", deleted, BY_BOOKING),
            partial(txn.upsert, "quarantine", quarantined(lines), BY_LINE),
        )

    prepare(
        store,
        booking=tables.by_key("booking").selectExpr("*", "bigint(NULL) AS last_seq"),
    )
    return write_to_store("booking_changes", feed, store, process_batch, every)


def stream_booking_changes(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Apply all available changes, including late arrivals, and return the booking table."""
    store = Store(spark, out)
    feed = read_stream(spark, source, "booking_feed")
    start_booking_changes_stream(
        feed, load_tables(spark, source), store
    ).awaitTermination()
    return store.read("booking")


def start_booking_ingest_stream(
    feed: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Cast, validate and append inserts to ``booking``, and update availability in ``listing``.

    Among a booking's valid lines, the lowest ``feed_seq`` is accepted even if it arrives late. The
    superseded line then moves from ``accepted_lines`` to ``quarantine``, and any Booked status
    that depended only on that line is reverted.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        inserts = txn.stage(batch_df)
        parents = filter_referenced_parents(inserts, BOOKING, tables)
        existing_ids = filter_by_batch_keys(
            tables["booking"].select(*BY_BOOKING), inserts, *BY_BOOKING
        ).distinct()
        validated = txn.stage(validate_inserts(inserts, parents, existing_ids))
        previously_accepted = txn.read_matching(
            "accepted_lines", validated, *BY_BOOKING
        )
        resolved = txn.stage(
            refuse_later_duplicates(
                union_all([validated, previously_accepted]).distinct()
            )
        )
        accepted = resolved.filter(F.isnull("reason"))

        def upsert_lines_and_listings() -> None:
            txn.upsert("accepted_lines", accepted, BY_BOOKING)
            listing_ids = resolved.select("listing_id").distinct()
            listings = tables["listing"].join(listing_ids, "listing_id", "left_semi")
            bookings = txn.read_matching("accepted_lines", listing_ids, "listing_id")
            txn.upsert("listing", mark_booked(listings, bookings), ["listing_id"])

        txn.together(
            upsert_lines_and_listings,
            partial(txn.upsert, "booking", accepted, BY_BOOKING),
            partial(txn.upsert, "quarantine", quarantined(resolved), BY_LINE),
        )

    initial_tables = {name: tables.by_key(name) for name in ("booking", "listing")}
    prepare(store, **initial_tables, accepted_lines=PARSED_LINE_SCHEMA.simpleString())
    insert_lines = feed.filter(is_operation("insert"))
    return write_to_store("booking_ingest", insert_lines, store, process_batch, every)


def stream_booking_ingest(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Process available inserts and return each listing's status and new booking count."""
    store = Store(spark, out)
    feed = read_stream(spark, source, "booking_feed")
    start_booking_ingest_stream(
        feed, load_tables(spark, source), store
    ).awaitTermination()
    snapshot = store.snapshot()
    new_booking_counts = snapshot.read("accepted_lines").groupBy("listing_id").count()
    return (
        snapshot.read("listing")
        .join(new_booking_counts, "listing_id", "left")
        .select(
            "listing_id",
            coalesce_zero("count").alias("new_bookings"),
            "availability_status",
        )
    )
