"""Merge the feed's inserts, partial updates and deletes into the booking table.

A booking's lines are never replayed sequentially. Their net change is the latest insert, the
latest delete and the latest update of each field, each computed as a max over ``feed_seq``.
Max aggregates map-side and is unaffected by order or duplicates, so a booking with a long history
causes no skew and a streaming job can merge late lines into an earlier result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.model import BOOKING
from lodgemart.operators.joins import flag_matches
from lodgemart.plans.feed.lines import (
    PAYLOAD_COLUMNS,
    has_payload_field,
    is_operation,
    quarantined,
    parse_payloads,
    parse_failure_reason,
    with_defaults,
)
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

VALUE_COLUMNS = BOOKING.columns[1:]


def merge_booking_changes(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge the whole feed and return the booking table, with the ``last_seq`` applied per row.

    An insert upserts the full row, an update sets the fields in its payload, and a delete removes
    the row; updates and deletes of missing rows are no-ops. The merged ``booking``, the
    ``quarantine`` of skipped lines and the ``deleted_bookings`` are committed together.
    """
    with Store(spark, out).transaction() as txn:
        merge_feed(txn, open_tables(spark, source))
    return txn.read("booking")


def merge_feed(txn: Transaction, tables: Tables) -> None:
    """Apply the whole feed and write ``booking``, ``quarantine`` and ``deleted_bookings``."""
    lines = txn.stage(validate_lines(tables.once("booking_feed")))
    changes = net_changes(to_change_records(lines))
    merged = apply_changes(tables.by_key("booking"), changes, "full")
    txn.replace_all(
        {
            "booking": merged.filter("NOT gone").drop("gone"),
            "quarantine": quarantined(lines),
            "deleted_bookings": deleted_bookings(tables.keys("booking"), changes),
        }
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines, fill defaults, and set a ``reason`` on those that cannot be applied."""
    reason = (
        F.when(F.isnull("booking_id"), "no_booking_id")
        .when(is_operation("insert", "update"), parse_failure_reason())
        .when(is_operation("delete"), None)
        .otherwise("unknown_operation")
    )
    return with_defaults(parse_payloads(lines)).select(
        *lines.columns,
        *PAYLOAD_COLUMNS,
        *(has_payload_field(name).alias(f"gives_{name}") for name in PAYLOAD_COLUMNS),
        reason.alias("reason"),
        F.expr("nullif(bad_fields, '') AS details"),
    )


def to_change_records(validated: DataFrame) -> DataFrame:
    """Convert each valid line to a change record for ``net_changes`` to aggregate."""
    seq = F.col("feed_seq")

    def build_field_update(name: str) -> Column:
        return F.when(
            is_operation("update") & F.col(f"gives_{name}"), F.struct(seq, name)
        )

    return validated.filter(F.isnull("reason")).select(
        "booking_id",
        F.when(is_operation("insert"), seq).alias("first_insert"),
        F.when(is_operation("update"), seq).alias("last_update"),
        F.when(is_operation("delete"), seq).alias("last_delete"),
        F.when(is_operation("insert"), F.struct(seq, *VALUE_COLUMNS)).alias("inserted"),
        *(build_field_update(name).alias(f"set_{name}") for name in PAYLOAD_COLUMNS),
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Aggregate change records, or earlier net changes, into one net change per booking."""
    max_columns = [
        column
        for column in changes.columns
        if column not in ("booking_id", "first_insert")
    ]
    return changes.groupBy("booking_id").agg(
        F.min("first_insert").alias("first_insert"),
        *(F.max(column).alias(column) for column in max_columns),
    )


def apply_changes(bookings: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    """Apply net changes to the bookings, adding ``last_seq`` and a ``gone`` tombstone flag.

    ``how`` is the join type: "full" for the whole table, or "right" for changed bookings only.
    """

    def build_merge_expr(name: str) -> str:
        base_value = f"if(inserted IS NULL, {name}, inserted.{name})"
        if name not in PAYLOAD_COLUMNS:
            return f"{base_value} AS {name}"
        is_newer = (
            f"coalesce(set_{name}.feed_seq > inserted.feed_seq, set_{name} IS NOT NULL)"
        )
        return f"if({is_newer}, set_{name}.{name}, {base_value}) AS {name}"

    ever_existed = "stored OR inserted IS NOT NULL"
    is_reinserted = "inserted.feed_seq > last_delete"
    return (
        bookings.withColumn("stored", F.lit(True))
        .join(changes, "booking_id", how)
        .selectExpr(
            "booking_id",
            *map(build_merge_expr, VALUE_COLUMNS),
            "greatest(inserted.feed_seq, last_update) AS last_seq",
            f"if(last_delete IS NULL, {ever_existed}, {is_reinserted}) IS NOT TRUE AS gone",
        )
    )


def deleted_bookings(stored_ids: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the bookings that existed when a delete was applied, as input to a cascading delete.

    An id that was inserted again afterwards is marked ``reinserted``: its old payments, reviews
    and cancellations belong to the deleted booking, not to the new one.
    """
    deletes = flag_matches(
        changes.filter(F.isnotnull("last_delete")), stored_ids, "stored"
    )
    return deletes.filter("stored OR first_insert < last_delete").selectExpr(
        "booking_id", "(inserted.feed_seq > last_delete) IS TRUE AS reinserted"
    )
