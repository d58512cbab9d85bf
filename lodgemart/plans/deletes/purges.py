"""Cascading deletes for old bookings, deactivated accounts and retired catalog entries.

The source is never modified. The remaining rows of the affected tables are written to a store in
a single commit, so readers never see a child row whose parent has been deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.model import TABLES
from lodgemart.operators.cascade import Deletion
from lodgemart.operators.joins import flag_matches, union_all
from lodgemart.operators.tallies import summary
from lodgemart.plans.feed.merge import merge_feed
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

DELETE_SUMMARY_SCHEMA = (
    "table_name string, rows_removed bigint, rows_left bigint, key_sum decimal(38,0)"
)

# Maps each erasure receipt column to the tables whose deleted rows it counts.
RECEIPT_COLUMNS = {
    "role_rows": ("guest", "host"),
    "property_rows": ("property",),
    "listing_rows": ("listing",),
    "amenity_links": ("listing_amenity",),
}


def cascade_delete_bookings(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    before: date = date(2023, 1, 1),
) -> DataFrame:
    """Delete bookings that ended before a cutoff, with their payments, reviews and cancellations.

    Returns the deleted and remaining row counts and the sum of remaining keys for each table.
    """
    deletion = Deletion(
        open_tables(spark, source), "booking", F.col("check_out_date") < before
    )
    with Store(spark, out).transaction() as txn:
        table_metrics = _write_remaining_rows(txn, deletion, deletion.reached)
    return summary(spark, table_metrics, DELETE_SUMMARY_SCHEMA)


def cascade_feed_deletes(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge the feed into the booking table and cascade its deletes to the child tables.

    The merge alone would orphan payments, reviews and cancellations. They are deleted in the same
    commit, even if the feed later reinserts the id, since they belong to the deleted booking.
    Returns the same summary as ``cascade_delete_bookings``.
    """
    tables = open_tables(spark, source)
    with Store(spark, out).transaction() as txn:
        merge_feed(txn, tables)
        deletion = Deletion(tables, "booking", txn.read("deleted_bookings"))
        child_metrics = _write_remaining_rows(
            txn, deletion, [n for n in deletion.reached if n != "booking"]
        )
        merged = txn.read("booking").selectExpr("booking_id", "false AS doomed")
        deleted = deletion.doomed("booking").selectExpr("booking_id", "true AS doomed")
        booking_metrics = (
            merged.union(deleted).agg(*_deletion_metrics("booking")).first().asDict()
        )
    return summary(
        spark,
        [dict(booking_metrics, table_name="booking"), *child_metrics],
        DELETE_SUMMARY_SCHEMA,
    )


def _write_remaining_rows(
    txn: Transaction, deletion: Deletion, table_names: Iterable[str]
) -> list[dict]:
    """Write the remaining rows of each table and return its deletion metrics.

    Rows are counted in the write stage, where Spark counts a retried task only once.
    """

    def write_table(name: str) -> dict:
        observation = Observation()
        flagged = deletion.flagged(name).observe(observation, *_deletion_metrics(name))
        txn.replace(name, flagged.filter("NOT doomed").drop("doomed"))
        return dict(observation.get, table_name=name)

    return txn.together(*(partial(write_table, name) for name in table_names))


def _deletion_metrics(table_name: str) -> list[Column]:
    remaining_key = F.when(
        ~F.col("doomed"), F.col(TABLES[table_name].key[0]).cast("decimal(28,0)")
    )
    return [
        F.count_if("doomed").alias("rows_removed"),
        F.count(remaining_key).alias("rows_left"),
        coalesce_zero(F.sum(remaining_key)).alias("key_sum"),
    ]


def _build_deactivated_user_deletion(tables: Tables) -> Deletion:
    return Deletion(tables, "users", F.col("status") == "Deactivated")


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bookings, reviews and cancellations that block deleting all deactivated accounts.

    This is a dry run. An empty result means the delete can proceed.
    """
    return _build_deactivated_user_deletion(open_tables(spark, source)).blockers()


def cascade_delete_users(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Delete each deactivated account and the rows it owns, unless other rows still reference them.

    Each account is deleted atomically. Returns one receipt per account, stating whether it was
    deleted and how many dependent rows were removed. Receipts are stored as ``erasure_receipts``.
    Earlier table versions still contain the accounts, so their folders are logged for expiry.
    """
    tables = open_tables(spark, source)
    requested = _build_deactivated_user_deletion(tables)
    with Store(spark, out).transaction() as txn:
        requests = flag_matches(
            requested.doomed("users"), requested.blocked_roots(), "blocked"
        )
        outcomes = txn.stage(requests.selectExpr("user_id", "NOT blocked AS deleted"))
        allowed = Deletion(tables, "users", outcomes.filter("deleted"))
        removed = [
            allowed.doomed(name).selectExpr(
                "root AS user_id", f"'{column}' AS counted_as"
            )
            for column, table_names in RECEIPT_COLUMNS.items()
            for name in table_names
        ]
        counts = [
            F.count_if(F.col("counted_as") == c).alias(c) for c in RECEIPT_COLUMNS
        ]
        by_user = union_all([outcomes, *removed]).groupBy("user_id")
        receipts = by_user.agg(F.bool_or("deleted").alias("deleted"), *counts)
        txn.replace_all({**allowed.remaining(), "erasure_receipts": receipts})
    for folder in txn.superseded_folders():
        log.warning("expire %s, which may still hold erased rows", folder)
    return txn.read("erasure_receipts")


def cascade_delete_catalog(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    retired_amenity: str = "Sauna",
) -> DataFrame:
    """Delete a retired amenity and the Inactive listings, along with their amenity links.

    Three deletes run in order, each on the result of the previous one: amenities with the given
    name, all Inactive listings, and Inactive listings that no booking or review references. A
    single blocking row aborts the whole delete it blocks. Returns the outcome of each delete.
    """
    tables = open_tables(spark, source)
    retired = Deletion(tables, "amenity", F.col("amenity_name") == retired_amenity)
    tables, amenity_outcome = _try_atomic_delete("retired_amenities", retired)

    is_inactive = F.col("availability_status") == "Inactive"
    tables, inactive_outcome = _try_atomic_delete(
        "inactive_listings", Deletion(tables, "listing", is_inactive)
    )

    inactive = Deletion(tables, "listing", is_inactive)
    unused = inactive.doomed("listing").join(
        inactive.blocked_roots(), "root", "left_anti"
    )
    tables, unused_outcome = _try_atomic_delete(
        "unused_listings", Deletion(tables, "listing", checkpointed(unused))
    )

    with Store(spark, out).transaction() as txn:
        txn.replace_all(
            {n: tables.once(n) for n in ("amenity", "listing", "listing_amenity")}
        )
    return union_all([amenity_outcome, inactive_outcome, unused_outcome])


def _try_atomic_delete(
    request_name: str, deletion: Deletion
) -> tuple[Tables, DataFrame]:
    """Attempt an atomic delete and return the resulting tables and a one-row outcome."""
    rows_by_role = {
        "matched": deletion.doomed(deletion.name),
        "blocking": deletion.blockers(),
        "link": deletion.doomed("listing_amenity"),
    }
    roles = union_all(
        df.selectExpr(f"'{role}' AS role") for role, df in rows_by_role.items()
    )
    counts = roles.selectExpr(
        *(f"count_if(role = '{role}') AS {role}_rows" for role in rows_by_role)
    )
    outcome = checkpointed(counts).selectExpr(
        f"'{request_name}' AS request",
        "matched_rows",
        "blocking_rows",
        "blocking_rows = 0 AS committed",
        "if(blocking_rows = 0, link_rows, 0) AS links_removed",
    )
    updated_tables = deletion.remaining() if outcome.first().committed else {}
    return deletion.tables.replace(**updated_tables), outcome
