"""Append feed inserts to a stored booking table, per line or per batch.

Both jobs keep a ledger of processed lines. A rerun on the same store parses and validates only new
lines, resolves conflicts with earlier ones, and writes only the outcomes that change. Reruns are
therefore idempotent, and late or out-of-order lines give the same result as a single run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.model import BOOKING, BOOKING_FEED
from lodgemart.operators.claims import find_rejected_claimants
from lodgemart.operators.joins import flag_matches, lookup_join, filter_by_batch_keys
from lodgemart.operators.rules import find_foreign_key_violations, with_violations
from lodgemart.plans.feed.lines import (
    PAYLOAD_COLUMNS,
    rejection_details,
    is_operation,
    rejection_reason,
    parse_payloads,
    with_defaults,
)
from lodgemart.plans.feed.standing import store_marks, store_standing_rows
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

DUPLICATE_KEY = "duplicate_key"
LINE_KEY = BOOKING_FEED.key


def validate_inserts(
    inserts: DataFrame, parents: Tables, existing_ids: DataFrame
) -> DataFrame:
    """Parse each distinct insert line, apply defaults, and set a ``reason`` if it is invalid.

    The reason is the first that applies of malformed, ill_typed, missing, bad_value, orphan and
    duplicate_key; ``details`` names the fields or rules. Lines are not compared with each other.
    """
    typed = with_defaults(parse_payloads(inserts.distinct())).drop("fields")
    validated = with_violations(
        typed, BOOKING, find_foreign_key_violations(inserts, BOOKING, parents, LINE_KEY)
    )
    reason = rejection_reason().when(F.col("taken"), DUPLICATE_KEY)
    return flag_matches(validated, existing_ids, "taken").select(
        *inserts.columns, *PAYLOAD_COLUMNS, reason.alias("reason"), rejection_details()
    )


def refuse_later_duplicates(judged: DataFrame) -> DataFrame:
    """Mark each booking's valid lines as duplicates, except the one with the lowest ``feed_seq``."""
    valid = judged.filter(F.isnull("reason"))
    first_seqs = (
        valid.groupBy("booking_id")
        .agg(F.min("feed_seq").alias("feed_seq"))
        .drop("booking_id")
    )
    reason = F.coalesce("reason", F.when(~F.col("first"), DUPLICATE_KEY))
    return (
        flag_matches(judged, first_seqs, "first")
        .withColumn("reason", reason)
        .drop("first")
    )


def ingest_booking_feed(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Append valid feed inserts to the stored bookings and quarantine the rest.

    Accepted Confirmed bookings mark their listings Booked. A late line replaces an accepted one
    with a higher ``feed_seq``. Returns each line's outcome, with the stored values if accepted.
    """
    with Store(spark, out).transaction() as txn:
        _resolve_insert_conflicts(
            txn, open_tables(spark, source), "ingested_lines", refuse_later_duplicates
        )
    return txn.read("ingested_lines").selectExpr(
        "feed_seq",
        "booking_id",
        "coalesce(reason, 'accepted') AS outcome",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in PAYLOAD_COLUMNS),
    )


def append_booking_batches(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Append each of the feed's insert batches atomically, in ``batch_id`` order.

    A batch is rejected if it has an invalid line, or a booking id that is duplicated within it,
    already stored, or used by an earlier committed batch. All lines of a rejected batch are
    quarantined, and its ids stay available so it can be corrected and resent. A late line causes
    its batch and any conflicting batches to be re-evaluated. Returns one row per batch.
    """
    with Store(spark, out).transaction() as txn:
        _resolve_insert_conflicts(
            txn, open_tables(spark, source), "batch_lines", _reject_failed_batches
        )
    batches = txn.read("batch_lines").groupBy("batch_id")
    return batches.agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("own_reason") != DUPLICATE_KEY).alias("bad_lines"),
        (F.count("reason") == 0).alias("committed"),
    )


def _resolve_insert_conflicts(
    txn: Transaction,
    tables: Tables,
    ledger: str,
    resolver: Callable[[DataFrame], DataFrame],
) -> None:
    """Run ``resolver`` over new and previously processed lines and write the changed outcomes.

    The resolver may set a ``reason`` on an otherwise valid line, so the ledger stores each line's
    validation result as ``own_reason`` alongside its final reason.
    """
    lines = _validate_new_inserts(txn, tables, ledger).selectExpr(
        "*", "reason AS own_reason", "'unseen' AS earlier_reason"
    )
    if ledger in txn:
        reset_columns = {
            "earlier_reason": F.col("reason"),
            "reason": F.col("own_reason"),
        }
        lines = lines.unionByName(txn.read(ledger).withColumns(reset_columns))
    changed = txn.stage(
        resolver(lines)
        .filter("NOT reason <=> earlier_reason")
        .selectExpr("*", "reason IS NULL AS stands", "earlier_reason IS NULL AS stood")
    )
    quarantine_updates = changed.filter("NOT stands OR earlier_reason != 'unseen'")
    quarantine_updates = quarantine_updates.select(
        *BOOKING_FEED.columns, "reason", "details"
    )
    accepted = changed.filter("stands").select(*BOOKING.columns)
    if ledger in txn:
        still_accepted = (
            txn.read(ledger)
            .filter("reason IS NULL")
            .join(changed, LINE_KEY, "left_anti")
        )
        accepted = accepted.union(still_accepted.select(*BOOKING.columns))
    txn.together(
        partial(store_standing_rows, txn, BOOKING, changed),
        partial(store_marks, txn, changed, accepted, txn.read(f"{ledger}_listings")),
        partial(
            txn.upsert,
            "quarantine",
            quarantine_updates,
            LINE_KEY,
            remove=F.isnull("reason"),
        ),
        partial(
            txn.upsert,
            ledger,
            changed.drop("earlier_reason", "stands", "stood"),
            LINE_KEY,
        ),
    )


def _validate_new_inserts(txn: Transaction, tables: Tables, ledger: str) -> DataFrame:
    """Validate inserts not yet in the ledger, while seeding a new store from the source tables."""
    inserts = tables["booking_feed"].filter(is_operation("insert"))
    stored = txn.read("booking") if "booking" in txn else tables["booking"]
    missing_tables = [name for name in ("booking", "listing") if name not in txn]

    def validate_and_stage() -> DataFrame:
        new_inserts = inserts
        existing_ids = filter_by_batch_keys(
            stored.select("booking_id"), inserts, "booking_id"
        )
        if ledger in txn:
            new_inserts = inserts.join(txn.read(ledger), LINE_KEY, "left_anti")
            previously_accepted = txn.read(ledger).filter("reason IS NULL")
            existing_ids = existing_ids.join(
                previously_accepted, "booking_id", "left_anti"
            )
        return txn.stage(validate_inserts(new_inserts, tables, existing_ids.distinct()))

    copy_tasks = [
        partial(txn.replace, name, tables.once(name)) for name in missing_tables
    ]
    validated, *_ = txn.together(validate_and_stage, *copy_tasks)
    if ledger not in txn:
        txn.keep_copy("listing", f"{ledger}_listings")
    return validated


def _reject_failed_batches(lines: DataFrame) -> DataFrame:
    """Set a reason on every line of a rejected batch, using 'batch_refused' for valid lines."""
    key_counts = lines.groupBy("batch_id", "booking_id").agg(
        F.count_if(F.isnull("reason")).alias("sound"),
        F.count("reason").alias("unsound"),
    )
    invalid_batches = (
        key_counts.filter("sound > 1 OR unsound > 0").select("batch_id").distinct()
    )
    claims = lookup_join(key_counts, invalid_batches, "batch_id", "left_anti")
    rejected = invalid_batches.union(
        find_rejected_claimants(claims, claimant="batch_id", item="booking_id")
    )
    committed = lookup_join(key_counts, rejected, "batch_id", "left_anti")
    owners = committed.selectExpr("booking_id", "batch_id AS owner")
    keys_with_owner = lookup_join(
        key_counts.filter("sound > 0"), owners, "booking_id", "left"
    )
    conflicts = keys_with_owner.filter("sound > 1 OR owner < batch_id").select(
        "batch_id", "booking_id"
    )
    flagged = flag_matches(
        flag_matches(lines, rejected, "refused"), conflicts, "clashes"
    )
    reason = f"coalesce(reason, if(clashes, '{DUPLICATE_KEY}', if(refused, 'batch_refused', NULL)))"
    return flagged.withColumn("reason", F.expr(reason)).select(*lines.columns)
