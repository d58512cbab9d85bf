"""Daily incremental load: append newly landed rows to an existing store without rewriting it."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import start_of_day
from lodgemart.model import ADMIN, BOOKING, LISTING, RELATIONS, Table
from lodgemart.operators.availability import BOOKED, get_newly_booked_listings
from lodgemart.operators.joins import (
    null_safe_lookup_join,
    prefilter_by_batch_keys,
    union_all,
)
from lodgemart.operators.rules import ViolationType, filter_referenced_parents
from lodgemart.operators.tallies import count_events
from lodgemart.plans.loading.marketplace import (
    ROW_JSON_OPTIONS,
    load_store,
    group_by_dependency_level,
    build_quarantine_records,
    validate_rows,
)
from lodgemart.sources.deliveries import read_next_delivery
from lodgemart.sources.store import Snapshot, Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

# The event time column of each log table that has one.
EVENT_TIME_COLUMNS = {
    "booking": "booking_date",
    "payment": "payment_date",
    "review": "review_date",
    "cancellation": "cancellation_date",
}


def load_increment(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    since: date = date(2025, 12, 1),
) -> DataFrame:
    """Append the landed rows missing from the store in ``out``, validated as in the full load.

    The source may contain only new rows or all rows; see ``append_to_store`` for the rules. If the
    store does not exist, it is first initialized with the data from before ``since``. Returns, per
    table, the number of rows ``appended`` and the totals now ``stored`` and ``quarantined``.
    """
    landed = open_tables(spark, source)
    store = Store(spark, out)
    before, table_names = store.snapshot(), RELATIONS
    if not before.version:
        history_dfs = {
            name: landed[name].filter(
                F.isnull(time_column) | (F.col(time_column) < start_of_day(since))
            )
            for name, time_column in EVENT_TIME_COLUMNS.items()
        }
        before = load_store(landed.replace(**history_dfs), store)
        table_names = EVENT_TIME_COLUMNS
    return _summarize_increment(before, append_to_store(landed, store, table_names))


def load_next_delivery(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Append the delivery in ``next_snapshots`` and ``next_logs`` to the store in ``out``.

    If the store does not exist, the landed tables are loaded first. Returns the same summary as
    ``load_increment``.
    """
    landed = open_tables(spark, source)
    store = Store(spark, out)
    before = store.snapshot() if store.snapshot().version else load_store(landed, store)
    return _summarize_increment(
        before, append_to_store(read_next_delivery(landed), store)
    )


def _summarize_increment(before: Snapshot, after: Snapshot) -> DataFrame:
    table_names = after.tables().declared
    counts_df = count_events(
        {
            name: {"earlier": before.read(name), "stored": after.read(name)}
            for name in table_names
        },
        "table_name",
        quarantined=after.read("quarantine"),
    )
    return counts_df.selectExpr(
        "table_name", "stored - earlier AS appended", "stored", "quarantined"
    )


def append_to_store(
    arrived: Tables, store: Store, table_names: Collection[str] = RELATIONS
) -> Snapshot:
    """Append valid rows with new keys to the given tables in a single commit.

    Stored rows win conflicts on keys and unique values. A duplicate of a stored row is skipped, and
    a row with the same key but different values is quarantined as clashing. Quarantined orphans are
    revalidated in dependency order, so a late-arriving guest record releases its booking and that
    booking's payment. Other quarantined rows are revalidated only when they are redelivered.
    """
    validated_dfs = {}
    quarantine_key = ["table_name", "row_key"]
    is_valid = F.isnull("verdict")
    with store.transaction() as txn:
        for level in group_by_dependency_level(txn.tables().declared):
            selected_tables = [table for table in level if table.name in table_names]
            write_tasks = [
                partial(_append_new_rows, txn, table, arrived)
                for table in selected_tables
            ]
            validated_dfs.update(zip(selected_tables, txn.together(*write_tasks)))
        if BOOKING in validated_dfs:
            booked_df = get_newly_booked_listings(
                txn.read("listing"), validated_dfs[BOOKING].filter(is_valid)
            )
            txn.upsert("listing", booked_df, ["listing_id"])
        records_df = union_all(
            build_quarantine_records(df, table) for table, df in validated_dfs.items()
        )
        released_df = records_df.filter(is_valid).join(
            txn.read("quarantine"), quarantine_key, "left_semi"
        )
        txn.upsert(
            "quarantine",
            records_df.filter(~is_valid).union(released_df),
            quarantine_key,
            remove=is_valid,
        )
    return txn


def _append_new_rows(load: Transaction, table: Table, arrived: Tables) -> DataFrame:
    """Append one table's valid new rows, and return every checked row with its ``verdict``."""
    orphans_df = null_safe_lookup_join(
        _get_quarantined_orphans(load, table),
        arrived.keys(table.name),
        table.key,
        "left_anti",
    )
    incoming_df = (
        arrived[table.name].select(*table.columns).unionByName(load.stage(orphans_df))
    )
    batch_df = load.stage(
        _find_new_or_changed_rows(
            load, table, incoming_df, table.name in arrived.with_copies
        )
    )
    new_df = batch_df.filter("NOT is_stored")
    parents = filter_referenced_parents(new_df, table, load.tables())
    candidates = Tables(lambda _: new_df, with_copies=(), admin_table=table is ADMIN)
    validated_df = load.stage(
        validate_rows(candidates, table, parents, load.read(table.name))
    )
    load.append(table.name, validated_df.filter(F.isnull("verdict")))
    conflict_columns = {
        "faults": F.lit(f"{ViolationType.CLASHING}:{table.key[0]}"),
        "verdict": F.lit("clashing"),
    }
    return union_all(
        [validated_df, batch_df.filter("is_stored").withColumns(conflict_columns)]
    )


def _get_quarantined_orphans(load: Transaction, table: Table) -> DataFrame:
    """Return quarantined rows that only lack a parent. Child tables have no secret columns to lose."""
    records_df = load.read("quarantine").filter(
        f"table_name = '{table.name}' AND verdict = 'orphaned'"
    )
    return records_df.select(
        F.inline(F.array(F.from_json("row", table.schema, ROW_JSON_OPTIONS)))
    )


def _find_new_or_changed_rows(
    load: Transaction, table: Table, df: DataFrame, deduplicate: bool
) -> DataFrame:
    """Return the new or changed rows, with ``is_stored`` flagging keys already in the store.

    Stored keys are never null, so a plain equi-join is enough and reuses the deduplication shuffle.
    """
    stored_df = prefilter_by_batch_keys(load.read(table.name), df, *table.key)
    stored_df = stored_df.select(*table.key, F.struct(*table.columns).alias("stored"))
    match_conditions = {
        column: f"{column} <=> stored.{column}" for column in table.columns
    }
    if table is LISTING:
        # The Booked status was set by the load, not the source, so it does not count as a change.
        match_conditions[
            "availability_status"
        ] += f" OR stored.availability_status <=> '{BOOKED}'"
    is_duplicate = " AND ".join(
        f"({condition})"
        for condition in ["stored IS NOT NULL", *match_conditions.values()]
    )
    deduplicated_df = df.dropDuplicates(table.key) if deduplicate else df
    changes_df = deduplicated_df.join(stored_df, table.key, "left").filter(
        f"NOT ({is_duplicate})"
    )
    return changes_df.selectExpr(*table.columns, "stored IS NOT NULL AS is_stored")
