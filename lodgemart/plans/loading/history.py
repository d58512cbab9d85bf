"""SCD Type 2 history of the snapshot tables, for querying past prices, statuses and owners."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.functions.calendar import AS_OF
from lodgemart.model import SNAPSHOTS, Table
from lodgemart.operators.joins import union_all
from lodgemart.sources.deliveries import read_next_delivery
from lodgemart.sources.store import Snapshot, Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

VALIDITY_SCHEMA = "valid_from date, valid_to date, changed_columns string"


def track_snapshot_history(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    landed_on: date = AS_OF,
    delivered_on: date = date(2026, 2, 1),
) -> DataFrame:
    """Track every version of accounts, roles, properties, listings and amenities.

    The landed rows are the initial versions, and the delivery in ``next_snapshots`` is merged into
    the stored ``<table>_history``. Rows are not validated. Returns one row per version, with its
    validity period and the columns that changed since the previous version.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out)
    if "deliveries" not in store.snapshot().marks:
        merge_delivery(store, tables, landed_on)
    histories = merge_delivery(store, read_next_delivery(tables), delivered_on)
    return union_all(
        histories.read(f"{name}_history").selectExpr(
            f"'{name}' AS table_name",
            f"{table.key[0]} AS row_key",
            *StructType.fromDDL(VALIDITY_SCHEMA).names,
        )
        for name, table in SNAPSHOTS.items()
    )


def merge_delivery(store: Store, delivery: Tables, day: date) -> Snapshot:
    """Open a version as of ``day`` for each delivered row that is new or differs in any column.

    Keys missing from the delivery stay current. The latest delivery can be replayed, with or without
    corrections. Replaying an earlier one is a no-op, and a new backdated one raises ``ValueError``.
    """
    merged_dates = store.snapshot().marks.get("deliveries", [])
    if merged_dates and day.isoformat() < merged_dates[-1]:
        if day.isoformat() not in merged_dates:
            raise ValueError(
                f"the history already reaches {merged_dates[-1]}, which is after {day}"
            )
        return store.snapshot()
    with store.transaction() as txn:
        merge_tasks = (
            partial(_merge_versions, txn, t, delivery[name], day)
            for name, t in SNAPSHOTS.items()
        )
        txn.together(*merge_tasks)
        txn.marks["deliveries"] = sorted({*merged_dates, day.isoformat()})
    return txn


def tables_as_of(histories: Snapshot, day: date) -> Tables:
    """Return a point-in-time view of the snapshot tables as of ``day``."""
    is_valid = (F.col("valid_from") <= day) & (
        F.isnull("valid_to") | (F.col("valid_to") > day)
    )

    def read(name: str) -> DataFrame:
        return (
            histories.read(f"{name}_history")
            .filter(is_valid)
            .select(*SNAPSHOTS[name].columns)
        )

    return Tables(read)


def _merge_versions(
    change: Transaction, table: Table, delivered: DataFrame, day: date
) -> None:
    """Upsert only the versions that open or close, and delete those reverted by a correction."""
    history_table = f"{table.name}_history"
    effective_date = f"DATE '{day}'"
    if history_table not in change:
        change.declare(
            history_table,
            StructType([*table.schema, *StructType.fromDDL(VALIDITY_SCHEMA)]),
        )
    previous_df = (
        change.read_matching(history_table, delivered, *table.key)
        .filter(
            f"valid_from < {effective_date} AND (valid_to IS NULL OR valid_to = {effective_date})"
        )
        .select(*table.key, F.struct("*").alias("before"))
    )
    diff_exprs = ", ".join(
        f"if({c} <=> before.{c}, NULL, '{c}')" for c in table.columns
    )
    compared_df = delivered.join(previous_df, table.key, "left").selectExpr(
        "*",
        f"if(before IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        "changed_columns <=> '' AS unchanged",
    )
    affected_df = compared_df.filter("NOT unchanged OR before.valid_to IS NOT NULL")
    opened_df = affected_df.selectExpr(
        "*", f"{effective_date} AS valid_from", "date(NULL) AS valid_to"
    )
    closed_df = affected_df.filter("before IS NOT NULL").selectExpr(
        "before.* EXCEPT (valid_to)",
        f"if(unchanged, NULL, {effective_date}) AS valid_to",
    )
    versions_df = union_all([opened_df.drop("before"), closed_df])
    change.upsert(
        history_table,
        versions_df,
        [*table.key, "valid_from"],
        remove=F.col("unchanged"),
    )
