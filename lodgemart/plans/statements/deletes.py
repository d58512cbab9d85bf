"""Apply key-based deletes to any table with sequential semantics, without looping over statements.

A row is deleted by the first committed statement that affects it. That statement's position in
the execution order (the ``turn`` column) is a minimum propagated along cascading foreign keys.
Only bookings, reviews and cancellations can block a delete, and their own deletes are never
blocked. They are therefore resolved first and determine the outcome of all other statements in
one pass, regardless of the number of statements or the dependencies between them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.model import NORMALISED, STATEMENT_FEED, Table
from lodgemart.operators.cascade import blocking_references, find_cascade_targets
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join, union_all
from lodgemart.operators.rules import row_key
from lodgemart.plans.feed.lines import is_operation
from lodgemart.plans.loading.marketplace import group_by_dependency_level
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

# Tables whose deletes can be rejected, and tables whose rows can block a delete.
RESTRICTED_TABLES = [
    name for name in NORMALISED if blocking_references(find_cascade_targets(name))
]
BLOCKING_TABLES = {child.name for child, _ in blocking_references(NORMALISED)}
KEY_COLUMNS = list(
    dict.fromkeys(column for table in NORMALISED.values() for column in table.key)
)

DeleteStepsByTable = Mapping[str, DataFrame]


def apply_delete_statements(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Apply each delete statement in the feed atomically to any of the twelve tables.

    Statements are ordered by ``statement_id``, then by table, and cascade to descendants. A
    statement is rejected if a remaining row has a restricting reference to an affected row, so
    earlier deletes can unblock later ones. Null, unknown or already deleted keys match nothing.
    Returns one row per statement.

    The remaining source rows and the ``blocking_references`` of rejected statements are committed
    in one transaction. Each run starts from the source, so no statement is ever applied twice.
    """
    tables = open_tables(spark, source)
    is_delete = is_operation("delete") & F.col("table_name").isin(*NORMALISED)
    statement_order = F.struct("statement_id", "table_name").alias("turn")
    with Store(spark, out).transaction() as txn:
        feed = tables[STATEMENT_FEED.name].filter(is_delete)
        lines = txn.stage(feed.select(statement_order, *KEY_COLUMNS).distinct())
        targeted_keys = {
            name: _find_targeted_keys(tables, table, lines)
            for name, table in NORMALISED.items()
        }
        deleted_keys = _resolve_deleted_keys(
            txn, tables, {name: targeted_keys[name] for name in BLOCKING_TABLES}, {}
        )
        txn.replace(
            "blocking_references",
            _find_active_blockers(tables, targeted_keys, deleted_keys),
        )
        blockers = txn.read("blocking_references").select(
            statement_order, "blocking_table", "row_key"
        )

        rejected_statements = blockers.select("turn").distinct()
        accepted_keys = {
            name: null_safe_lookup_join(
                targeted_keys[name], rejected_statements, "turn", "left_anti"
            )
            for name in NORMALISED.keys() - BLOCKING_TABLES
        }
        deleted_keys = _resolve_deleted_keys(txn, tables, accepted_keys, deleted_keys)
        remaining = {
            name: null_safe_lookup_join(
                tables.once(name, *t.columns), deleted_keys[name], t.key, "left_anti"
            )
            for name, t in NORMALISED.items()
        }
        txn.replace_all(
            remaining
            | {
                "delete_outcomes": _summarize_outcomes(
                    lines, targeted_keys, deleted_keys, blockers
                )
            }
        )
    return txn.read("delete_outcomes")


def _find_targeted_keys(tables: Tables, table: Table, lines: DataFrame) -> DataFrame:
    """Return each statement's ``turn`` with its target keys that exist in the source table."""
    keys = (
        lines.filter(F.col("turn.table_name") == table.name)
        .select("turn", *table.key)
        .dropna()
    )
    requested_keys = keys.select(*table.key).distinct()
    existing_keys = lookup_join(
        tables[table.name].select(*table.key), requested_keys, table.key, "left_semi"
    )
    return lookup_join(
        keys.distinct(), existing_keys.distinct(), table.key, "left_semi"
    )


def _find_affected_keys(
    tables: Tables,
    table: Table,
    targeted_keys: DeleteStepsByTable,
    parent_keys: DeleteStepsByTable,
) -> DataFrame:
    """Return the ``turn`` and key of rows targeted directly or by cascade from ``parent_keys``."""
    affected_dfs = [targeted_keys[table.name]]
    for field in table.references:
        if field.cascade:
            parent_deletes = parent_keys[field.parent].toDF("turn", field.name)
            children = lookup_join(
                tables.once(table.name, field.name), parent_deletes, field.name
            )
            affected_dfs.append(children.select("turn", *table.key))
    return union_all(affected_dfs)


def _resolve_deleted_keys(
    txn: Transaction,
    tables: Tables,
    accepted_keys: DeleteStepsByTable,
    resolved_keys: DeleteStepsByTable,
) -> DeleteStepsByTable:
    """Extend ``resolved_keys`` with each deleted key and its earliest accepted ``turn``."""
    deleted_keys = dict(resolved_keys)

    def stage_earliest_deletes(table: Table) -> None:
        by_key = _find_affected_keys(
            tables, table, accepted_keys, deleted_keys
        ).groupBy(*table.key)
        earliest_deletes = by_key.agg(F.min("turn").alias("turn"))
        deleted_keys[table.name] = txn.stage(
            earliest_deletes.select("turn", *table.key)
        )

    for level in group_by_dependency_level(
        {name: NORMALISED[name] for name in accepted_keys}
    ):
        txn.together(*(partial(stage_earliest_deletes, table) for table in level))
    return deleted_keys


def _find_active_blockers(
    tables: Tables, targeted_keys: DeleteStepsByTable, deleted_keys: DeleteStepsByTable
) -> DataFrame:
    """Return restricting references that still exist when a statement would delete their parent.

    The parent needs no separate check: it must exist as long as the referencing row does.
    """
    affected_keys, blocker_dfs = {}, []
    for name in RESTRICTED_TABLES:
        affected_keys[name] = _find_affected_keys(
            tables, NORMALISED[name], targeted_keys, affected_keys
        )
    for child, field in blocking_references(NORMALISED):
        child_rows = tables.once(child.name, field.name, where=F.isnotnull(field.name))
        referencing_rows = lookup_join(
            child_rows, affected_keys[field.parent].toDF("turn", field.name), field.name
        )
        label_columns = F.lit(child.name).alias("blocking_table"), F.lit(
            field.name
        ).alias("rule_name")
        blocker_dfs.append(
            _exclude_already_deleted(referencing_rows, child, deleted_keys).select(
                "turn.*", *label_columns, row_key(child)
            )
        )
    return union_all(blocker_dfs)


def _exclude_already_deleted(
    df: DataFrame, table: Table, deleted_keys: DeleteStepsByTable
) -> DataFrame:
    deletions = deleted_keys[table.name].withColumnRenamed("turn", "removal")
    return lookup_join(df, deletions, table.key, "left").filter(
        "removal IS NULL OR removal >= turn"
    )


def _summarize_outcomes(
    lines: DataFrame,
    targeted_keys: DeleteStepsByTable,
    deleted_keys: DeleteStepsByTable,
    blockers: DataFrame,
) -> DataFrame:
    events = {
        "sent": [lines],
        "matched": [
            _exclude_already_deleted(targeted_keys[name], table, deleted_keys)
            for name, table in NORMALISED.items()
        ],
        "blocking": [blockers.distinct()],
        "removed": deleted_keys.values(),
    }
    labelled_dfs = (
        df.selectExpr("turn.*", f"'{event}' AS event")
        for event, dfs in events.items()
        for df in dfs
    )
    return (
        union_all(labelled_dfs)
        .groupBy("statement_id", "table_name")
        .agg(
            F.expr("count_if(event = 'matched') AS matched_rows"),
            F.expr("count_if(event = 'blocking') AS blocking_rows"),
            F.expr("count_if(event = 'blocking') = 0 AS committed"),
            F.expr("count_if(event = 'removed') AS rows_removed"),
        )
    )
