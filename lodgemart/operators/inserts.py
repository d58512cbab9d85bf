"""Atomic bulk inserts into any table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.filters import all_not_null
from lodgemart.model import ADMIN, BOOKING, RELATIONS, Table
from lodgemart.operators.availability import mark_booked
from lodgemart.operators.conform import conform, fill_defaults
from lodgemart.operators.joins import (
    null_safe_lookup_join,
    filter_by_batch_keys,
    union_all,
)
from lodgemart.operators.rules import (
    ChangeRefused,
    ViolationType,
    find_rule_violations,
    filter_referenced_parents,
    violations,
)
from lodgemart.sources.scratch import staged
from lodgemart.sources.tables import Tables, with_admins


def append_batch(
    tables: Tables, name: str, rows: DataFrame, now: datetime | None = None
) -> Tables:
    """Return the tables with ``rows`` inserted, or raise ``ChangeRefused`` if any row is invalid.

    Missing columns get their defaults and values are cast before validation, so a price of 0.004
    fails as 0.00. Only the batch is validated; existing rows are used only for key lookups.
    Inserting a Confirmed booking marks its listing as Booked.
    """
    table = tables.declared.get(name) or RELATIONS[name]
    # Stage the batch so that the inserted rows are exactly the rows that were validated.
    batch, rejects = conform(staged(fill_defaults(rows, table, now)), table)
    type_errors = F.regexp_replace("bad_fields", "([^,]+)", "ill_typed:$1")
    invalid_dfs = [
        rejects.withColumn("faults", type_errors),
        *find_rule_violations(
            batch, table, filter_referenced_parents(batch, table, tables)
        ),
        *_find_key_conflicts(batch, table, tables),
    ]
    ChangeRefused.raise_if_any(
        f"insert into {name}",
        union_all(violations(df, table) for df in invalid_dfs).distinct(),
    )
    combined = tables[name].select(*table.columns).unionByName(batch)
    if table is ADMIN and not tables.admin_table:
        return tables.replace(users=with_admins(tables["users"], combined))
    if table is BOOKING:
        return tables.replace(
            booking=combined, listing=mark_booked(tables["listing"], batch)
        )
    return tables.replace(**{name: combined})


def _find_key_conflicts(
    batch: DataFrame, table: Table, tables: Tables
) -> list[DataFrame]:
    """Find duplicate keys within the batch, and keys or unique values already in the table."""
    duplicate_key_error = F.lit("repeated_key:repeated_key")
    duplicate_keys = (
        batch.filter(all_not_null(*table.key))
        .groupBy(*table.key)
        .count()
        .filter("count > 1")
    )
    existing_rows = filter_by_batch_keys(tables[table.name], batch, *table.key)
    conflicts = [
        duplicate_keys.withColumn("faults", duplicate_key_error),
        existing_rows.withColumn("faults", duplicate_key_error),
    ]
    for column in table.unique_columns:
        existing_values = filter_by_batch_keys(
            tables[table.name].filter(all_not_null(column)).select(column),
            batch,
            column,
        )
        unique_violations = null_safe_lookup_join(
            batch, existing_values.distinct(), column, "left_semi"
        )
        conflicts.append(
            unique_violations.withColumn(
                "faults", F.lit(f"{ViolationType.CLASHING}:{column}")
            )
        )
    return conflicts
