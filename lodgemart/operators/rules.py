"""Validate rows against the data quality rules declared in the model.

A violation is encoded as ``<kind>:<rule>``, where the rule is a column name or a row check name.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from enum import StrEnum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.model import Table, get_table_definition
from lodgemart.operators.joins import (
    lookup_join,
    null_safe_lookup_join,
    filter_by_batch_keys,
    union_all,
)
from lodgemart.sources.tables import Tables


class ViolationType(StrEnum):
    """Types of data quality rule violation."""

    NULL_KEY = auto()
    MISSING = auto()
    UNLISTED = auto()
    OUT_OF_RANGE = auto()
    INCONSISTENT = auto()
    TOO_LONG = auto()
    ORPHAN = auto()
    CLASHING = auto()


class ChangeRefused(ValueError):
    """Raised when an insert or delete would violate a rule. ``violations`` lists all such rows."""

    def __init__(self, message: str, violations: DataFrame) -> None:
        super().__init__(message)
        self.violations = violations

    @classmethod
    def raise_if_any(cls, operation: str, violations: DataFrame) -> None:
        example = violations.first()
        if example:
            details = (
                f"{example.table_name} row {example.row_key} ({example.rule_name})"
            )
            raise cls(f"{operation} is refused, for example by {details}", violations)


ALL_VIOLATION_TYPES = frozenset(ViolationType)
# Row-level violations, which can be detected without reading any other row.
ROW_VIOLATION_TYPES = ALL_VIOLATION_TYPES - {
    ViolationType.ORPHAN,
    ViolationType.CLASHING,
}


def _iter_row_rules(table: Table) -> Iterator[tuple[ViolationType, str, str]]:
    """Yield each row-level rule's violation type, name and SQL predicate matching invalid rows."""
    for field in table.fields:
        name = field.name
        if name in table.key:
            yield ViolationType.NULL_KEY, name, f"{name} IS NULL"
        if field.required:
            yield ViolationType.MISSING, name, f"{name} IS NULL"
        if field.one_of:
            allowed_values = ", ".join(f"'{value}'" for value in field.one_of)
            yield ViolationType.UNLISTED, name, f"{name} NOT IN ({allowed_values})"
        bounds = {"<": field.at_least, "<=": field.above, ">": field.at_most}
        out_of_range = [
            f"{name} {op} {bound}" for op, bound in bounds.items() if bound is not None
        ]
        if out_of_range:
            yield ViolationType.OUT_OF_RANGE, name, " OR ".join(out_of_range)
        if field.max_length:
            yield ViolationType.TOO_LONG, name, f"length(rtrim({name})) > {field.max_length}"
    for check in table.row_checks:
        yield ViolationType.INCONSISTENT, check.name, f"NOT ({check.condition})"


def has_rules(table: Table, kinds: Collection[ViolationType]) -> bool:
    """Return whether the table declares a rule for any of the given violation types."""
    cross_row_rules = {
        ViolationType.ORPHAN: table.references,
        ViolationType.CLASHING: table.unique_columns,
    }
    return any(map(cross_row_rules.get, kinds)) or any(
        kind in kinds for kind, *_ in _iter_row_rules(table)
    )


def get_row_violations(
    table: Table, kinds: Collection[ViolationType] = ROW_VIOLATION_TYPES
) -> Column:
    """Return the row-level violations of the given types, comma-separated and empty if none."""
    violation_exprs = [
        f"if({condition}, '{kind}:{rule}', NULL)"
        for kind, rule, condition in _iter_row_rules(table)
        if kind in kinds
    ]
    return F.expr(f"concat_ws(',', {', '.join(violation_exprs or ['NULL'])})")


def find_rule_violations(
    df: DataFrame,
    table: Table,
    parents: Tables,
    kinds: Collection[ViolationType] = ALL_VIOLATION_TYPES,
) -> list[DataFrame]:
    """Return the key and ``faults`` of invalid rows, as one DataFrame per validation query."""
    violation_dfs = []
    # Simple predicates are pushed down, so Parquet statistics can skip fully valid row groups.
    if is_invalid := " OR ".join(
        f"({condition})"
        for kind, _, condition in _iter_row_rules(table)
        if kind in kinds
    ):
        violations_col = get_row_violations(table, kinds).alias("faults")
        violation_dfs.append(df.filter(is_invalid).select(*table.key, violations_col))
    if ViolationType.ORPHAN in kinds:
        violation_dfs += find_foreign_key_violations(df, table, parents)
    if ViolationType.CLASHING in kinds:
        for column in table.unique_columns:
            violation_dfs.append(
                build_violation_records(
                    find_unique_violations(df, table, column),
                    table.key,
                    ViolationType.CLASHING,
                    column,
                )
            )
    return violation_dfs


def find_foreign_key_violations(
    df: DataFrame, table: Table, parents: Tables, key: Sequence[str] = ()
) -> list[DataFrame]:
    """Return the ``key`` and ``faults`` of orphaned rows, as one DataFrame per foreign key.

    Each foreign key is read once, together with only the key columns. Null foreign keys (common
    for admins) are filtered out before the join, and ``lookup_join`` spreads skewed keys, such as
    a hot listing, across tasks.
    """
    violation_dfs, key = [], list(key or table.key)
    for field in table.references:
        children = df.filter(f"{field.name} IS NOT NULL")
        parent_keys = parents.keys(field.parent, field.name)
        if [field.name] == key:
            orphans = children.join(parent_keys, field.name, "left_anti")
        else:
            orphans = lookup_join(children, parent_keys, field.name, "left_anti")
        violation_dfs.append(
            build_violation_records(orphans, key, ViolationType.ORPHAN, field.name)
        )
    return violation_dfs


def find_unique_violations(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Return rows whose non-null ``column`` value also appears under a different primary key."""
    (key,), non_null_rows = table.key, df.filter(f"{column} IS NOT NULL")
    duplicate_flags = non_null_rows.groupBy(column).agg(
        F.expr(f"min({key}) != max({key}) AS shared")
    )
    return null_safe_lookup_join(
        non_null_rows, duplicate_flags.filter("shared"), column, "left_semi"
    )


def build_violation_records(
    df: DataFrame, key: Sequence[str], kind: str, rule: str
) -> DataFrame:
    """Select the key columns and set ``faults`` to the given violation on every row."""
    return df.selectExpr(*key, f"'{kind}:{rule}' AS faults")


def with_violations(
    df: DataFrame, table: Table, violation_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Add a ``faults`` column combining row-level violations with those in ``violation_dfs``.

    It is empty for valid rows. Full rows are joined once, by key, regardless of the rule count.
    """
    if not violation_dfs:
        return df.withColumn("faults", get_row_violations(table))
    *key, _ = violation_dfs[0].columns
    violations_agg = F.expr(
        "array_join(sort_array(collect_set(faults)), ',') AS _found"
    )
    joined = df.join(
        union_all(violation_dfs).groupBy(*key).agg(violations_agg), key, "left"
    )
    violations_col = F.concat_ws(
        ",", F.nullif(get_row_violations(table), F.lit("")), "_found"
    )
    return joined.select(*df.columns, violations_col.alias("faults"))


def filter_referenced_parents(batch: DataFrame, table: Table, tables: Tables) -> Tables:
    """Return ``tables`` with the parents of ``table`` filtered to the rows the batch references.

    An anti join cannot broadcast the batch and would shuffle every parent table. This semi join
    can broadcast it.
    """
    filtered_parents = {}
    for field in table.references:
        parent_keys = (
            batch.select(field.name)
            .dropna()
            .toDF(*get_table_definition(field.parent).key)
        )
        filtered_parents[field.parent] = filter_by_batch_keys(
            tables[field.parent], parent_keys, *parent_keys.columns
        )
    return tables.replace(**filtered_parents)


def violations(invalid_rows: DataFrame, table: Table) -> DataFrame:
    """Explode ``faults`` into one ``table_name, kind, rule_name, row_key`` row per violation."""
    exploded = invalid_rows.select(
        row_key(table), F.expr("explode(split(faults, ',')) AS fault")
    )
    return exploded.selectExpr(
        f"'{table.name}' AS table_name",
        "substring_index(fault, ':', 1) AS kind",
        "substring_index(fault, ':', -1) AS rule_name",
        "row_key",
    )


def has_violation(*kinds: ViolationType) -> Column:
    """Return a predicate for rows whose ``faults`` contain any of the given violation types."""
    return F.expr(" OR ".join(f"contains(faults, '{kind}:')" for kind in sorted(kinds)))


def row_key(table: Table) -> Column:
    """Format the primary key as a colon-separated string, with nulls written as 'null'."""
    parts = ", ".join(f"coalesce(string({column}), 'null')" for column in table.key)
    return F.expr(f"concat_ws(':', {parts}) AS row_key")
