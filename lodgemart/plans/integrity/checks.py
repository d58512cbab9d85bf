"""Integrity checks, one per constraint type.

Each returns ``table_name, rule_name, row_key`` per violation and no rows for valid tables. Results
never include the invalid value, so they are safe to share. Duplicate rows are reported once,
except in the primary key check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.filters import all_not_null
from lodgemart.model import ADMIN, USERS, Table
from lodgemart.operators.joins import union_all
from lodgemart.operators.ranking import explode_sequence
from lodgemart.operators.rules import (
    ROW_VIOLATION_TYPES,
    ViolationType,
    find_rule_violations,
    has_rules,
    find_foreign_key_violations,
    get_row_violations,
    row_key,
    violations,
)
from lodgemart.plans.statements.lines import read_insert_lines, parse_inserts
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, Tables, open_tables

VALUE_VIOLATION_KINDS = ROW_VIOLATION_TYPES - {ViolationType.NULL_KEY}


def find_violations(tables: Tables, *violation_types: ViolationType) -> DataFrame:
    """Return ``table_name, kind, rule_name, row_key`` per violation of the given types in any table."""
    table_violations = (
        violations(
            union_all(
                find_rule_violations(tables[name], table, tables, violation_types)
            ),
            table,
        )
        for name, table in tables.declared.items()
        if has_rules(table, violation_types)
    )
    return union_all(table_violations).distinct()


def _check(
    spark: SparkSession, source: Source, violation_type: ViolationType
) -> DataFrame:
    return find_violations(open_tables(spark, source), violation_type).drop("kind")


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required non-key columns. Empty strings do not count as null."""
    return _check(spark, source, ViolationType.MISSING)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find all rows that share a value in a unique column. Nulls are ignored."""
    return _check(spark, source, ViolationType.CLASHING)


def check_enums(spark: SparkSession, source: Source) -> DataFrame:
    """Find values outside their column's allowed set, such as a status in the wrong case."""
    return _check(spark, source, ViolationType.UNLISTED)


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find numbers outside their column's bounds, such as a negative amount or a rating of 6."""
    return _check(spark, source, ViolationType.OUT_OF_RANGE)


def check_stay_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings whose check-out is not after their check-in."""
    return _check(spark, source, ViolationType.INCONSISTENT)


def check_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings over their column's maximum length in code points, ignoring trailing spaces."""
    return _check(spark, source, ViolationType.TOO_LONG)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys with no parent row. A parent with violations of its own still matches."""
    return _check(spark, source, ViolationType.ORPHAN)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find every row with a null or duplicate primary key, including exact duplicate rows."""
    tables = open_tables(spark, source)
    return _find_primary_key_violations(tables, tables.declared.values())


def check_admin_table(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the admin table as if every insert in the statement feed were accepted.

    Checks the primary key, the foreign key to users, the access level and the role length. A user
    on any insert line counts as existing. Lines that fail type conversion are skipped. Every
    invalid row is reported, so the result may contain duplicates.
    """
    tables = open_tables(spark, source)
    inserted = parse_inserts(read_insert_lines(tables, ADMIN), ADMIN).filter(
        "bad_fields = ''"
    )
    admins = tables[ADMIN.name].unionByName(inserted.select(*ADMIN.columns))
    user_ids = tables.keys(USERS.name).union(
        read_insert_lines(tables, USERS).select("user_id")
    )
    row_counts = checkpointed(admins.groupBy(*ADMIN.columns).count())
    check_results = [
        row_counts.select(
            "user_id",
            "count",
            get_row_violations(ADMIN, VALUE_VIOLATION_KINDS).alias("faults"),
        ),
        *find_foreign_key_violations(
            row_counts, ADMIN, Tables.of({USERS.name: user_ids}), ["user_id", "count"]
        ),
    ]
    invalid_rows = explode_sequence(
        union_all(check_results).filter("faults != ''"), "count", "occurrence"
    )
    key_violations = _find_primary_key_violations(
        Tables.of({ADMIN.name: admins}), [ADMIN]
    )
    return violations(invalid_rows, ADMIN).drop("kind").union(key_violations)


def _find_primary_key_violations(
    tables: Tables, table_definitions: Iterable[Table]
) -> DataFrame:
    invalid_keys = union_all(
        _find_invalid_keys(tables[table.name], table) for table in table_definitions
    )
    return explode_sequence(invalid_keys, "count", "occurrence").drop(
        "count", "occurrence"
    )


def _find_invalid_keys(df: DataFrame, table: Table) -> DataFrame:
    key_not_null = all_not_null(*table.key)
    return (
        df.groupBy(*table.key)
        .count()
        .filter(~key_not_null | (F.col("count") > 1))
        .select(
            F.lit(table.name).alias("table_name"),
            F.when(key_not_null, "repeated_key")
            .otherwise("null_key")
            .alias("rule_name"),
            row_key(table),
            "count",
        )
    )
