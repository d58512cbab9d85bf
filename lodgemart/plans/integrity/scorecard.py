"""All integrity checks in one job, summarised per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.model import Table
from lodgemart.operators.rules import ALL_VIOLATION_TYPES, ViolationType
from lodgemart.operators.tallies import row_count_metric, tally
from lodgemart.plans.integrity.checks import find_violations
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, open_tables, verify_schemas

SCORECARD_COLUMNS = {
    "missing_rows": (ViolationType.NULL_KEY, ViolationType.MISSING),
    "unlisted_rows": (ViolationType.UNLISTED,),
    "out_of_range_rows": (ViolationType.OUT_OF_RANGE, ViolationType.INCONSISTENT),
    "too_long_rows": (ViolationType.TOO_LONG,),
    "clashing_rows": (ViolationType.CLASHING,),
    "orphan_rows": (ViolationType.ORPHAN,),
    "faulty_rows": tuple(ViolationType),
}


def integrity_scorecard(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Audit all tables against every declared rule and count invalid rows by table and violation type.

    Fails fast if an input does not match its declared schema. Every violation is written to the
    ``violations`` table. Foreign keys are checked against raw parents, so violations do not cascade.
    """
    tables = open_tables(spark, source)
    verify_schemas(spark, source, tables.declared)
    with Store(spark, out).transaction() as txn:
        txn.replace("violations", find_violations(tables, *ALL_VIOLATION_TYPES))

    violation_flags = [
        F.bool_or(F.col("kind").isin(*map(str, violation_types))).alias(column)
        for column, violation_types in SCORECARD_COLUMNS.items()
    ]
    return tally(
        {
            name: _count_duplicates(tables[name], table)
            for name, table in tables.declared.items()
        },
        "table_name",
        txn.read("violations").groupBy("table_name", "row_key").agg(*violation_flags),
        row_count=row_count_metric(),
        repeats=coalesce_zero(F.sum("surplus")),
        **{column: F.count_if(column) for column in SCORECARD_COLUMNS},
    )


def _count_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Return the number of extra copies of each distinct row as ``surplus``."""
    if not table.log:
        return df.selectExpr("0L AS surplus")
    return df.groupBy(*table.key).count().selectExpr("count - 1 AS surplus")
