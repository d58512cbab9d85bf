"""Export the tables as CSV for another system, with checksums to verify that no data was lost."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodgemart.model import DATE, ID, TEXT, TIMESTAMP, Field, Table
from lodgemart.operators.joins import union_all
from lodgemart.session import run_in_parallel
from lodgemart.sources.csv import write_csv
from lodgemart.sources.files import Folder
from lodgemart.sources.scratch import new_scratch_path
from lodgemart.sources.tables import Source, Tables, load_tables, open_tables

log = logging.getLogger(__name__)


def export_import_csv(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export each table to ``<out>/<version>/<table>.csv``, read it back and return its checksums.

    Each run uses the next version number, so it never collides with an interrupted or earlier
    run. All rows are preserved, including duplicates, so the result equals ``column_checksums``
    of the source. The export contains every column, including the users' passwords.
    """
    tables = open_tables(spark, source)
    export_root = Folder(spark, out or new_scratch_path(spark, "export"))
    versions = [int(name) for name in export_root.children("") if name.isdecimal()]
    export_path = export_root.path(f"{max(versions, default=0) + 1:06d}")
    export_dfs = {
        name: tables[name].select(*t.columns) for name, t in tables.declared.items()
    }
    write_tasks = [
        partial(write_csv, df, f"{export_path}/{name}.csv")
        for name, df in export_dfs.items()
    ]
    run_in_parallel(spark, write_tasks)
    log.info("exported the tables to %s", export_path)
    return column_checksums(load_tables(spark, export_path, "csv", tables.admin_table))


def column_checksums(tables: Tables) -> DataFrame:
    """Return the row count, null count and exact sum of non-null values per table and column.

    Numbers are summed by value, strings by length, dates as days since the Unix epoch and
    timestamps as microseconds since the Unix epoch.
    """
    return union_all(
        _table_checksums(tables[name], table) for name, table in tables.declared.items()
    )


def _table_checksums(df: DataFrame, table: Table) -> DataFrame:
    stack_args = ", ".join(
        f"'{field.name}', count(*), count(*) - count({field.name}),"
        f" coalesce(sum({checksum_expression(field)}), 0)::decimal(38,6)"
        for field in table.fields
    )
    aliases = "column_name, row_count, null_count, value_sum"
    stacked_df = df.selectExpr(
        f"stack({len(table.fields)}, {stack_args}) AS ({aliases})"
    )
    return stacked_df.selectExpr(f"'{table.name}' AS table_name", "*")


def checksum_expression(field: Field) -> str:
    """Return the SQL expression that is summed to compute a column's checksum."""
    if field.type == TEXT:
        return f"length({field.name})"
    if field.type == DATE:
        return f"unix_date({field.name})"
    if field.type == TIMESTAMP:
        return f"({field.name} - TIMESTAMP_NTZ '1970-01-01')::decimal(19,6) * 1000000"
    # Cast IDs to decimal because their sum would overflow a bigint.
    return f"{field.name}::decimal(20,0)" if field.type == ID else field.name
