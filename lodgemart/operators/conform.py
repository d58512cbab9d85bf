"""Conform an incoming batch to the schema of its target table."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from lodgemart.functions.parsing import parse_text, to_number
from lodgemart.model import NOW, Field, Table
from lodgemart.sources.tables import SchemaMismatch


class ConformResult(NamedTuple):
    """Successfully cast rows, and rejected rows with their original values and ``bad_fields``."""

    typed: DataFrame
    rejects: DataFrame


def get_field_default(field: Field, now: Column) -> Column:
    """Return the value for a column omitted from an insert: its declared default, or null."""
    return (now if field.default is NOW else F.lit(field.default)).cast(field.type)


def fill_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved.

    The current time is read once, in the session time zone, so every row and every later action
    on the result sees the same ``now``.
    """
    unknown_columns = [column for column in df.columns if column not in table.columns]
    if unknown_columns:
        raise SchemaMismatch(f"{table.name} has no column {', '.join(unknown_columns)}")
    now = now or df.sparkSession.sql("SELECT localtimestamp()").first()[0]
    timestamp = F.lit(now.replace(tzinfo=None).isoformat())
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    filled = df.withColumns(
        {field.name: get_field_default(field, timestamp) for field in missing_fields}
    )
    return filled.select(*table.columns)


def conform(df: DataFrame, table: Table) -> ConformResult:
    """Cast each column to its declared type, rejecting rows where any cast fails.

    Strings must match the declared formats. Numbers are rounded half away from zero and must then
    fit the target type. Sensitive columns are excluded from rejected rows.
    """
    converted = {
        field.name: _convert_column(field, table.field(field.name).type)
        for field in df.schema
    }
    cast_failures = [
        F.when(F.col(name).isNotNull() & value.isNull(), name)
        for name, value in converted.items()
    ]
    bad_fields = F.concat_ws(",", *cast_failures)
    public_columns = [column for column in df.columns if column in table.public_columns]
    return ConformResult(
        typed=df.filter(bad_fields == "").withColumns(converted),
        rejects=df.filter(bad_fields != "").select(
            *public_columns, bad_fields.alias("bad_fields")
        ),
    )


def _convert_column(field: StructField, target_type: DataType) -> Column:
    value = F.col(field.name)
    if field.dataType == target_type:
        return value
    if isinstance(field.dataType, StringType):
        return parse_text(value, target_type)
    if isinstance(target_type, NumericType):
        return to_number(value, target_type)
    return value.try_cast(target_type)
