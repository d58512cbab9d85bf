"""Parse raw statement feed lines into typed rows of their target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.model import ID, STATEMENT_FEED, Table
from lodgemart.plans.feed.lines import is_operation, parse_payloads, with_defaults
from lodgemart.sources.tables import Tables


def read_insert_lines(tables: Tables, table: Table) -> DataFrame:
    """Read a table's deduplicated insert lines, omitting the ID columns of other tables."""
    id_columns = [field.name for field in table.fields if field.type == ID]
    columns = [
        "statement_id",
        "sent_at",
        "operation",
        "table_name",
        *id_columns,
        "payload",
    ]
    is_insert = is_operation("insert") & (F.col("table_name") == table.name)
    return tables.once(STATEMENT_FEED.name, *columns, where=is_insert)


def parse_inserts(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the non-ID columns, apply defaults, and add ``malformed`` and ``bad_fields``."""
    payload_fields = [field for field in table.fields if field.type != ID]
    return with_defaults(parse_payloads(lines, payload_fields), payload_fields).drop(
        "fields"
    )
