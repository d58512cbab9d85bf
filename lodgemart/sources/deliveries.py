"""Read the next delivery, which arrives as two combined datasets with rows for all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.model import NEXT_LOGS, NEXT_SNAPSHOTS, TABLES
from lodgemart.sources.tables import Tables


def read_next_delivery(tables: Tables) -> Tables:
    """Split ``next_snapshots`` and ``next_logs`` into tables by ``table_name``.

    Drops rows whose first key column is null and keeps the latest row per key by ``row_seq``.
    """

    def read_table(name: str) -> DataFrame:
        table = TABLES[name]
        delivery_df = tables[(NEXT_LOGS if table.log else NEXT_SNAPSHOTS).name]
        table_df = delivery_df.filter(
            f"table_name = '{name}' AND {table.key[0]} IS NOT NULL"
        )
        latest_row = F.max_by(F.struct(*table.columns), "row_seq").alias("last")
        return table_df.groupBy(*table.key).agg(latest_row).select("last.*")

    return Tables(read_table, with_copies=())
