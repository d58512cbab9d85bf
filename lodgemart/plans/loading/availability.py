"""Batch update of listing availability from the full booking table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgemart.operators.availability import mark_booked, get_status_changes
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, open_tables


def mark_listings_booked(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write the listing table, marking listings that have a Confirmed booking as Booked.

    Every booking is treated as newly inserted. Returns each listing's status before and after.
    """
    tables = open_tables(spark, source)
    with Store(spark, out).transaction() as txn:
        txn.replace("listing", mark_booked(tables["listing"], tables["booking"]))
    return get_status_changes(tables["listing"], txn.read("listing"))
