"""Lay out the most queried tables for partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.filters import all_not_null
from lodgemart.model import AVAILABILITY_STATUSES, TABLES
from lodgemart.operators.tallies import tally
from lodgemart.sources.store import Snapshot, Store, Transaction
from lodgemart.sources.tables import Source, open_tables

UNLISTED_STATUS = "Other"


@dataclass(frozen=True)
class TableLayout:
    """The physical file layout that supports a table's access paths.

    ``folders`` maps derived partition columns to their SQL expressions. They are derived because
    a partition path cannot represent every value: an empty string becomes null, for example. Files
    cover disjoint ranges of ``sort_by``, so min/max statistics let a read skip most of them. A file
    has only one sort order, so the columns in ``bloom_filters`` get a filter per row group instead.
    """

    sort_by: tuple[str, ...]
    folders: Mapping[str, str] = field(default_factory=dict)
    bloom_filters: tuple[str, ...] = ()


LAYOUTS = {
    "property": TableLayout(sort_by=("city", "host_id"), bloom_filters=("host_id",)),
    "listing": TableLayout(
        folders={
            "status_folder": f"if(availability_status IN {AVAILABILITY_STATUSES},"
            f" availability_status, '{UNLISTED_STATUS}')"
        },
        sort_by=("property_id",),
    ),
    "booking": TableLayout(
        folders={"stay_year": "year(check_in_date)"},
        sort_by=("check_in_date", "check_out_date"),
        bloom_filters=("guest_id", "listing_id"),
    ),
    "payment": TableLayout(sort_by=("booking_id",)),
    "review": TableLayout(sort_by=("listing_id",)),
}

# The columns of each declared access path, keyed by (table name, path name).
ACCESS_PATHS = {
    ("property", "host_id"): ["host_id"],
    ("property", "city"): ["city"],
    ("listing", "property_id"): ["property_id"],
    ("listing", "availability_status"): ["availability_status"],
    ("booking", "guest_id"): ["guest_id"],
    ("booking", "listing_id"): ["listing_id"],
    ("booking", "stay_dates"): ["check_in_date", "check_out_date"],
    ("payment", "booking_id"): ["booking_id"],
    ("review", "listing_id"): ["listing_id"],
}


def write_table_layout(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write five tables optimized for their nine access paths, and return key statistics per path.

    The statistics are computed on the written tables. They show each path's selectivity and the
    row count of its hottest key. Review them before changing a layout.
    """
    tables = open_tables(spark, source)
    with Store(spark, out).transaction() as txn:
        txn.together(
            *(partial(write_laid_out, txn, n, tables.once(n)) for n in LAYOUTS)
        )

    rows_per_key = {
        f"{name}.{path}": txn.read(name)
        .groupBy(*columns)
        .count()
        .select("count", F.when(all_not_null(*columns), F.col("count")).alias("keyed"))
        for (name, path), columns in ACCESS_PATHS.items()
    }
    metrics = {
        "row_count": coalesce_zero(F.sum("count")),
        "keyed_rows": coalesce_zero(F.sum("keyed")),
        "distinct_keys": F.count("keyed"),
        "largest_key_rows": coalesce_zero(F.max("keyed")),
    }
    return tally(rows_per_key, "path", **metrics).select(
        F.substring_index("path", ".", 1).alias("table_name"),
        F.substring_index("path", ".", -1).alias("access_path"),
        *metrics,
    )


def write_laid_out(store: Transaction, name: str, rows: DataFrame) -> None:
    """Overwrite a table using its layout. Sorting by primary key last lets a hot value span files."""
    layout = LAYOUTS[name]
    sort_columns = [*layout.folders, *layout.sort_by, *TABLES[name].key]
    df = rows.withColumns(
        {column: F.expr(sql) for column, sql in layout.folders.items()}
    )
    options = {
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in layout.bloom_filters
    }
    options["parquet.bloom.filter.adaptive.enabled"] = "true"
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    store.replace(name, sorted_df, list(layout.folders), options)


def read_listings_by_status(store: Snapshot, status: str) -> DataFrame:
    """Read the listings with the given status, scanning only the matching partition."""
    partition_value = status if status in AVAILABILITY_STATUSES else UNLISTED_STATUS
    pruned_df = store.read("listing").filter(F.col("status_folder") == partition_value)
    return pruned_df.filter(F.col("availability_status") == status).drop(
        "status_folder"
    )


def read_bookings_by_check_in(
    store: Snapshot, start_date: date, end_date: date
) -> DataFrame:
    """Read the bookings that check in within the inclusive date range, pruning partitions by year."""
    pruned_df = store.read("booking").filter(
        F.col("stay_year").between(start_date.year, end_date.year)
    )
    return pruned_df.filter(F.col("check_in_date").between(start_date, end_date)).drop(
        "stay_year"
    )
