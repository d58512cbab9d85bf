"""Split all tables into self-contained country extracts, so each market can be processed alone."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.functions.filters import all_not_null
from lodgemart.model import ADMIN, BOOKING, LISTING, PROPERTY, TABLES, USERS, Table
from lodgemart.operators.joins import lookup_join, union_all
from lodgemart.plans.loading.marketplace import group_by_dependency_level
from lodgemart.session import shuffle_partitions
from lodgemart.sources.store import Snapshot, Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

# The foreign key that determines the country of each table's rows, in dependency order.
OWNER_KEY_COLUMNS = {
    "listing": "property_id",
    "listing_amenity": "listing_id",
    "booking": "listing_id",
    "payment": "booking_id",
    "review": "booking_id",
    "cancellation": "booking_id",
}


def split_marketplace_by_country(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write one extract per country: its properties, their descendants and all referenced rows.

    A row included only because it is referenced pulls in its parents but not its children, so every
    foreign key that resolves in the source resolves in the extract. A null country gets its own
    extract. Use ``read_extract`` to read one. Returns the row count and key sum per country and table.
    """
    tables = open_tables(spark, source)
    with Store(spark, out).transaction() as split:
        properties_df = tables[PROPERTY.name].withColumn(
            "extract", _folder_name(F.col("country"))
        )
        owners = _assign_keys_to_extracts(split, tables, properties_df)
        # A booking belongs to only one extract, so the written bookings determine their children's.
        _write_extract_table(split, tables, BOOKING, owners)
        owners[BOOKING.name] = split.read(BOOKING.name).select(*BOOKING.key, "extract")
        other_tables = {
            name: table for name, table in TABLES.items() if table is not BOOKING
        }
        for level in reversed(list(group_by_dependency_level(other_tables))):
            split.together(
                *(
                    partial(_write_extract_table, split, tables, table, owners)
                    for table in level
                )
            )
        split.replace("extracts", properties_df.select("extract", "country").distinct())
    keys_df = union_all(
        split.read(name).selectExpr(
            "extract", f"'{name}' AS table_name", f"{table.key[0]} AS key"
        )
        for name, table in TABLES.items()
    )
    aggregations = [
        F.count("*").alias("row_count"),
        F.expr("sum(key::decimal(28,0)) AS key_sum"),
    ]
    totals_df = keys_df.groupBy("extract", "table_name").agg(*aggregations)
    country_totals_df = totals_df.join(split.read("extracts"), "extract")
    return country_totals_df.select("country", "table_name", "row_count", "key_sum")


def read_extract(extracts: Snapshot, country: str | None) -> Tables:
    """Read one country's tables, scanning only its partitions. Any job can use them as a source."""
    in_extract = F.col("extract") == _folder_name(F.lit(country).cast("string"))
    return Tables(
        lambda name: extracts.read(name).filter(in_extract).drop("extract"),
        with_copies=(),
    )


def _folder_name(country: Column) -> Column:
    """Build a readable partition name, unique per country even on case-insensitive file systems."""
    prefix = F.regexp_replace(F.left(country, F.lit(24)), "[^A-Za-z0-9]", "_")
    partition_name = F.concat(
        prefix, F.lit("-"), F.left(F.sha2(country, 256), F.lit(24))
    )
    return F.coalesce(partition_name, F.lit("unknown"))


def _assign_keys_to_extracts(
    split: Transaction, tables: Tables, properties_df: DataFrame
) -> dict[str, DataFrame]:
    """Map each property key and listing key to the ``extract`` it belongs to."""
    property_keys_df = split.stage(properties_df.select(*PROPERTY.key, "extract"))
    listings_df = lookup_join(
        tables.once(LISTING.name), property_keys_df, OWNER_KEY_COLUMNS[LISTING.name]
    )
    listings_df = split.stage(listings_df.select(*LISTING.key, "extract"))
    return {PROPERTY.name: property_keys_df, LISTING.name: listings_df}


def _assign_rows_to_extracts(
    tables: Tables, log_table: Table, owners: dict[str, DataFrame]
) -> DataFrame:
    """Deduplicate a log table and tag each row with its parent's ``extract``.

    Duplicates share a join key, so deduplication reuses the join's shuffle and sort. Spark cannot
    split the skewed partitions of such a join, so rows with skewed keys are handled separately:
    they are deduplicated map-side and stay distributed across all tasks.
    """
    df = tables[log_table.name]
    join_key = OWNER_KEY_COLUMNS[log_table.name]
    parents_df = owners[log_table.field(join_key).parent]
    if log_table.name not in tables.with_copies:
        return lookup_join(df, parents_df, join_key)
    is_skewed = F.col(join_key).isin(_find_skewed_ids(df, join_key))
    skewed_df = lookup_join(
        tables.once(log_table.name, where=is_skewed),
        parents_df.filter(is_skewed),
        join_key,
    )
    non_skewed_df = _deduplicate_by_sorting(df.filter(~is_skewed), join_key).join(
        parents_df, join_key
    )
    return union_all([skewed_df, non_skewed_df])


def _find_skewed_ids(df: DataFrame, column: str) -> list[int]:
    """Return the IDs that exceed one partition's share of rows (always fewer IDs than partitions)."""
    num_partitions = shuffle_partitions(df.sparkSession)
    counts_df = df.filter(all_not_null(column)).rollup(column).count()
    top_counts = dict(counts_df.orderBy(F.desc("count"), column).take(num_partitions))
    total = top_counts.pop(None, 0)
    return [
        value for value, count in top_counts.items() if count * num_partitions > total
    ]


def _deduplicate_by_sorting(df: DataFrame, join_key: str) -> DataFrame:
    """Deduplicate rows with a non-null ``join_key``, partitioned and sorted for a join on it."""
    window = Window.partitionBy(join_key, *df.drop(join_key).columns).orderBy(join_key)
    partitioned_df = df.filter(all_not_null(join_key)).repartition(join_key)
    numbered_df = partitioned_df.withColumn("_copy", F.row_number().over(window))
    return numbered_df.filter("_copy = 1").drop("_copy")


def _write_extract_table(
    split: Transaction, tables: Tables, table: Table, owners: dict[str, DataFrame]
) -> None:
    """Write a table. Only snapshot tables span extracts and must be written after their children."""
    if table.log:
        df = _assign_rows_to_extracts(tables, table, owners)
    else:
        owned_key_dfs = [owners[table.name]] if table.name in owners else []
        keys_df = union_all(
            [*owned_key_dfs, *_get_referenced_keys(split, tables, table)]
        ).distinct()
        df = tables[table.name].join(keys_df, table.key)
    # Rebalance so that a small country is written to one file and a large one to many.
    rebalanced_df = df.select(*table.columns, "extract").hint("rebalance", "extract")
    split.replace(table.name, rebalanced_df, partition_by=["extract"])


def _get_referenced_keys(
    split: Transaction, tables: Tables, parent: Table
) -> list[DataFrame]:
    """Return the keys that each extract references, as one DataFrame per foreign key to ``parent``.

    A log table's owner key is skipped because it only references rows the extract already owns.
    """
    key_dfs = [
        split.read(child.name)
        .select("extract", field.name)
        .dropna()
        .toDF("extract", *parent.key)
        for child in TABLES.values()
        for field in child.references
        if field.parent == parent.name
        and not (child.log and field.name == OWNER_KEY_COLUMNS[child.name])
    ]
    if parent is USERS:
        approvers_df = union_all(_get_referenced_keys(split, tables, ADMIN)).distinct()
        key_dfs.append(approvers_df.join(tables[ADMIN.name], ADMIN.key, "left_semi"))
    return key_dfs
