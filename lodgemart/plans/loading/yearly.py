"""Store bookings as a plain, append-only Parquet table partitioned by check-in year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import start_of_day
from lodgemart.model import BOOKING
from lodgemart.sources.files import Folder
from lodgemart.sources.scratch import new_scratch_path
from lodgemart.sources.tables import Source, open_tables


def read_yearly_bookings(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored bookings. Filtering on ``stay_year`` enables partition pruning."""
    return spark.read.schema(BOOKING.schema.add("stay_year", "integer")).parquet(path)


def append_yearly_bookings(bookings_df: DataFrame, path: str) -> None:
    """Append the bookings that are not stored yet, reading and writing only affected partitions.

    Existing files are never modified, and a retry after a failure appends only the missing rows.
    """
    spark = bookings_df.sparkSession
    with_year_df = bookings_df.withColumn("stay_year", F.year("check_in_date"))
    new_df = with_year_df.distinct()
    if Folder(spark, path).exists(""):
        years = [
            row.stay_year
            for row in with_year_df.select("stay_year").distinct().collect()
        ]
        partition_filter = F.col("stay_year").isin(years) | (
            F.isnull("stay_year") & F.lit(None in years)
        )
        new_df = new_df.join(
            read_yearly_bookings(spark, path).filter(partition_filter),
            "booking_id",
            "left_anti",
        )
    # Rebalance so that a small year is written to one file and a large one is split across tasks.
    new_df.hint("rebalance", "stay_year").write.partitionBy("stay_year").parquet(
        path, mode="append"
    )


def partition_bookings_by_year(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    since: date = date(2025, 12, 1),
) -> DataFrame:
    """Write the bookings made before ``since``, partitioned by check-in year, then append the rest.

    Returns the totals for each stored year and the number of bookings added by the second step.
    """
    bookings_df = open_tables(spark, source)["booking"]
    path = out or new_scratch_path(spark, "bookings-by-year")
    is_recent = F.col("booking_date") >= start_of_day(since)
    append_yearly_bookings(
        bookings_df.filter(~is_recent | F.isnull("booking_date")), path
    )
    append_yearly_bookings(bookings_df.filter(is_recent), path)
    return (
        read_yearly_bookings(spark, path)
        .groupBy("stay_year")
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_recent).alias("added"),
            F.sum("total_amount").alias("total_amount"),
            F.min("check_in_date").alias("first_check_in"),
            F.max("check_in_date").alias("last_check_in"),
        )
    )
