"""Amenity price premiums and frequent amenity itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.filters import is_available, has_positive_price, all_not_null
from lodgemart.operators.dimensions import (
    LOCATION_COLUMNS,
    get_amenity_names,
    join_property,
)
from lodgemart.operators.itemsets import frequent_itemsets
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join
from lodgemart.operators.ranking import exact_median
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables


def amenity_price_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean ratio of price to city median for listings with and without each amenity.

    Normalising by the median avoids inflating the premium of amenities common in expensive cities.
    """
    tables = open_tables(spark, source)
    priced_listings = tables["listing"].filter(has_positive_price())
    listings = join_property(
        tables,
        priced_listings,
        *LOCATION_COLUMNS,
        where=all_not_null(*LOCATION_COLUMNS),
    )
    medians = exact_median(listings, LOCATION_COLUMNS, "price_per_night")
    # The "without" sum is the total minus the "with" sum. Decimals keep this exact despite outliers.
    ratio_expr = "(double(price_per_night) / double(median))::decimal(30,18) AS ratio"
    price_ratios = checkpointed(
        null_safe_lookup_join(listings, medians, LOCATION_COLUMNS).selectExpr(
            "listing_id", ratio_expr
        )
    )
    aggregates = [F.count("*").alias("listing_count"), F.sum("ratio").alias("ratios")]
    sum_without_expr = "double(market.ratios::decimal(37,18) - ratios::decimal(37,18))"
    return (
        get_amenity_names(tables)
        .distinct()
        .join(price_ratios, "listing_id")
        .groupBy("amenity_name")
        .agg(*aggregates)
        .withColumn("market", price_ratios.select(F.struct(*aggregates)).scalar())
        .selectExpr(
            "amenity_name",
            "listing_count",
            "double(ratios) / listing_count AS mean_with",
            f"try_divide({sum_without_expr}, market.listing_count - listing_count) AS mean_without",
        )
    )


def frequent_amenity_bundles(
    spark: SparkSession, source: Source, min_percent: int = 3, min_listings: int = 5
) -> DataFrame:
    """Find all frequent itemsets of two or more amenities among Available listings.

    Minimum support is ``min_percent`` of all Available listings, and at least ``min_listings``.
    """
    tables = open_tables(spark, source)
    available = tables.once("listing", "listing_id", where=is_available())
    listing_amenities = lookup_join(
        get_amenity_names(tables), available, "listing_id", "left_semi"
    )
    baskets = listing_amenities.groupBy("listing_id").agg(
        F.collect_set("amenity_name").alias("items")
    )
    min_support = max(min_listings, -(-available.count() * min_percent // 100))
    bundles = frequent_itemsets(baskets.toDF("id", "items"), min_support)
    return bundles.filter(F.size("items") > 1).selectExpr(
        "array_join(items, '|') AS bundle",
        "size(items) AS bundle_size",
        "count AS listing_count",
    )
