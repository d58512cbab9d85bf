"""Listing discovery: search results, top-rated listings per city and similar listings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.filters import (
    is_available,
    has_positive_price,
    is_stay,
    all_not_null,
)
from lodgemart.operators.dimensions import (
    LOCATION_COLUMNS,
    get_amenity_names,
    get_amenity_sets,
    listing_ratings,
    mean_rating,
    get_property_by_listing,
    join_property,
)
from lodgemart.operators.ranking import top_per_group
from lodgemart.operators.similarity import SetSimilaritySearch
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables


def listing_search(
    spark: SparkSession,
    source: Source,
    check_in: date = date(2026, 1, 9),
    check_out: date = date(2026, 1, 12),
    guests: int = 2,
    amenities: Sequence[str] = ("Wireless network", "Cooktop"),
    page_size: int = 20,
) -> DataFrame:
    """Return the first page of search results for every city, cheapest first.

    A match is Available and has a positive price, enough capacity, all requested amenities and no
    overlapping stay. ``city_matches`` counts all matches in the city, not just those on the page.
    """
    tables = open_tables(spark, source)
    has_capacity = F.col("max_guests") >= guests
    listings = tables["listing"].filter(
        is_available() & has_positive_price() & has_capacity
    )
    if amenities:
        requested_amenities = get_amenity_names(tables).filter(
            F.col("amenity_name").isin(*amenities)
        )
        amenity_flags = [F.bool_or(F.col("amenity_name") == name) for name in amenities]
        amenity_matches = requested_amenities.groupBy("listing_id").agg(
            reduce(and_, amenity_flags).alias("has_all")
        )
        listings = listings.join(
            amenity_matches.filter("has_all"), "listing_id", "left_semi"
        )
    overlaps_dates = (F.col("check_in_date") < check_out) & (
        F.col("check_out_date") > check_in
    )
    occupied = (
        tables["booking"]
        .filter(is_stay() & overlaps_dates)
        .select("listing_id")
        .distinct()
    )
    vacant = listings.join(occupied, "listing_id", "left_anti")
    with_location = join_property(
        tables, vacant, *LOCATION_COLUMNS, where=all_not_null(*LOCATION_COLUMNS)
    )
    matches = checkpointed(
        with_location.select("listing_id", *LOCATION_COLUMNS, "price_per_night")
    )
    page = top_per_group(
        matches,
        LOCATION_COLUMNS,
        ["price_per_night", "listing_id"],
        page_size,
        "city_rank",
    )
    totals = matches.groupBy(*LOCATION_COLUMNS).agg(F.count("*").alias("city_matches"))
    return page.join(totals, LOCATION_COLUMNS).select(*page.columns, "city_matches")


def top_listings_per_city(
    spark: SparkSession, source: Source, min_reviews: int = 2, k: int = 5
) -> DataFrame:
    """Return the ``k`` top-rated listings per city, breaking ties by most reviews, then lowest id."""
    tables = open_tables(spark, source)
    rated_listings = (
        listing_ratings(tables)
        .filter(F.col("review_count") >= min_reviews)
        .join(get_property_by_listing(tables, *LOCATION_COLUMNS), "listing_id")
        .withColumn("avg_rating", mean_rating())
    )
    sort_keys = [F.desc("avg_rating"), F.desc("review_count"), "listing_id"]
    return top_per_group(
        rated_listings, LOCATION_COLUMNS, sort_keys, k, "city_rank"
    ).select("listing_id", *LOCATION_COLUMNS, "city_rank", "avg_rating", "review_count")


def similar_listings(
    spark: SparkSession, source: Source, k: int = 5, min_similarity: float = 0.4
) -> DataFrame:
    """For each Available listing, find up to ``k`` similar listings of other properties in its city.

    The score is the exact Jaccard similarity of the amenity sets. Candidates are generated from
    signatures, so in a large city the top ``k`` may be approximate.
    """
    tables = open_tables(spark, source)
    available = tables["listing"].filter(is_available())
    amenity_sets = (
        join_property(
            tables, available, *LOCATION_COLUMNS, where=all_not_null(*LOCATION_COLUMNS)
        )
        .join(get_amenity_sets(tables), "listing_id")
        .select("listing_id", "property_id", F.struct(*LOCATION_COLUMNS), "amenity_ids")
        .toDF("id", "owner", "group", "items")
    )
    matches = SetSimilaritySearch(k, min_similarity).find(checkpointed(amenity_sets))
    return matches.toDF("listing_id", "similar_listing_id", "similarity")
