"""The read model for browsing: each Available listing with its location, host and rating."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.calendar import start_of_day
from lodgemart.functions.filters import is_available, has_valid_rating
from lodgemart.model import RELATIONS
from lodgemart.operators.availability import get_confirmed_listing_ids
from lodgemart.operators.dimensions import (
    listing_ratings,
    mean_rating,
    aggregate_ratings,
    get_user_names_by_role,
    join_property,
)
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, Tables, open_tables

VIEW = "active_listings_with_ratings"


def active_listings(tables: Tables) -> DataFrame:
    """Return Available listings that have a matching property, host and user."""
    available_listings = tables["listing"].filter(is_available())
    listings_with_property = join_property(
        tables, available_listings, "host_id", "title", "city", "country"
    )
    return lookup_join(
        listings_with_property, get_user_names_by_role(tables, "host"), "host_id"
    ).select(
        "listing_id",
        "title",
        "city",
        "country",
        "price_per_night",
        "max_guests",
        "host_name",
    )


def rated_active_listings(tables: Tables) -> DataFrame:
    """Build the read model, including ``rating_sum`` so incremental merges stay exact."""
    listings = active_listings(tables)
    return listings.join(listing_ratings(tables), "listing_id", "left").select(
        *listings.columns,
        mean_rating(),
        coalesce_zero("review_count").alias("review_count"),
        coalesce_zero("rating_sum").alias("rating_sum"),
    )


def active_listings_with_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return Available listings with their location, host and rating.

    Also registers a temp view of the same name. An unreviewed listing has a null rating and a
    review count of 0.
    """
    model = rated_active_listings(open_tables(spark, source)).drop("rating_sum")
    model.createOrReplaceTempView(VIEW)
    return model


def create_views(spark: SparkSession, source: Source) -> None:
    """Register deduplicated temp views for every table, the admins and the read model."""
    tables = open_tables(spark, source)
    for name in RELATIONS:
        tables.by_key(name).createOrReplaceTempView(name)
    active_listings_with_ratings(spark, tables)


def write_read_model(tables: Tables, store: Store) -> None:
    """Fully rebuild the stored read model and record the processed review IDs."""
    processed_review_ids = tables.once("review", "review_id", where=has_valid_rating())
    with store.transaction() as txn:
        txn.replace_all(
            {
                VIEW: rated_active_listings(tables),
                "counted_reviews": processed_review_ids,
            }
        )
        txn.keep_copy(VIEW, "model_as_built")


def merge_into_read_model(
    store: Store, reviews: DataFrame, new_bookings: DataFrame
) -> None:
    """Merge reviews into the stored model and delete listings that ``new_bookings`` mark Booked.

    Only affected rows are written. Previously processed reviews are skipped, so the merge is
    idempotent and batches may overlap or be replayed.
    """
    with store.transaction() as txn:
        valid_reviews = (
            reviews.filter(has_valid_rating())
            .select("review_id", "listing_id", "rating")
            .distinct()
        )
        processed_review_ids = txn.read_matching(
            "counted_reviews", reviews, "review_id"
        )
        new_reviews = txn.stage(
            valid_reviews.join(processed_review_ids, "review_id", "left_anti")
        )
        rating_deltas = aggregate_ratings(new_reviews).toDF(
            "listing_id", "more_reviews", "more_rating"
        )
        booked_listings = get_confirmed_listing_ids(new_bookings).withColumn(
            "booked", F.lit(True)
        )
        updated_totals = {
            "review_count": F.col("review_count") + coalesce_zero("more_reviews"),
            "rating_sum": F.col("rating_sum") + coalesce_zero("more_rating"),
        }
        affected_listings = (
            txn.read(VIEW)
            .join(
                txn.stage(rating_deltas.join(booked_listings, "listing_id", "full")),
                "listing_id",
            )
            .withColumns(updated_totals)
            .withColumn("avg_rating", mean_rating())
        )
        txn.together(
            lambda: txn.upsert(
                VIEW, affected_listings, ["listing_id"], remove=F.col("booked")
            ),
            lambda: txn.append("counted_reviews", new_reviews.select("review_id")),
        )


def refresh_listing_read_model(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    since: date = date(2025, 12, 1),
) -> DataFrame:
    """Incrementally refresh the stored read model with unprocessed reviews and new bookings.

    Bookings made on or after ``since`` are new. Late-arriving reviews are merged regardless of
    date. If ``out`` has no model yet, one is bootstrapped from reviews with an earlier or null
    date. Returns each listing in the initial build with its outcome: removed, updated or kept.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out)
    is_new = F.col("review_date") >= start_of_day(since)
    if VIEW not in store.snapshot():
        initial_reviews = tables["review"].filter(
            ~is_new | F.col("review_date").isNull()
        )
        write_read_model(tables.replace(review=initial_reviews), store)
    new_bookings = tables["booking"].filter(
        F.col("booking_date") >= start_of_day(since)
    )
    merge_into_read_model(store, tables["review"], new_bookings)

    snapshot = store.snapshot()
    initial_model = snapshot.read("model_as_built")
    outcome = (
        F.when(F.col("review_count").isNull(), "removed")
        .when(F.col("review_count") > F.col("first_count"), "updated")
        .otherwise("kept")
    )
    return (
        initial_model.select("listing_id", F.col("review_count").alias("first_count"))
        .join(snapshot.read(VIEW), "listing_id", "left")
        .select("listing_id", outcome.alias("outcome"), "review_count", "avg_rating")
    )
