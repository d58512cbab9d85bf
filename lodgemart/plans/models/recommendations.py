"""Listing recommendations using item-based collaborative filtering on booking history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import start_of_day
from lodgemart.functions.filters import is_available, has_revenue_status, all_not_null
from lodgemart.operators.joins import (
    flag_matches,
    lookup_join,
    null_safe_lookup_join,
    union_all,
)
from lodgemart.operators.ranking import explode_sequence, top_per_group
from lodgemart.operators.scans import group_sum, ordered_scan, row_number
from lodgemart.session import shuffle_partitions
from lodgemart.sources.scratch import staged
from lodgemart.sources.tables import Source, open_tables

# Guests with more listings than this are heavy hitters, flagged as ``desk``. Their pairs are
# counted without being materialised, since a million listings would produce a trillion pairs.
# The threshold only affects how the work is split, not the counts.
DESK_LISTINGS = 256
# Shrinkage prior: a listing's co-booking shares get half weight at this many pairs.
PRIOR_PAIRS = 10
# Candidates generated per recommendation, from each booked listing and from the popularity ranking.
SUGGESTIONS_PER_PICK = 2
# Target number of rows per task when aggregating pairs and candidates.
ROWS_PER_TASK = 500_000
# Decimal sums do not depend on row order, so tie-breaking is deterministic.
SHARE = "decimal(18,15)"


def recommend_listings(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 7, 1), k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` Available listings that each guest has not yet booked.

    Each listing the guest booked before ``cutoff`` contributes its co-booked listings as
    candidates, weighted by co-occurrence share. The most popular listings overall are added with
    the weight of one extra booking, which also backfills guests with too few candidates.
    """
    tables = open_tables(spark, source)
    is_history = (
        has_revenue_status()
        & all_not_null("guest_id")
        & (F.col("booking_date") < start_of_day(cutoff))
    )
    interactions = (
        tables["booking"].filter(is_history).select("guest_id", "listing_id").distinct()
    )
    listings = tables["listing"].select("listing_id", is_available().alias("available"))
    history = staged(lookup_join(interactions, listings, "listing_id"))
    heavy_hitters = (
        history.groupBy("guest_id").count().filter(F.col("count") > DESK_LISTINGS)
    )
    booked = flag_matches(history, staged(heavy_hitters.select("guest_id")), "desk")

    co_booked = _find_co_booked_listings(history, SUGGESTIONS_PER_PICK * k).selectExpr(
        "listing_id", f"share::{SHARE} AS share", "companion"
    )
    co_booked_candidates = lookup_join(booked, co_booked, "listing_id")
    candidates = [
        co_booked_candidates.selectExpr(
            "guest_id", "desk", "companion AS listing_id", "share"
        ),
        *_get_popular_candidates(booked, k),
        booked.selectExpr("guest_id", "desk", "listing_id", "true AS visited"),
    ]
    num_partitions = _estimate_partitions(
        spark, history.count() * SUGGESTIONS_PER_PICK * k
    )
    return _select_top_candidates(union_all(candidates), k, num_partitions)


def _estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return the partition count needed to aggregate ``rows`` rows with bounded memory per task.

    Spark would size the partitions by the join's input rather than its much larger output.
    """
    return max(shuffle_partitions(spark), rows // ROWS_PER_TASK + 1)


def _select_top_candidates(
    candidates: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return each guest's top ``k`` candidates by total share, excluding listings they booked.

    ``lane`` is a salt: a regular guest has one value and a heavy hitter has many. Each salted key
    is aggregated and ranked in a single task, so only its top ``k`` rows are shuffled again.
    """
    order = [F.desc("score"), "listing_id"]
    scored = (
        candidates.withColumn(
            "lane", F.expr(f"if(desk, pmod(hash(listing_id), {num_partitions}), 0)")
        )
        .repartition(num_partitions, "guest_id", "lane")
        .groupBy("guest_id", "lane", "listing_id")
        .agg(F.sum("share").alias("score"), F.count("visited").alias("visits"))
        .filter("visits = 0")
    )
    top_per_salt = top_per_group(scored, ["guest_id", "lane"], order, k, "place")
    top_per_guest = top_per_group(
        top_per_salt.repartition(num_partitions, "guest_id"),
        ["guest_id"],
        order,
        k,
        "pick_rank",
    )
    return top_per_guest.select("guest_id", "pick_rank", "listing_id")


def _find_co_booked_listings(history: DataFrame, count: int) -> DataFrame:
    """Return each listing's top ``count`` co-booked Available listings and their ``share``.

    Counts are exact: every pair of listings booked by the same guest is included.
    """
    guests = history.groupBy("guest_id").agg(
        (F.count("*") > DESK_LISTINGS).alias("desk"),
        F.count_if("available").alias("on_offer"),
    )
    interactions = staged(lookup_join(history, guests, "guest_id"))
    pair_count = F.expr("sum(on_offer - int(available))")
    totals = interactions.groupBy("listing_id").agg(
        (pair_count + PRIOR_PAIRS).alias("total")
    )

    pairs = _count_co_occurrences(
        interactions.filter("NOT desk"), interactions.filter("desk"), count
    )
    top_pairs = top_per_group(
        pairs, ["listing_id"], [F.desc("count"), "companion"], count, "place"
    )
    shares = top_pairs.join(totals, "listing_id").withColumn(
        "share", F.expr("count / total")
    )
    return staged(shares.select("listing_id", "companion", "share"))


def _count_co_occurrences(
    regular_df: DataFrame, heavy_hitter_df: DataFrame, count: int
) -> DataFrame:
    """Return exact co-occurrence counts for pairs that can rank in a listing's top ``count``.

    Listings booked by the same set of heavy hitters form a group (``circle``), and shared heavy
    hitters are counted per pair of groups. A pair with no regular guest in common can only qualify
    if it ranks top on heavy hitters alone, so only those pairs are added. One extra candidate is
    kept because one of them may be the listing itself.
    """
    guest_sets = heavy_hitter_df.groupBy("listing_id", "available").agg(
        F.sort_array(F.collect_list("guest_id")).alias("desks")
    )
    groups = staged(
        guest_sets.groupBy("desks").agg(F.min("listing_id").alias("circle"))
    )
    members = staged(null_safe_lookup_join(guest_sets, groups, "desks").drop("desks"))
    group_guests = groups.select("circle", F.explode("desks").alias("guest_id"))
    group_pairs = lookup_join(
        group_guests, group_guests.withColumnRenamed("circle", "other"), "guest_id"
    )
    overlaps = staged(
        group_pairs.groupBy("circle", "other").agg(F.count("*").alias("shared"))
    )

    listing_groups = members.drop("available")
    available_members = members.filter("available").selectExpr(
        "listing_id AS companion", "circle AS other"
    )
    lowest_id_members = top_per_group(
        available_members, ["other"], ["companion"], count + 1, "place"
    )
    candidates = lookup_join(overlaps, lowest_id_members, "other")
    top_candidates = top_per_group(
        candidates, ["circle"], [F.desc("shared"), "companion"], count + 1, "place"
    )
    pair_columns = ["listing_id", "companion", "circle", "other"]
    heavy_hitter_pairs = lookup_join(
        listing_groups, top_candidates, "circle"
    ).selectExpr(*pair_columns, "0 AS count")

    regular_with_group = staged(
        lookup_join(regular_df, listing_groups, "listing_id", "left")
    )
    co_booked = regular_with_group.filter("available").selectExpr(
        "guest_id", "listing_id AS companion", "circle AS other"
    )
    regular_pairs = regular_with_group.join(co_booked, "guest_id").selectExpr(
        *pair_columns, "1 AS count"
    )
    estimated_rows = (
        regular_with_group.agg(F.sum("on_offer")).first()[0] or 0
    ) + members.count() * (count + 1)
    pairs = (
        union_all([regular_pairs, heavy_hitter_pairs])
        .filter("listing_id != companion")
        .repartition(
            _estimate_partitions(regular_with_group.sparkSession, estimated_rows),
            "listing_id",
            "companion",
        )
        .groupBy(*pair_columns)
        .agg(F.sum("count").alias("count"))
    )
    return lookup_join(pairs, overlaps, ["circle", "other"], "left").selectExpr(
        "listing_id", "companion", "count + coalesce(shared, 0) AS count"
    )


def _get_popular_candidates(history: DataFrame, k: int) -> list[DataFrame]:
    """Return enough popular listings per guest to include ``k`` they have not booked.

    Every guest gets the top listings through a small scalar subquery, avoiding a join. For the few
    guests who have booked most of those, the ranking is read to ``k`` plus their listing count.
    """
    popular = history.filter("available").groupBy("listing_id").count()
    ranking = staged(
        ordered_scan(
            staged(popular.selectExpr("*", "-count AS most_first")),
            by=[],
            order=["most_first", "listing_id"],
            place=row_number(),
            all_visits=group_sum("count"),
        ).selectExpr("place", "listing_id", f"(count / all_visits)::{SHARE} AS share")
    )
    top_n = SUGGESTIONS_PER_PICK * k
    top_listings = ranking.filter(F.col("place") <= top_n).drop("place")
    guests = (
        history.join(F.broadcast(top_listings), "listing_id", "left")
        .groupBy("guest_id", "desk")
        .agg((F.count("*") + k).alias("depth"), F.count("share").alias("in_head"))
    )
    top_listings_array = top_listings.agg(
        F.collect_list(F.struct("listing_id", "share"))
    ).scalar()
    backfill_ranks = explode_sequence(
        guests.filter(F.col("in_head") > top_n - k), "depth", "place"
    )
    return [
        guests.withColumn("head", top_listings_array).select(
            "guest_id", "desk", F.inline("head")
        ),
        lookup_join(backfill_ranks.filter(F.col("place") > top_n), ranking, "place"),
    ]
