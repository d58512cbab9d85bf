"""Listing scores computed by message passing on the bipartite guest-listing graph.

Every pass joins the same checkpointed edges, so consecutive passes reuse one shuffle by guest and
one by listing, and only one value per node is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.filters import (
    has_revenue_status,
    has_valid_rating,
    all_not_null,
)
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import checkpointed, staged
from lodgemart.sources.tables import Source, open_tables

NODE_ID_COLUMNS = ["listing_id", "guest_id"]
# At most this many passes are recomputed after an executor is lost.
CHECKPOINT_INTERVAL = 5


def _propagate_bipartite(
    edges: DataFrame, values: DataFrame, passes: int, *aggregations: Column
) -> DataFrame:
    """Send each node's ``value`` to its neighbours and aggregate the messages, ``passes`` times.

    The first column of ``values`` must be the id of one side of the graph. One of ``aggregations``
    must produce the next ``value``.
    """
    for pass_index in range(passes):
        if pass_index and pass_index % CHECKPOINT_INTERVAL == 0:
            values = staged(values)
        src_column = values.columns[0]
        (dst_column,) = set(NODE_ID_COLUMNS) - {src_column}
        # Every edge has a match. The left join only prevents the edges from being broadcast.
        messages = lookup_join(
            edges, values.select(src_column, "value"), src_column, "left"
        )
        values = messages.groupBy(dst_column).agg(*aggregations)
    return values


def listing_pagerank(
    spark: SparkSession, source: Source, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each listing's PageRank in the undirected guest-listing booking graph.

    Listing scores depend only on the previous iteration's guest scores, and vice versa. Each
    iteration therefore updates only one side, which halves the work.
    """
    bookings = open_tables(spark, source)["booking"].filter(
        has_revenue_status() & all_not_null(*NODE_ID_COLUMNS)
    )
    edges = checkpointed(bookings.select(*NODE_ID_COLUMNS).distinct())
    # Scores stay scaled by the node count, so it is only needed for the final normalisation.
    degree = F.count("*")
    score = (1 - damping) + damping * F.sum("value")

    def build_aggregations(score: Column) -> list[Column]:
        return [
            degree.alias("guests"),
            score.alias("score"),
            (score / degree).alias("value"),
        ]

    initial_scores = edges.groupBy(NODE_ID_COLUMNS[iterations % 2]).agg(
        *build_aggregations(F.lit(1.0))
    )
    node_count = edges.select(
        sum(F.count_distinct(column) for column in NODE_ID_COLUMNS)
    ).scalar()
    return _propagate_bipartite(
        edges, initial_scores, iterations, *build_aggregations(score)
    ).select("listing_id", "guests", (F.col("score") / node_count).alias("score"))


def bias_adjusted_ratings(
    spark: SparkSession, source: Source, iterations: int = 10, prior_reviews: int = 5
) -> DataFrame:
    """Compute listing ratings adjusted for reviewer bias and low review counts.

    Models a rating as the global mean plus a listing effect and a guest effect. The effects are
    fitted alternately, each shrunk towards 0 by a prior worth ``prior_reviews`` average reviews.
    """
    tables = open_tables(spark, source)
    reviews = tables.once(
        "review",
        *NODE_ID_COLUMNS,
        "rating",
        where=has_valid_rating() & all_not_null(*NODE_ID_COLUMNS),
    )
    reviews = checkpointed(reviews.drop("review_id"))
    mean = F.lit(reviews.agg(F.avg("rating")).first()[0])
    effect = F.sum(F.col("rating") - mean - F.col("value")) / (
        F.count("*") + prior_reviews
    )
    aggregations = [F.count("*").alias("review_count"), effect.alias("value")]
    initial_effects = (
        reviews.withColumn("value", F.lit(0.0)).groupBy("listing_id").agg(*aggregations)
    )
    return _propagate_bipartite(
        reviews, initial_effects, 2 * (iterations - 1), *aggregations
    ).select(
        "listing_id", "review_count", (mean + F.col("value")).alias("adjusted_rating")
    )
