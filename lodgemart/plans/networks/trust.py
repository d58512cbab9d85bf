"""Graph jobs that detect linked accounts and review rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.filters import all_not_null
from lodgemart.operators.components import connected_components
from lodgemart.operators.cycles import strongly_connected_components
from lodgemart.operators.dimensions import get_property_by_listing
from lodgemart.operators.joins import lookup_join, null_safe_lookup_join
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.tables import Source, open_tables

MIN_PHONE_DIGITS = 7


def linked_account_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts linked, directly or transitively, by a shared email or phone number.

    Emails are trimmed and lowercased, and phone numbers are normalized to digits.
    ``has_suspended`` flags clusters where a suspended user may have opened another account.
    """
    users = open_tables(spark, source)["users"]
    contacts = users.selectExpr(
        "user_id",
        """stack(2, false, lower(trim(email)), true, regexp_replace(phone, '[^0-9]+', ''))
           AS (is_phone, contact)""",
    ).filter(f"length(contact) >= if(is_phone, {MIN_PHONE_DIGITS}, 1)")
    # Link each user to the contact's lowest user ID, so n users produce n edges instead of n^2.
    shared_contacts = (
        contacts.groupBy("is_phone", "contact")
        .agg(F.min("user_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    linked_users = null_safe_lookup_join(
        contacts, shared_contacts, ["is_phone", "contact"]
    )
    edges = checkpointed(linked_users.select("user_id", "first_holder"))
    members = connected_components(edges).toDF("user_id", "cluster_id")
    suspended_users = users.filter(F.col("status") == "Suspended")
    clusters = (
        members.join(suspended_users, "user_id", "left")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            (F.count("status") > 0).alias("has_suspended"),
        )
    )
    return lookup_join(members, clusters, "cluster_id")


def review_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find rings of hosts who give one another five-star reviews.

    Each five-star review is a directed edge from the reviewer to the listing's host. A ring is a
    strongly connected component of this graph, with no limit on path length.
    """
    tables = open_tables(spark, source)
    is_five_star = (F.col("rating") == 5) & all_not_null("guest_id")
    five_star_reviews = tables.once(
        "review", "guest_id", "listing_id", where=is_five_star
    )
    listing_hosts = get_property_by_listing(
        tables, "host_id", where=all_not_null("host_id")
    )
    edges = (
        lookup_join(five_star_reviews, listing_hosts, "listing_id")
        .select("guest_id", "host_id")
        .distinct()
    )
    return strongly_connected_components(edges).toDF("user_id", "ring_id", "ring_size")
