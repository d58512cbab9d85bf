"""Reports on account roles and admin workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.functions.filters import all_not_null
from lodgemart.operators.dimensions import get_property_by_listing
from lodgemart.operators.joins import flag_matches, lookup_join
from lodgemart.sources.tables import Source, open_tables


def user_role_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count accounts by sign-up year and role combination, including accounts with no role."""
    tables = open_tables(spark, source)
    users = flag_matches(tables["users"], tables.keys("guest"), "is_guest")
    users = flag_matches(users, tables.keys("host"), "is_host")
    return users.groupBy(
        F.year("created_at").alias("signup_year"),
        "is_guest",
        "is_host",
        all_not_null("admin_role").alias("is_admin"),
    ).agg(
        F.count("*").alias("accounts"),
        F.count_if(F.col("status") == "Active").alias("active_accounts"),
    )


def admin_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Count approvals and cancellations per admin, including admins with no activity.

    ``own_bookings`` counts conflicts of interest: approvals where the admin is the guest or host.
    """
    tables = open_tables(spark, source)
    approved = tables.once(
        "booking",
        "admin_id",
        "guest_id",
        "listing_id",
        "booking_status",
        where=all_not_null("admin_id"),
    )
    approvals = (
        lookup_join(
            approved, get_property_by_listing(tables, "host_id"), "listing_id", "left"
        )
        .groupBy("admin_id")
        .agg(
            F.count("*").alias("bookings"),
            F.expr("count_if(booking_status = 'Pending') AS pending"),
            F.expr("count_if(admin_id IN (guest_id, host_id)) AS own_bookings"),
        )
    )
    cancellations = (
        tables.once("cancellation", "cancelled_by")
        .groupBy(F.col("cancelled_by").alias("admin_id"))
        .agg(F.count("*").alias("cancellations_made"))
    )
    count_columns = ["bookings", "pending", "own_bookings", "cancellations_made"]
    return (
        tables["admin"]
        .selectExpr("user_id AS admin_id", "role AS admin_role")
        .join(approvals, "admin_id", "left")
        .join(cancellations, "admin_id", "left")
        .withColumns({column: coalesce_zero(column) for column in count_columns})
    )
