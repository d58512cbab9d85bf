"""Running totals. Rows are counted on first arrival, and only affected totals are upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgemart.functions.amounts import (
    RATING_TYPE,
    TOTAL_TYPE,
    rounded_ratio,
    sum_or_zero,
)
from lodgemart.functions.filters import (
    is_payment_completed,
    has_revenue_status,
    is_payment_failed,
    has_valid_rating,
    all_not_null,
)
from lodgemart.operators.dimensions import (
    mean_rating,
    get_property_by_listing,
    aggregate_ratings,
    aggregate_revenue,
    get_user_names_by_role,
)
from lodgemart.operators.ranking import top_per_group
from lodgemart.plans.reports.standard import monthly_totals
from lodgemart.sources.scratch import staged
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Tables, load_tables, read_stream
from lodgemart.streaming.sink import (
    add_to_totals,
    deduplicate_stream,
    prepare,
    write_to_store,
)

RECENT_REVIEWS = 10
WINDOW_DAYS = 7

MONTHLY_TREND_SCHEMA = f"month timestamp_ntz, bookings bigint, revenue {TOTAL_TYPE}"
HOST_REVENUE_SCHEMA = f"host_id bigint, host_name string, total_bookings bigint, total_revenue {TOTAL_TYPE}"
PAYMENT_HEALTH_SCHEMA = f"""window_start date, payment_method string, payments bigint, failed bigint,
    collected {TOTAL_TYPE}"""
LISTING_RATINGS_SCHEMA = f"""listing_id bigint, review_count bigint, avg_rating {RATING_TYPE}, recent_rating {RATING_TYPE},
    rating_sum bigint, recent array<struct<review_id bigint, review_date timestamp_ntz, rating int>>
"""


def start_monthly_booking_trend_stream(
    bookings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain booking counts and revenue per month in the ``monthly_booking_trend`` table."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        increments = txn.stage(monthly_totals(batch_df))
        totals = add_to_totals(txn, "monthly_booking_trend", increments, "month")
        txn.upsert("monthly_booking_trend", totals, ["month"])

    prepare(store, monthly_booking_trend=MONTHLY_TREND_SCHEMA)
    revenue_bookings = bookings.filter(has_revenue_status()).select(
        "booking_id", "booking_date", "total_amount"
    )
    return write_to_store(
        "monthly_booking_trend",
        deduplicate_stream(revenue_bookings),
        store,
        process_batch,
        every,
    )


def stream_monthly_booking_trend(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return the running count and revenue of Confirmed and Completed bookings per month."""
    store = Store(spark, out)
    start_monthly_booking_trend_stream(
        read_stream(spark, source, "booking"), store
    ).awaitTermination()
    return store.read("monthly_booking_trend")


def start_host_revenue_stream(
    bookings: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain booking counts and revenue per host in the ``host_revenue`` table.

    The listing-to-host lookup is computed once, at query start. Each micro-batch is aggregated by
    listing before the join, as in the batch report.
    """
    host_cols = ["host_id", "host_name"]
    listing_hosts = get_property_by_listing(tables, "host_id").join(
        get_user_names_by_role(tables, "host"), "host_id"
    )
    listing_hosts = staged(listing_hosts)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        increments = (
            txn.stage(aggregate_revenue(batch_df))
            .join(listing_hosts, "listing_id")
            .selectExpr(
                *host_cols, "bookings AS total_bookings", "revenue AS total_revenue"
            )
        )
        totals = add_to_totals(
            txn, "host_revenue", increments.drop("host_name"), "host_id"
        )
        totals_with_names = totals.join(
            increments.select(*host_cols).distinct(), "host_id"
        )
        txn.upsert("host_revenue", totals_with_names, ["host_id"])

    prepare(store, host_revenue=HOST_REVENUE_SCHEMA)
    revenue_bookings = bookings.filter(has_revenue_status()).select(
        "booking_id", "listing_id", "total_amount"
    )
    return write_to_store(
        "host_revenue",
        deduplicate_stream(revenue_bookings),
        store,
        process_batch,
        every,
    )


def stream_host_revenue(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return the running count and revenue of Confirmed and Completed bookings per host."""
    store = Store(spark, out)
    bookings = read_stream(spark, source, "booking")
    start_host_revenue_stream(
        bookings, load_tables(spark, source), store
    ).awaitTermination()
    return store.read("host_revenue")


def start_listing_ratings_stream(
    reviews: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each listing's overall and recent rating in the ``listing_ratings`` table.

    Each row stores the listing's ten latest reviews, which is enough state to rank late arrivals.
    """
    review_cols = ["review_id", "review_date", "rating"]
    latest_first = [F.desc_nulls_last("review_date"), F.desc("review_id")]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_reviews = txn.stage(batch_df)
        stored_ratings = txn.read_matching("listing_ratings", new_reviews, "listing_id")
        candidates = new_reviews.unionByName(
            stored_ratings.select("listing_id", F.inline("recent"))
        )
        recent_ratings = (
            top_per_group(
                candidates, ["listing_id"], latest_first, RECENT_REVIEWS, "age"
            )
            .groupBy("listing_id")
            .agg(
                F.collect_list(F.struct(*review_cols)).alias("recent"),
                rounded_ratio(F.sum("rating"), F.count("*"), RATING_TYPE).alias(
                    "recent_rating"
                ),
            )
        )
        totals = add_to_totals(
            txn, "listing_ratings", aggregate_ratings(new_reviews), "listing_id"
        )
        ratings = totals.withColumn("avg_rating", mean_rating()).join(
            recent_ratings, "listing_id"
        )
        txn.upsert("listing_ratings", ratings, ["listing_id"])

    prepare(store, listing_ratings=LISTING_RATINGS_SCHEMA)
    valid_reviews = reviews.filter(
        has_valid_rating() & all_not_null("listing_id")
    ).select("listing_id", *review_cols)
    return write_to_store(
        "listing_ratings",
        deduplicate_stream(valid_reviews),
        store,
        process_batch,
        every,
    )


def stream_listing_ratings(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return each listing's mean rating over all processed reviews and over its ten latest."""
    store = Store(spark, out)
    start_listing_ratings_stream(
        read_stream(spark, source, "review"), store
    ).awaitTermination()
    return store.read("listing_ratings").drop("rating_sum", "recent")


def start_payment_health_stream(
    payments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain payment metrics per method and 7-day sliding window in ``payment_health``.

    Each batch is aggregated by day, then each day is added to the seven windows that contain it.
    """
    key_cols = ["window_start", "payment_method"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_totals = batch_df.groupBy(
            F.expr("date(payment_date) AS day"), "payment_method"
        ).agg(
            F.count("*").alias("payments"),
            F.count_if(is_payment_failed()).alias("failed"),
            sum_or_zero(F.when(is_payment_completed(), F.col("amount"))).alias(
                "collected"
            ),
        )
        window_starts = F.explode(
            F.array(*(F.date_sub("day", offset) for offset in range(WINDOW_DAYS)))
        )
        increments = (
            txn.stage(daily_totals)
            .withColumn("window_start", window_starts)
            .drop("day")
        )
        txn.upsert(
            "payment_health",
            add_to_totals(txn, "payment_health", increments, *key_cols),
            key_cols,
        )

    prepare(store, payment_health=PAYMENT_HEALTH_SCHEMA)
    valid_payments = payments.filter(all_not_null("payment_date")).select(
        "payment_id", "payment_date", "payment_method", "payment_status", "amount"
    )
    return write_to_store(
        "payment_health",
        deduplicate_stream(valid_payments),
        store,
        process_batch,
        every,
    )


def stream_payment_health(
    spark: SparkSession, source: str, out: str | None = None
) -> DataFrame:
    """Return payments, failures and amount collected per method, in 7-day windows sliding daily."""
    store = Store(spark, out)
    start_payment_health_stream(
        read_stream(spark, source, "payment"), store
    ).awaitTermination()
    return store.read("payment_health")
