"""Test report edge cases and sort order on datasets small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from lodgemart import Store, jobs
from lodgemart.plans.reports.sql import (
    ACTIVE_LISTINGS_WITH_RATINGS,
    REFRESH_LISTING_READ_MODEL,
)
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    make_minimal_tables,
    row,
    collect_tuples,
)


def make_reviews(listing_id, *ratings):
    return [
        row("review", 1000 * listing_id + n, listing_id=listing_id, rating=rating)
        for n, rating in enumerate(ratings)
    ]


def test_top_rated_requires_two_reviews_and_breaks_ties(spark, landed):
    reviews = make_reviews(1, 5) * 2 + make_reviews(8, 4, 4, 4)
    reviews += [review for n in range(2, 8) for review in make_reviews(n, 4, 4)]
    root = landed(
        **make_minimal_tables(
            listing=[row("listing", n) for n in range(1, 9)], review=reviews
        )
    )
    assert [
        record.listing_id for record in jobs.top_rated_listings(spark, root).collect()
    ] == [
        8,
        *range(2, 6),
    ]


def test_read_model_rounds_half_up_and_keeps_unreviewed_listings(spark, landed):
    listings = [
        row("listing", 1),
        row("listing", 2),
        row("listing", 3, availability_status=None),
    ]
    root = landed(
        **make_minimal_tables(listing=listings, review=make_reviews(1, 2, *[1] * 39))
    )
    jobs.active_listings_with_ratings(spark, root)
    view_df = spark.sql(
        "SELECT * FROM active_listings_with_ratings ORDER BY listing_id"
    )
    assert collect_tuples(view_df, "avg_rating", "review_count") == [
        (Decimal("1.03"), 40),
        (None, 0),
    ]


def test_host_revenue_separates_same_name_hosts_and_sorts_nulls_first(spark, landed):
    amounts = {1: 5, 2: None, 3: 9}
    root = landed(
        users=[row("users", n) for n in amounts],
        host=[row("host", n) for n in amounts],
        property=[row("property", n, host_id=n) for n in amounts],
        listing=[row("listing", n, property_id=n) for n in amounts],
        booking=[
            row("booking", n, listing_id=n, total_amount=a) for n, a in amounts.items()
        ],
    )
    revenue = collect_tuples(jobs.host_revenue(spark, root).drop("host_name"))
    assert revenue == [(2, 1, None), (3, 1, 9), (1, 1, 5)]


def test_occupancy_counts_at_least_one_day_and_sorts_unoccupied_listings_last(
    spark, landed
):
    creation_times = {1: "2025-01-01", 2: "2025-05-24 23:59", 3: "2030-01-01", 4: None}
    listings = [
        row("listing", n, created_at=time) for n, time in creation_times.items()
    ]
    bookings = [
        row("booking", 1, booking_status="Pending"),
        row("booking", 5, listing_id=4),
    ]
    bookings += [row("booking", n, listing_id=n) for n in (2, 3, 4)]
    root = landed(**make_minimal_tables(listing=listings, booking=bookings))
    occupancy_df = jobs.listing_occupancy(spark, root, as_of=date(2025, 6, 1)).drop(
        "title"
    )
    assert collect_tuples(occupancy_df) == [
        (4, 6, 1, 600),
        (3, 3, 1, 300),
        (2, 3, 8, Decimal("37.5")),
        (1, None, 151, None),
    ]


def test_cancellation_is_attributed_to_cancelling_guest(spark, landed):
    root = landed(
        users=[row("users", n) for n in (1, 2, 3)],
        guest=[row("guest", 1), row("guest", 2)],
        cancellation=[
            row("cancellation", n, cancelled_by=user_id)
            for n, user_id in enumerate([1, 2, 2, 3])
        ],
    )
    cancellations_df = jobs.guest_cancellations(spark, root).drop("guest_name")
    assert collect_tuples(cancellations_df) == [(2, 2, None), (1, 1, None)]


def test_amenities_are_grouped_by_name(spark, landed):
    amenities = [
        row("amenity", 1),
        row("amenity", 2),
        row("amenity", 3, amenity_name=None),
    ]
    listing_amenities = [
        row("listing_amenity", 1, amenity_id=n) for n in (1, 1, 2, 3, 404)
    ]
    root = landed(
        **make_minimal_tables(amenity=amenities, listing_amenity=listing_amenities)
    )
    assert collect_tuples(jobs.popular_amenities(spark, root)) == [
        ("Kettle", 2),
        (None, 1),
    ]


def test_monthly_trend_includes_last_microsecond_and_sorts_nulls_last(spark, landed):
    times = [None, "2025-03-01 00:00", "2025-01-31 23:59:59.999999"]
    root = landed(
        booking=[row("booking", n, booking_date=time) for n, time in enumerate(times)]
    )
    months = [
        record.month for record in jobs.monthly_booking_trend(spark, root).collect()
    ]
    assert months == [datetime(2025, 1, 1), datetime(2025, 3, 1), None]


def test_mean_price_is_rounded_only_once(spark, landed):
    prices = ["1.01"] * 10_000 + ["1.00"] * 10_001
    listings = [
        row("listing", n, price_per_night=price) for n, price in enumerate(prices)
    ]
    listings.append(row("listing", -1, property_id=2, price_per_night=None))
    root = landed(
        property=[row("property", 1), row("property", 2, city=None)], listing=listings
    )
    assert collect_tuples(jobs.city_nightly_prices(spark, root)) == [
        (None, 1, None),
        ("Ashby", 20_001, 1),
    ]


def test_null_payment_status_forms_its_own_group(spark, landed):
    payments = [row("payment", 1)] * 2 + [
        row("payment", 2, payment_status=None, amount=500)
    ]
    breakdown_df = jobs.payment_status_breakdown(spark, landed(payment=payments))
    assert collect_tuples(breakdown_df) == [(None, 1, 500), ("Completed", 1, 300)]


def test_unreviewed_stays_are_listed_per_booking_latest_first(spark, landed):
    check_out_dates = {1: "2025-03-04", 2: "2025-03-05", 3: None, 4: "2025-04-01"}
    bookings = [
        row("booking", n, check_out_date=day) for n, day in check_out_dates.items()
    ]
    root = landed(
        **make_minimal_tables(booking=bookings, review=make_reviews(1, 4, None))
    )
    assert collect_tuples(jobs.unreviewed_stays(spark, root), "booking_id") == [
        (3,),
        (4,),
        (2,),
    ]


def test_best_value_uses_strict_price_threshold_and_rounded_rating(spark, landed):
    prices = {1: 50, 2: 100, 3: 190, 4: 60}
    listings = [row("listing", n, price_per_night=price) for n, price in prices.items()]
    reviews = make_reviews(1, 3, *[4] * 199) + make_reviews(2, 5) + make_reviews(4, 5)
    best_value_df = jobs.best_value_listings(
        spark, landed(**make_minimal_tables(listing=listings, review=reviews))
    )
    assert collect_tuples(best_value_df, "price_per_night", "avg_rating") == [
        (60, 5),
        (50, 4),
    ]


def test_rerun_overwrites_every_report(spark, landed, out):
    jobs.run_reports(
        spark, landed(**make_minimal_tables(booking=[row("booking", 1)])), out
    )
    assert Store(spark, out).read("host_revenue").count() == 1
    summary_df = jobs.run_reports(spark, landed(), out)
    assert collect_tuples(summary_df, "row_count", "control_total") == [(0, 0)] * 10
    assert Store(spark, out).read("host_revenue").isEmpty()


def test_repeated_refresh_matches_full_rebuild(spark, odd, out):
    jobs.refresh_listing_read_model(spark, odd, out)
    outcomes_df = jobs.refresh_listing_read_model(spark, odd, out)
    assert_matches_sql(outcomes_df, REFRESH_LISTING_READ_MODEL, odd)
    rebuild_sql = f"""FROM ({ACTIVE_LISTINGS_WITH_RATINGS}) WHERE listing_id IN (
        SELECT listing_id FROM ({REFRESH_LISTING_READ_MODEL}) WHERE outcome <> 'removed')"""
    read_model_df = (
        Store(spark, out).read("active_listings_with_ratings").drop("rating_sum")
    )
    assert_matches_sql(read_model_df, rebuild_sql, odd)


def test_refresh_counts_late_arriving_and_undated_reviews(spark, landed, out):
    root = landed(**make_minimal_tables(review=[row("review", 1)]))
    assert collect_tuples(jobs.refresh_listing_read_model(spark, root, out)) == [
        (1, "kept", 1, 5)
    ]
    late_reviews = [
        row("review", 2, rating=1),
        row("review", 3, rating=1, review_date=None),
    ]
    append_parquet_file(root, "review", late_reviews)
    refreshed_df = jobs.refresh_listing_read_model(spark, root, out)
    assert collect_tuples(refreshed_df) == [(1, "updated", 3, Decimal("2.33"))]
