"""Test each job on a few edge-case rows against hand-calculated results.

Each job receives only the tables listed in its example, so reading any other table fails the test.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lodgemart import jobs
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    row,
    running_ahead,
    collect_tuples,
)

EXAMPLES = {}


def example(job, expected, only="true", **tables):
    """Register a job's test case. Input rows override valid defaults and are keyed from 1."""
    input_tables = {
        name: [row(name, key, **overrides) for key, overrides in enumerate(rows, 1)]
        for name, rows in tables.items()
    }
    EXAMPLES[job.__name__] = input_tables, only, expected


def rows_with_values(column, *values, **overrides):
    return [{column: value, **overrides} for value in values]


def stay(check_in, check_out, **overrides):
    return dict(
        check_in_date=f"2025-{check_in}",
        check_out_date=f"2025-{check_out}",
        **overrides,
    )


ONE_DEFAULT_ROW = [{}]

example(
    jobs.check_not_null,
    [
        ("users", "full_name", "3"),
        ("review", "guest_id", "1"),
        ("review", "rating", "1"),
    ],
    users=rows_with_values("full_name", "", "NULL", None),
    review=[dict(guest_id=None, rating=None, review_id=1)] * 2,
    **dict.fromkeys(
        ["property", "listing", "amenity", "booking", "payment", "cancellation"],
        ONE_DEFAULT_ROW,
    ),
)
example(
    jobs.check_unique,
    [
        *(("users", "email", key) for key in "14"),
        *(("payment", "transaction_ref", k) for k in "34"),
    ],
    users=rows_with_values("email", "a", "A", "a ", "a"),
    payment=rows_with_values("transaction_ref", None, None, "", ""),
    cancellation=rows_with_values("cancellation_id", 1, 1),
)
example(
    jobs.check_enums,
    [("booking", "booking_status", key) for key in "234"] + [("users", "gender", "2")],
    booking=rows_with_values(
        "booking_status", "Pending", "pending", "Pending ", "", None
    ),
    users=rows_with_values("gender", "Other", "Active"),
    **dict.fromkeys(["host", "listing", "payment"], ONE_DEFAULT_ROW),
)
example(
    jobs.check_ranges,
    [
        ("host", "host_rating", "3"),
        ("listing", "price_per_night", "2"),
        ("payment", "amount", "2"),
        ("review", "rating", "1"),
        ("review", "rating", "4"),
        ("users", "access_level", "1"),
    ],
    host=rows_with_values("host_rating", 0, 5, 5.1, None),
    listing=rows_with_values("price_per_night", 0.01, 0, bedrooms=0),
    payment=rows_with_values("amount", 0, -0.01),
    review=rows_with_values("rating", 0, 1, 5, 6),
    users=rows_with_values("access_level", 6),
    **dict.fromkeys(["guest", "booking", "cancellation"], ONE_DEFAULT_ROW),
)
example(
    jobs.check_lengths,
    [("property", "pincode", key) for key in "345"],
    property=rows_with_values(
        "pincode", "🏠" * 10, "1" * 10 + "  ", "1" * 10 + "\t", " " + "1" * 10, "é" * 11
    ),
    **dict.fromkeys(
        ["users", "host", "listing", "amenity", "booking", "payment"], ONE_DEFAULT_ROW
    ),
)
example(
    jobs.delete_blockers,
    [
        ("booking", "listing_id", "1"),
        ("review", "listing_id", "1"),
        ("review", "guest_id", "2"),
    ],
    users=rows_with_values("status", "Deactivated", "Deactivated", "deactivated"),
    guest=rows_with_values("user_id", 2, 3),
    booking=[dict(admin_id=1), dict(listing_id=9, guest_id=3)],
    review=[{}, dict(listing_id=None, guest_id=2)],
    cancellation=rows_with_values("cancelled_by", 3, None),
    **dict.fromkeys(["host", "property", "listing"], ONE_DEFAULT_ROW),
)
example(
    jobs.overlapping_stays,
    [(2, 1, 1, 1), (3, 1, 2, 2), (4, 1, 1, 1)],
    booking=[
        stay("03-01", "03-04"),
        stay("03-04", "03-06"),
        stay("03-05", "03-09"),
        stay("03-08", "03-10"),
        stay("03-01", "03-10", booking_status="Pending"),
    ],
)
example(
    jobs.booking_terms_audit,
    [(2, "over_capacity", 2, 3), (3, "amount_differs", 300, Decimal("300.01"))],
    listing=rows_with_values("max_guests", 2),
    booking=[
        *rows_with_values("no_of_guests", 2, 3),
        *rows_with_values("total_amount", 300.01, None),
        stay("03-01", "03-01"),
    ],
)
example(
    jobs.review_consistency_audit,
    [
        (2, "before_check_out", 1),
        (2, "second_review", 1),
        (3, "other_guest", 2),
        (3, "not_completed", 2),
    ],
    booking=rows_with_values("booking_status", "Completed", "Confirmed"),
    review=[
        *rows_with_values("review_date", "2025-03-04 00:00", "2025-03-03 23:59:59"),
        dict(booking_id=2, guest_id=2, listing_id=None),
        dict(booking_id=9, guest_id=2),
    ],
)
example(
    jobs.cancellation_consistency_audit,
    [
        (2, "refund_above_total"),
        (2, "by_stranger"),
        (3, "no_record"),
        (4, "not_cancelled"),
    ],
    booking=rows_with_values(
        "booking_status", "Cancelled", "Cancelled", "Cancelled", None
    ),
    cancellation=[
        dict(refund_amount=300, cancelled_by=7, cancellation_date="2025-02-01 12:00"),
        dict(booking_id=2, refund_amount=300),
        dict(booking_id=2, refund_amount=0.01, cancelled_by=8),
        dict(booking_id=4),
    ],
    listing=ONE_DEFAULT_ROW,
    property=rows_with_values("host_id", 7),
)
example(
    jobs.payment_reconciliation,
    [
        (1, 3, 300, 300, 0, "settled"),
        (2, 1, 300, 0, -300, "overpaid"),
        (3, 0, 0, 300, 300, "underpaid"),
        (4, 0, 0, None, None, "no_total"),
        (9, 1, 300, None, None, "no_booking"),
    ],
    booking=[{}, dict(booking_status="Cancelled"), {}, dict(total_amount=None)],
    payment=[
        *rows_with_values("amount", 350, -50),
        dict(payment_status="Failed"),
        *rows_with_values("booking_id", 2, 9),
    ],
)
example(
    jobs.duplicate_charges,
    [(2, 1, 1, 300), (4, 3, 1, 300)],
    payment=[
        *rows_with_values("payment_date", "2025-02-01 12:00", "2025-02-01 12:10"),
        *rows_with_values(
            "payment_date", "2025-02-01 12:20:00.000001", "2025-02-01 12:20:00.000001"
        ),
        dict(amount=299),
    ],
)
example(
    jobs.stale_booked_listings,
    [(1, date(2026, 1, 1), 0), (3, None, None)],
    listing=rows_with_values(
        "availability_status", "Booked", "Booked", "Booked", "Available"
    ),
    booking=[
        dict(booking_status="Confirmed", check_out_date="2026-01-01"),
        dict(booking_status="Confirmed", check_out_date="2026-01-02", listing_id=2),
        dict(check_out_date="2026-01-02", listing_id=3),
    ],
)
example(
    jobs.payment_retry_recovery,
    [(None, 3, 2, 30.25)],
    payment=[
        dict(booking_id=3),
        *rows_with_values("booking_id", 1, 2, 3, payment_status="Failed"),
        dict(booking_id=1, payment_method="Card"),
        dict(booking_id=2, payment_date="2025-02-01 12:06:00.5"),
    ],
)
example(
    jobs.admin_workload,
    [(1, "Chief", 2, 1, 1, 1), (2, "", 0, 0, 0, 0)],
    users=rows_with_values("admin_role", "Chief", "", None),
    booking=[
        dict(admin_id=1),
        dict(admin_id=1, guest_id=2, listing_id=9, booking_status="Pending"),
    ],
    **dict.fromkeys(["listing", "property", "cancellation"], ONE_DEFAULT_ROW),
)
example(
    jobs.user_role_mix,
    [(2024, True, True, False, 1, 1), (None, False, False, False, 2, 1)],
    users=[
        dict(created_at="2024-12-31 23:59:59"),
        *rows_with_values("status", "Active", "active"),
    ],
    guest=rows_with_values("user_id", 1, 9),
    host=ONE_DEFAULT_ROW,
)
example(
    jobs.host_scorecard,
    [(1, 2, 1, 2, 300, 8, Decimal("4.13"), 1), (2, 0, 0, 0, 0, 0, None, 0)],
    host=ONE_DEFAULT_ROW * 2,
    property=ONE_DEFAULT_ROW * 2,
    listing=ONE_DEFAULT_ROW,
    booking=[{}, dict(total_amount=None), dict(booking_status="Cancelled")],
    review=rows_with_values("rating", 5, *[4] * 7, 6),
    cancellation=[*rows_with_values("booking_id", 3, 3), dict(cancelled_by=2)],
)
example(
    jobs.host_revenue_concentration,
    [(3, 600, 1, 600, 0.5), (1, 300, 2, 900, 0.75), (2, 300, 3, 1200, 1.0)],
    property=rows_with_values("host_id", 1, 2, 3, 4),
    listing=rows_with_values("property_id", 1, 2, 3, 4),
    booking=[
        *rows_with_values("listing_id", 2, 1, 3, 3),
        dict(listing_id=4, total_amount=0),
    ],
)
example(
    jobs.booking_fact_table,
    [
        (1, 1, 1, 1, "Ashby", "Completed", 3, 300, 600, 30, 2),
        (2, 1, 9, None, None, "Completed", None, 300, 0, 0, None),
    ],
    booking=[{}, stay("03-01", "03-01", listing_id=9)],
    payment=rows_with_values("payment_status", "Completed", "Completed", "Failed"),
    cancellation=rows_with_values("refund_amount", 10, 20),
    review=[*rows_with_values("rating", 1, 2, 6), dict(review_date=None)],
    listing=ONE_DEFAULT_ROW,
    property=ONE_DEFAULT_ROW,
)
example(
    jobs.revenue_rollup,
    [
        ("city", "Norland", None, "Ashby", 1, 1, 300),
        ("city", "Norland", None, None, 2, 1, 600),
        ("state", "Norland", None, None, 3, 1, 900),
        ("country", "Norland", None, None, 3, 1, 900),
        ("all", None, None, None, 3, 1, 900),
    ],
    property=rows_with_values("city", "Ashby", None),
    listing=rows_with_values("property_id", 1, 2),
    booking=[
        *rows_with_values("listing_id", 1, 2, 9),
        dict(listing_id=2, guest_id=None),
    ],
)
example(
    jobs.city_revenue_growth,
    [
        ("Norland", "Ashby", date(2024, 12, 1), 200, 200, None),
        ("Norland", "Ashby", date(2025, 1, 1), 0, 200, None),
        ("Norland", "Ashby", date(2025, 2, 1), 0, 200, None),
        ("Norland", "Ashby", date(2025, 12, 1), 300, 300, 0.5),
    ],
    only="trailing_revenue != 0",
    booking=[
        dict(booking_date="2024-12-01", total_amount=200),
        *rows_with_values(
            "booking_date", "2025-12-31 23:59:59", "2026-01-01", "2021-12-31 23:59:59"
        ),
    ],
    listing=ONE_DEFAULT_ROW,
    property=ONE_DEFAULT_ROW,
)
example(
    jobs.booking_pace,
    [(date(2025, 3, 1), 0, 2), (date(2025, 3, 1), 7, 2), (date(2025, 3, 1), 30, 1)],
    only="on_the_books != 0",
    booking=rows_with_values(
        "booking_date",
        "2025-01-30 23:59",
        "2025-02-22",
        "2025-02-23",
        **stay("03-01", "03-02"),
    ),
    cancellation=[dict(cancellation_date="2025-03-01 23:00"), dict(booking_id=2)],
)
example(
    jobs.cancellation_by_lead_time,
    [
        ("0-6", 2, 1, 0.5, 30),
        ("7-29", 1, 0, 0.0, 0),
        ("90+", 1, 0, 0.0, 0),
        ("unknown", 2, 0, 0.0, 0),
    ],
    booking=[
        dict(booking_date="2025-03-01 23:00", booking_status="Cancelled"),
        *rows_with_values(
            "booking_date",
            "2025-02-23",
            "2025-02-22 23:59",
            "2024-12-01",
            "2025-03-02",
            None,
        ),
    ],
    cancellation=[
        *rows_with_values("refund_amount", 10, 20),
        dict(booking_id=2, refund_amount=5),
    ],
)
example(
    jobs.guest_cohort_retention,
    [(date(2025, 1, 1), 0, 2, 2, 600), (date(2025, 1, 1), 1, 1, 2, 300)],
    booking=[
        *rows_with_values("guest_id", 1, 2, None, booking_date="2025-01-31 23:59:59"),
        *rows_with_values("total_amount", 300, None, booking_date="2025-02-01"),
    ],
)
example(
    jobs.guest_value_scores,
    [(1, 1, 2, 600, 2, 4, 4), (2, 1, 1, 300, 2, 1, 2), (3, 2, 1, 0, 1, 1, 1)],
    booking=[
        *rows_with_values("guest_id", 1, 1, 2, booking_date="2025-12-31 23:59:59"),
        *rows_with_values(
            "booking_date", "2025-12-30", "2026-01-01", guest_id=3, total_amount=None
        ),
    ],
)
example(
    jobs.guest_booking_history,
    [(3, 1, 1, None, 0, False), (1, 1, 2, 1, 300, False), (2, 1, 3, 0, 600, True)],
    booking=[
        *rows_with_values("listing_id", None, 1),
        dict(booking_date="2025-01-31 23:59", total_amount=None),
    ],
)
# Each iteration updates the guest's score g to 0.9 - 0.85 g. The two listings split the remainder.
example(
    jobs.listing_pagerank,
    [(key, 1, (1 - 18 / 37 - (1 / 3 - 18 / 37) * 0.85**10) / 2) for key in (1, 2)],
    booking=rows_with_values("listing_id", 1, 1, 2, None),
)
# The only guest's residuals cancel, so each listing's bias is 1/6 of its deviation from the mean.
example(
    jobs.bias_adjusted_ratings,
    [(1, 1, 3 + 2 / 6), (2, 1, 3 - 2 / 6)],
    review=[
        dict(rating=5),
        dict(rating=1, listing_id=2),
        dict(rating=6),
        dict(guest_id=None),
    ],
)
# Listing 3 has the most guests, but listing 2 ranks first because it is co-booked with listing 1.
example(
    jobs.recommend_listings,
    [(1, 1, 2), (1, 2, 3)],
    only="guest_id = 1",
    listing=rows_with_values(
        "availability_status", "Available", "Available", "Available", "Booked"
    ),
    booking=[
        *rows_with_values("guest_id", 1, 2, 3),
        *rows_with_values("guest_id", 2, 3, listing_id=2),
        *rows_with_values("guest_id", 4, 5, 6, listing_id=3),
        *rows_with_values("guest_id", 2, 3, listing_id=4),
    ],
)
example(
    jobs.mark_listings_booked,
    [
        (1, "Inactive", "Booked"),
        (2, None, "Booked"),
        (3, "Available", "Available"),
        (4, "Booked", "Booked"),
    ],
    listing=rows_with_values(
        "availability_status", "Inactive", None, "Available", "Booked"
    ),
    booking=[
        *rows_with_values("listing_id", 1, 1, 2, 9, None, booking_status="Confirmed"),
        *rows_with_values(
            "booking_status", "confirmed", "Confirmed ", "Pending", None, listing_id=3
        ),
        dict(listing_id=4, booking_status="Cancelled"),
    ],
)
# The payloads are synthetic, and the last one is intentionally truncated.
example(
    jobs.apply_defaults,
    [
        (1, 7, "Confirmed", datetime(2026, 1, 5, 9), True, True),
        (2, 7, None, None, False, False),
        (3, 7, "Confirmed", None, True, False),
        (4, 7, "Confirmed", datetime(2024, 2, 29, 8), True, False),
    ],
    booking_feed=rows_with_values(
        "payload",
        '{"note": {"booking_status": "Pending"}}',
        '{"booking_status": null, "booking_date": null}',
        '{"Booking_Status": "Pending", "booking_date": "2025-02-29 08:00:00"}',
        '{"booking_date": "2024-02-29 08:00:00"}',
        '{"booking_status": "Pend',
        booking_id=7,
    ),
)
# The median price is 250, so the four priced listings have price ratios of 0.4, 0.8, 1.2 and 2.4.
example(
    jobs.amenity_price_premium,
    [("Pool", 2, 1.8, 0.6), ("Kettle", 4, 1.2, None)],
    property=ONE_DEFAULT_ROW,
    listing=rows_with_values("price_per_night", 100, 200, 300, 600, 0),
    amenity=rows_with_values("amenity_name", "Pool", "Pool", "Kettle", None),
    listing_amenity=[
        *rows_with_values("listing_id", 3, 3, 4, 5, amenity_id=1),
        *rows_with_values("listing_id", 4, amenity_id=2),
        *rows_with_values("listing_id", 1, 2, 3, 4, amenity_id=3),
        *rows_with_values("listing_id", 1, amenity_id=4),
    ],
)
example(
    jobs.listing_vacancy_gaps,
    [
        (1, date(2025, 3, 12), date(2025, 3, 13), 1),
        (1, date(2025, 3, 14), date(2025, 4, 1), 18),
    ],
    booking=[
        stay("03-01", "03-10"),
        stay("03-02", "03-03"),
        stay("03-10", "03-12"),
        stay("03-13", "03-14"),
        stay("03-14", "03-20", booking_status="Cancelled"),
        stay("03-25", "03-25"),
        stay("04-01", "04-02", booking_status="Confirmed"),
    ],
)
# The listing is available from 29 November and occupied through 2 December and on 31 December.
example(
    jobs.city_monthly_occupancy,
    [
        ("Norland", "Ashby", date(2025, 11, 1), 2, 2, Decimal("100.00")),
        ("Norland", "Ashby", date(2025, 12, 1), 31, 3, Decimal("9.68")),
    ],
    property=ONE_DEFAULT_ROW,
    listing=rows_with_values("created_at", "2025-11-29 23:59", "2026-01-01 00:00"),
    booking=[
        stay("11-20", "12-02"),
        stay("12-01", "12-03"),
        stay("12-10", "12-12", booking_status="Pending"),
        dict(check_in_date="2025-12-31", check_out_date="2026-01-05"),
    ],
)
example(
    jobs.relisting_price_history,
    [
        (1, datetime(2025, 1, 1), datetime(2025, 3, 1), 1, 100, None),
        (1, datetime(2025, 3, 1), datetime(2025, 5, 1), 4, 120, 20),
        (1, datetime(2025, 5, 1), None, 6, 100, -20),
    ],
    listing=[
        *rows_with_values("created_at", "2025-01-01", "2025-02-01"),
        *rows_with_values("price_per_night", 150, 120, created_at="2025-03-01"),
        dict(price_per_night=0, created_at="2025-04-01"),
        *rows_with_values("created_at", "2025-05-01", None),
    ],
)
example(
    jobs.rating_at_booking_time,
    [
        (1, 0, None, None),
        (2, 2, Decimal("3.50"), 2),
        (3, 3, Decimal("3.67"), 4),
        (4, 0, None, None),
    ],
    booking=rows_with_values(
        "booking_date", "2025-03-05", "2025-03-05 00:00:00.000001", "2025-05-01", None
    ),
    review=[
        *rows_with_values("rating", 5, 2, 6),
        *rows_with_values("review_date", "2025-04-01", None, rating=4),
        dict(review_id=1),
    ],
)
example(
    jobs.linked_account_clusters,
    [(user, 1, 3, True) for user in (1, 2, 3)],
    users=[
        dict(email=" Åsa@example.invalid"),
        dict(email="åsa@example.invalid", phone="555-0100"),
        dict(phone="(555) 01 00", status="Suspended"),
        *rows_with_values("phone", "555010", "555010", email=" "),
    ],
)
# Hosts 1, 2 and 3 form a cycle of five-star reviews. Host 4 gives host 1 five stars but gets four.
example(
    jobs.review_rings,
    [(user, 1, 3) for user in (1, 2, 3)],
    property=rows_with_values("host_id", 1, 2, 3, 4),
    listing=rows_with_values("property_id", 1, 2, 3, 4),
    review=[
        *(
            dict(guest_id=a, listing_id=b)
            for a, b in [(1, 2), (2, 3), (3, 1), (4, 1), (4, 4)]
        ),
        dict(guest_id=1, listing_id=4, rating=4),
    ],
)
# Guest 0 has 3 of 1,500 bookings, exactly at the threshold. Guest 3's duplicate rows do not count.
example(
    jobs.approx_booking_heavy_hitters,
    [("guest", 0, 3), ("listing", 1, 1500)],
    booking=[
        *rows_with_values("guest_id", 0, 0, 0, *range(3, 1500)),
        *[dict(booking_id=4, guest_id=3)] * 9,
    ],
)
# The sum of the two largest keys overflows a bigint.
example(
    jobs.cascade_delete_bookings,
    [
        ("booking", 1, 2, 5),
        ("payment", 1, 3, 9),
        ("review", 0, 2, 2**64 - 3),
        ("cancellation", 0, 0, 0),
    ],
    booking=rows_with_values("check_out_date", "2022-12-31", "2023-01-01", None),
    payment=[*rows_with_values("booking_id", 1, 2, 9, None), dict(payment_id=1)],
    review=rows_with_values("review_id", 2**63 - 1, 2**63 - 2, booking_id=3),
    cancellation=[],
)


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_and_compare(name):
        tables, row_filter, expected = EXAMPLES[name]
        for table, rows in tables.items():
            append_parquet_file(base_dir / name, table, rows)
        result_df = getattr(jobs, name)(spark, str(base_dir / name))
        assert_same_rows(collect_tuples(result_df.filter(row_filter)), expected)

    with running_ahead(request, run_and_compare) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(request, worked, name):
    worked[request.node].result()
