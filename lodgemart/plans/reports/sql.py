"""DuckDB reference queries for the reports and the read model."""

from __future__ import annotations


def rounded_ratio_sql(total: str, count: str, precision: int) -> str:
    """Build SQL for ``total / count``, rounded half away from zero in exact integer hundredths."""
    cents = f"(({total}) * 100)::HUGEINT"
    hundredths = (
        f"sign({cents}) * ((2 * abs({cents}) + ({count})) // nullif(2 * ({count}), 0))"
    )
    return f"(({hundredths})::DECIMAL(30,0) * 0.01)::DECIMAL({precision},2)"


BOOKINGS = "(SELECT DISTINCT * FROM booking)"
PAYMENTS = "(SELECT DISTINCT * FROM payment)"
REVIEWS = "(SELECT DISTINCT * FROM review)"
CANCELLATIONS = "(SELECT DISTINCT * FROM cancellation)"
REVENUE_BOOKINGS = "(SELECT DISTINCT * FROM booking WHERE booking_status IN ('Confirmed', 'Completed'))"
STAYS = f"(FROM {REVENUE_BOOKINGS} WHERE check_out_date > check_in_date AND listing_id IS NOT NULL)"
RATED_REVIEWS = "(SELECT DISTINCT * FROM review WHERE rating BETWEEN 1 AND 5)"
LISTINGS_WITH_PROPERTY = "(FROM listing JOIN property USING (property_id))"
HOSTS = "(SELECT user_id AS host_id, full_name AS host_name FROM host JOIN users USING (user_id))"
GUESTS = """(
    SELECT user_id AS guest_id, full_name AS guest_name FROM guest JOIN users USING (user_id))"""
RATINGS = f"""(
    SELECT listing_id, {rounded_ratio_sql("sum(rating)", "count(*)", 3)} AS avg_rating,
           count(*) AS review_count
    FROM {RATED_REVIEWS} GROUP BY listing_id)"""

ACTIVE_LISTINGS_WITH_RATINGS = f"""
SELECT listing_id, title, city, country, price_per_night, max_guests, host_name, avg_rating,
       coalesce(review_count, 0) AS review_count
FROM {LISTINGS_WITH_PROPERTY} JOIN {HOSTS} USING (host_id) LEFT JOIN {RATINGS} USING (listing_id)
WHERE availability_status = 'Available'
"""

TOP_RATED_LISTINGS = f"""
SELECT listing_id, title, city, avg_rating, review_count
FROM {RATINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
WHERE review_count >= 2
ORDER BY avg_rating DESC, review_count DESC, listing_id LIMIT 5
"""

HOST_REVENUE = f"""
SELECT host_name, host_id, count(*) AS total_bookings,
       sum(total_amount)::DECIMAL(20,2) AS total_revenue
FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) JOIN {HOSTS} USING (host_id)
GROUP BY ALL
"""

LISTING_OCCUPANCY = f"""
SELECT *, {rounded_ratio_sql("100 * nights_booked", "days_listed", 20)} AS occupancy_pct
FROM (
    SELECT listing_id, title,
           (SELECT sum(check_out_date - check_in_date) FROM {STAYS} s
            WHERE s.listing_id = offer.listing_id)::BIGINT AS nights_booked,
           greatest(DATE '2026-01-01' - created_at::DATE, 1)::INT AS days_listed
    FROM {LISTINGS_WITH_PROPERTY} offer)
"""

GUEST_CANCELLATIONS = f"""
SELECT guest_name, guest_id, count(*) AS cancellations,
       sum(refund_amount)::DECIMAL(20,2) AS total_refunded
FROM {CANCELLATIONS} JOIN {GUESTS} ON cancelled_by = guest_id
GROUP BY ALL
"""

POPULAR_AMENITIES = """
SELECT amenity_name, count(*) AS listing_count
FROM (SELECT DISTINCT * FROM listing_amenity) JOIN amenity USING (amenity_id)
WHERE listing_id IN (SELECT listing_id FROM listing WHERE availability_status = 'Available')
GROUP BY ALL
"""

MONTHLY_BOOKING_TREND = f"""
SELECT date_trunc('month', booking_date)::TIMESTAMP AS month, count(*) AS bookings,
       sum(total_amount)::DECIMAL(20,2) AS revenue
FROM {REVENUE_BOOKINGS} GROUP BY ALL
"""

CITY_NIGHTLY_PRICES = f"""
SELECT city, count(*) AS listing_count,
       {rounded_ratio_sql("sum(price_per_night)", "count(price_per_night)", 10)} AS avg_price_per_night
FROM {LISTINGS_WITH_PROPERTY} GROUP BY city
"""

PAYMENT_STATUS_BREAKDOWN = f"""
SELECT payment_status, count(*) AS payment_count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM {PAYMENTS} GROUP BY ALL
"""

UNREVIEWED_STAYS = f"""
SELECT guest_name, booking_id, check_out_date
FROM {BOOKINGS} JOIN {GUESTS} USING (guest_id) ANTI JOIN review USING (booking_id)
WHERE booking_status = 'Completed'
"""

BEST_VALUE_LISTINGS = f"""
SELECT title, city, price_per_night, avg_rating, review_count
FROM ({ACTIVE_LISTINGS_WITH_RATINGS})
WHERE city IS NOT NULL
WINDOW same_city AS (PARTITION BY city)
QUALIFY avg_rating >= 4 AND
    price_per_night * count(price_per_night) OVER same_city < sum(price_per_night) OVER same_city
"""

RUN_REPORTS = " UNION ALL ".join(
    f"""SELECT '{report}' AS report, count(*) AS row_count,
               coalesce(sum({column}), 0)::DECIMAL(38,2) AS control_total FROM ({query})"""
    for report, column, query in (
        ("top_rated_listings", "review_count", TOP_RATED_LISTINGS),
        ("host_revenue", "total_revenue", HOST_REVENUE),
        ("listing_occupancy", "nights_booked", LISTING_OCCUPANCY),
        ("guest_cancellations", "cancellations", GUEST_CANCELLATIONS),
        ("popular_amenities", "listing_count", POPULAR_AMENITIES),
        ("monthly_booking_trend", "revenue", MONTHLY_BOOKING_TREND),
        ("city_nightly_prices", "avg_price_per_night", CITY_NIGHTLY_PRICES),
        ("payment_status_breakdown", "total_amount", PAYMENT_STATUS_BREAKDOWN),
        ("unreviewed_stays", "booking_id", UNREVIEWED_STAYS),
        ("best_value_listings", "price_per_night", BEST_VALUE_LISTINGS),
    )
)

REFRESH_LISTING_READ_MODEL = f"""
SELECT listing_id, outcome, if(outcome = 'removed', NULL, review_count) AS review_count,
       if(outcome = 'removed', NULL, avg_rating) AS avg_rating
FROM (
    SELECT *, CASE
        WHEN listing_id IN (SELECT listing_id FROM booking WHERE booking_status = 'Confirmed'
                            AND booking_date >= '2025-12-01') THEN 'removed'
        WHEN listing_id IN (SELECT listing_id FROM {RATED_REVIEWS}
                            WHERE review_date >= '2025-12-01') THEN 'updated'
        ELSE 'kept' END AS outcome
    FROM ({ACTIVE_LISTINGS_WITH_RATINGS}))
"""
