"""DuckDB reference queries for each stream's expected result after all input is processed."""

from __future__ import annotations

from lodgemart.plans.feed.sql import FEED_LINE_CTES, MERGE_BOOKING_CHANGES
from lodgemart.plans.loading.sql import MARK_LISTINGS_BOOKED
from lodgemart.plans.reports.sql import (
    BOOKINGS,
    REVENUE_BOOKINGS,
    HOST_REVENUE,
    MONTHLY_BOOKING_TREND,
    PAYMENTS,
    RATED_REVIEWS,
    RATINGS,
    rounded_ratio_sql,
)

STREAM_BOOKING_CHANGES = MERGE_BOOKING_CHANGES

STREAM_MONTHLY_BOOKING_TREND = MONTHLY_BOOKING_TREND

STREAM_HOST_REVENUE = f"""
SELECT host_id, host_name, total_bookings, total_revenue FROM ({HOST_REVENUE})
"""

STREAM_LISTING_AVAILABILITY = f"""
SELECT listing_id, availability_status, availability_status IS DISTINCT FROM old_status AS changed
FROM ({MARK_LISTINGS_BOOKED})
"""

STREAM_BOOKING_INGEST = f"""
WITH {FEED_LINE_CTES}
SELECT listing_id, count(feed_seq) AS new_bookings,
       if(bool_or(booking_status = 'Confirmed'), 'Booked', availability_status)
           AS availability_status
FROM listing LEFT JOIN (FROM settled WHERE outcome = 'accepted') USING (listing_id)
GROUP BY listing_id, listing.availability_status
"""

STREAM_LISTING_RATINGS = f"""
WITH latest AS (
    FROM {RATED_REVIEWS} QUALIFY 10 >= row_number() OVER (
        PARTITION BY listing_id ORDER BY review_date DESC NULLS LAST, review_id DESC))
SELECT listing_id, review_count, avg_rating,
       {rounded_ratio_sql("sum(rating)", "count(*)", 3)} AS recent_rating
FROM latest JOIN {RATINGS} USING (listing_id) GROUP BY 1, 2, 3
"""

STREAM_PAYMENT_HEALTH = f"""
SELECT window_start, payment_method, count(*) AS payments,
       count(*) FILTER (payment_status = 'Failed') AS failed,
       coalesce(sum(amount) FILTER (payment_status = 'Completed'), 0)::DECIMAL(20,2) AS collected
FROM (SELECT *, payment_date::DATE - unnest(range(7))::INT AS window_start FROM {PAYMENTS})
WHERE window_start IS NOT NULL GROUP BY ALL
"""

STREAM_UNPAID_BOOKINGS = f"""
SELECT *, payment_id IS NULL AS unpaid
FROM (
    SELECT booking_id, (
        SELECT payment_id FROM payment p
        WHERE p.booking_id = b.booking_id AND payment_status = 'Completed'
            AND payment_date BETWEEN booking_date AND booking_date + INTERVAL 24 HOURS
        ORDER BY payment_date, payment_id LIMIT 1) AS payment_id
    FROM {REVENUE_BOOKINGS} b WHERE booking_date IS NOT NULL)
"""

STREAM_REVIEW_REMINDERS = f"""
SELECT booking_id, guest_id, check_out_date + 7 AS remind_on
FROM {BOOKINGS} b
WHERE booking_status = 'Completed' AND guest_id IS NOT NULL AND remind_on <= '2026-01-01'
    AND NOT EXISTS (FROM review r WHERE r.booking_id = b.booking_id
                    AND (review_date IS NULL OR review_date < check_out_date + 7))
"""

STREAM_GUEST_BOOKING_SESSIONS = f"""
WITH paced AS (
    SELECT *, (booking_date < lag(booking_date) OVER timeline + INTERVAL 30 MINUTES)
                  IS NOT TRUE AS opens
    FROM {BOOKINGS} WHERE guest_id IS NOT NULL AND booking_date IS NOT NULL
    WINDOW timeline AS (PARTITION BY guest_id ORDER BY booking_date))
SELECT guest_id, min(booking_date) AS first_booked, max(booking_date) AS last_booked,
       count(*) AS bookings, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY guest_id ORDER BY booking_date) AS burst
      FROM paced)
GROUP BY guest_id, burst HAVING bookings >= 2
"""
