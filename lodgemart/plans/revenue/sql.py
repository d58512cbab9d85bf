"""DuckDB reference queries for the revenue and demand jobs."""

from __future__ import annotations

from lodgemart.plans.reports.sql import (
    BOOKINGS,
    CANCELLATIONS,
    REVENUE_BOOKINGS,
    PAYMENTS,
    LISTINGS_WITH_PROPERTY,
    RATED_REVIEWS,
    rounded_ratio_sql,
)

_REFUNDS = f"""(
    SELECT sum(refund_amount) FROM {CANCELLATIONS} c WHERE c.booking_id = b.booking_id)"""

HOST_SCORECARD = f"""
WITH earned AS (
    SELECT host_id, count(*) AS bookings, sum(total_amount) AS revenue
    FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) GROUP BY ALL),
rated AS (
    SELECT host_id, count(*) AS reviews, sum(rating) AS stars
    FROM {RATED_REVIEWS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) GROUP BY ALL)
SELECT user_id AS host_id,
       (SELECT count(*) FROM property WHERE host_id = user_id) AS property_count,
       (SELECT count(*) FROM {LISTINGS_WITH_PROPERTY} WHERE host_id = user_id) AS listing_count,
       coalesce(bookings, 0) AS total_bookings,
       coalesce(revenue, 0)::DECIMAL(20,2) AS total_revenue,
       coalesce(reviews, 0) AS review_count, {rounded_ratio_sql("stars", "reviews", 3)} AS avg_rating,
       (SELECT count(DISTINCT booking_id)
        FROM cancellation JOIN booking USING (booking_id) JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
        WHERE host_id = user_id AND cancelled_by = host_id) AS host_cancellations
FROM host LEFT JOIN earned ON earned.host_id = user_id LEFT JOIN rated ON rated.host_id = user_id
"""

HOST_REVENUE_CONCENTRATION = f"""
SELECT host_id, revenue, row_number() OVER ranked AS revenue_rank,
       (sum(revenue) OVER ranked)::DECIMAL(30,2) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT host_id, sum(total_amount)::DECIMAL(20,2) AS revenue
      FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) GROUP BY ALL)
WHERE host_id IS NOT NULL AND revenue > 0
WINDOW ranked AS (ORDER BY revenue DESC, host_id)
"""

BOOKING_FACT_TABLE = f"""
SELECT booking_id, guest_id, listing_id, host_id, city, booking_status,
       if(check_out_date > check_in_date, check_out_date - check_in_date, NULL)::INT AS nights,
       total_amount,
       coalesce((SELECT sum(amount) FROM {PAYMENTS} p WHERE p.booking_id = b.booking_id
                 AND payment_status = 'Completed'), 0)::DECIMAL(20,2) AS paid,
       coalesce({_REFUNDS}, 0)::DECIMAL(20,2) AS refunded,
       (SELECT rating FROM {RATED_REVIEWS} r WHERE r.booking_id = b.booking_id
        ORDER BY review_date DESC NULLS LAST, review_id DESC LIMIT 1) AS rating
FROM {BOOKINGS} b LEFT JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
"""

REVENUE_ROLLUP = " UNION ALL BY NAME ".join(
    f"""SELECT '{grain}' AS grain, {columns} count(*) AS bookings,
               count(DISTINCT guest_id) AS guests,
               coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
        FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) GROUP BY {columns} grain"""
    for grain, columns in {
        "city": "country, state, city,",
        "state": "country, state,",
        "country": "country,",
        "all": "",
    }.items()
)

CITY_REVENUE_GROWTH = f"""
WITH earned AS (
    SELECT country, city, date_trunc('month', booking_date)::DATE AS month, total_amount
    FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
    WHERE year(booking_date) BETWEEN 2022 AND 2025 AND country IS NOT NULL AND city IS NOT NULL),
calendar AS (
    SELECT country, city,
           unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT country, city FROM earned)),
series AS (
    SELECT country, city, month, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
    FROM calendar LEFT JOIN earned USING (country, city, month) GROUP BY ALL)
SELECT *, (sum(revenue) OVER (timeline ROWS 2 PRECEDING))::DECIMAL(20,2) AS trailing_revenue,
       if(lag(revenue, 12) OVER timeline > 0,
          (revenue - lag(revenue, 12) OVER timeline)::DOUBLE
              / (lag(revenue, 12) OVER timeline)::DOUBLE,
          NULL) AS yearly_growth
FROM series WINDOW timeline AS (PARTITION BY country, city ORDER BY month)
"""

BOOKING_PACE = f"""
WITH views AS (
    SELECT night::DATE AS stay_date, unnest([0, 7, 30, 90]) AS days_ahead
    FROM range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 DAY) calendar(night)),
nights AS (
    SELECT unnest(range(greatest(check_in_date, DATE '2022-01-01'),
                        least(check_out_date, DATE '2026-01-01'),
                        INTERVAL 1 DAY))::DATE AS stay_date,
           booking_date::DATE AS made,
           (SELECT min(cancellation_date)::DATE FROM cancellation c
            WHERE c.booking_id = b.booking_id) AS cancelled
    FROM {BOOKINGS} b WHERE check_out_date > check_in_date)
SELECT stay_date, days_ahead,
       count(*) FILTER (made <= stay_date - days_ahead
                        AND (cancelled <= stay_date - days_ahead) IS NOT TRUE) AS on_the_books
FROM views LEFT JOIN nights USING (stay_date) GROUP BY ALL
"""

CANCELLATION_BY_LEAD_TIME = f"""
SELECT CASE WHEN lead BETWEEN 0 AND 6 THEN '0-6' WHEN lead BETWEEN 7 AND 29 THEN '7-29'
            WHEN lead BETWEEN 30 AND 89 THEN '30-89' WHEN lead >= 90 THEN '90+'
            ELSE 'unknown' END AS lead_band,
       count(*) AS bookings, count(*) FILTER (booking_status = 'Cancelled') AS cancelled,
       cancelled / bookings AS cancellation_rate,
       coalesce(sum(refunds) FILTER (booking_status = 'Cancelled'), 0)::DECIMAL(20,2) AS refunded
FROM (SELECT *, check_in_date - booking_date::DATE AS lead, {_REFUNDS} AS refunds
      FROM {BOOKINGS} b)
GROUP BY lead_band
"""
