"""DuckDB reference queries for the account and guest jobs."""

from __future__ import annotations

from lodgemart.plans.reports.sql import (
    BOOKINGS,
    REVENUE_BOOKINGS,
    LISTINGS_WITH_PROPERTY,
)

_GUEST_BOOKINGS = (
    f"(FROM {REVENUE_BOOKINGS} WHERE guest_id IS NOT NULL AND booking_date IS NOT NULL)"
)

USER_ROLE_MIX = """
SELECT year(created_at)::INT AS signup_year,
       user_id IN (SELECT user_id FROM guest) AS is_guest,
       user_id IN (SELECT user_id FROM host) AS is_host, admin_role IS NOT NULL AS is_admin,
       count(*) AS accounts, count(*) FILTER (status = 'Active') AS active_accounts
FROM users GROUP BY 1, 2, 3, 4
"""

ADMIN_WORKLOAD = f"""
SELECT user_id AS admin_id, admin_role, count(booking_id) AS bookings,
       count(*) FILTER (booking_status = 'Pending') AS pending,
       count(*) FILTER (guest_id = user_id OR host_id = user_id) AS own_bookings,
       (SELECT count(DISTINCT cancellation_id) FROM cancellation
        WHERE cancelled_by = user_id) AS cancellations_made
FROM users LEFT JOIN {BOOKINGS} b ON b.admin_id = user_id LEFT JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
WHERE admin_role IS NOT NULL GROUP BY user_id, admin_role
"""

GUEST_COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, date_trunc('month', min(booking_date) OVER (PARTITION BY guest_id))::DATE
               AS cohort_month
    FROM {_GUEST_BOOKINGS}),
sizes AS (SELECT cohort_month, count(DISTINCT guest_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, booking_date)::INT AS months_since,
       count(DISTINCT guest_id) AS active_guests, cohort_size,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
FROM members JOIN sizes USING (cohort_month) GROUP BY ALL
"""

GUEST_VALUE_SCORES = f"""
SELECT * EXCLUDE (guests),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // guests)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY bookings) - 1) // guests)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // guests)::INT AS spend_score
FROM (
    SELECT guest_id, (DATE '2026-01-01' - max(booking_date)::DATE)::INT AS recency_days,
           count(*) AS bookings, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS spend,
           count(*) OVER () AS guests
    FROM {_GUEST_BOOKINGS} WHERE booking_date < '2026-01-01' GROUP BY guest_id)
"""

GUEST_BOOKING_HISTORY = f"""
SELECT booking_id, guest_id, row_number() OVER history AS booking_number,
       (booking_date::DATE - (lag(booking_date) OVER history)::DATE)::INT AS days_since_previous,
       coalesce(sum(total_amount) OVER history, 0)::DECIMAL(20,2) AS running_spend,
       listing_id IS NOT NULL AND row_number() OVER visits > 1 AS return_visit
FROM {_GUEST_BOOKINGS}
WINDOW history AS (PARTITION BY guest_id ORDER BY booking_date, booking_id),
       visits AS (PARTITION BY guest_id, listing_id ORDER BY booking_date, booking_id)
"""
