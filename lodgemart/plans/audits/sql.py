"""DuckDB reference queries for the audit jobs."""

from __future__ import annotations

from lodgemart.plans.reports.sql import (
    BOOKINGS,
    CANCELLATIONS,
    PAYMENTS,
    LISTINGS_WITH_PROPERTY,
    REVIEWS,
    STAYS,
)

OVERLAPPING_STAYS = f"""
WITH rivals AS (
    SELECT a.booking_id, a.listing_id, count(*) AS overlap_count
    FROM {STAYS} a JOIN {STAYS} b
        ON a.listing_id = b.listing_id AND a.booking_id <> b.booking_id
        AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
    GROUP BY ALL),
nights AS (
    SELECT booking_id, listing_id,
           unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY)) AS night
    FROM {STAYS}),
shared AS (FROM nights QUALIFY count(*) OVER (PARTITION BY listing_id, night) > 1)
SELECT booking_id, listing_id, overlap_count, count(*)::INT AS shared_nights
FROM rivals JOIN shared USING (booking_id, listing_id) GROUP BY ALL
"""

BOOKING_TERMS_AUDIT = f"""
WITH booked AS (
    SELECT *, (check_out_date - check_in_date) * price_per_night::DECIMAL(20,2) AS list_price
    FROM {BOOKINGS} JOIN listing USING (listing_id))
SELECT booking_id, 'over_capacity' AS finding, max_guests::DECIMAL(20,2) AS expected,
       no_of_guests::DECIMAL(20,2) AS actual
FROM booked WHERE no_of_guests > max_guests
UNION ALL
SELECT booking_id, 'amount_differs', list_price::DECIMAL(20,2), total_amount
FROM booked WHERE check_out_date > check_in_date AND total_amount <> list_price
"""

REVIEW_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"""SELECT review_id, '{finding}' AS finding, booking_id
        FROM {REVIEWS} r JOIN {BOOKINGS} b USING (booking_id) WHERE {condition}"""
    for finding, condition in {
        "other_guest": "r.guest_id <> b.guest_id",
        "other_listing": "r.listing_id <> b.listing_id",
        "not_completed": "booking_status <> 'Completed'",
        "before_check_out": "review_date::DATE < check_out_date",
        "second_review": """EXISTS (
            FROM review e WHERE e.booking_id = r.booking_id AND e.review_id < r.review_id)""",
    }.items()
)

_BOOKING_CANCELLATIONS = f"FROM {CANCELLATIONS} c WHERE c.booking_id = b.booking_id"

CANCELLATION_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"""SELECT booking_id, '{finding}' AS finding
        FROM {BOOKINGS} b LEFT JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) WHERE {condition}"""
    for finding, condition in {
        "no_record": f"booking_status = 'Cancelled' AND NOT EXISTS ({_BOOKING_CANCELLATIONS})",
        "not_cancelled": f"booking_status IS DISTINCT FROM 'Cancelled' AND EXISTS ({_BOOKING_CANCELLATIONS})",
        "refund_above_total": f"(SELECT sum(refund_amount) {_BOOKING_CANCELLATIONS}) > total_amount",
        "before_booking": f"EXISTS ({_BOOKING_CANCELLATIONS} AND cancellation_date < booking_date)",
        "by_stranger": f"""EXISTS (
            {_BOOKING_CANCELLATIONS} AND NOT list_contains([guest_id, admin_id, host_id], cancelled_by))""",
    }.items()
)

STALE_BOOKED_LISTINGS = """
SELECT listing_id, last_check_out, (DATE '2026-01-01' - last_check_out)::INT AS idle_days
FROM (
    SELECT listing_id, (
        SELECT max(check_out_date) FROM booking b
        WHERE b.listing_id = l.listing_id AND check_out_date <= '2026-01-01'
            AND booking_status IN ('Confirmed', 'Completed')) AS last_check_out
    FROM listing l
    WHERE availability_status = 'Booked' AND NOT EXISTS (
        FROM booking b WHERE b.listing_id = l.listing_id AND check_out_date > '2026-01-01'
            AND booking_status = 'Confirmed'))
"""

PAYMENT_RECONCILIATION = f"""
WITH owed AS (
    SELECT booking_id, true AS booked,
           if(booking_status IN ('Confirmed', 'Completed'), total_amount, 0)::DECIMAL(20,2) AS due
    FROM {BOOKINGS}),
accounts AS (
    SELECT booking_id, booked, due, count(payment_id) AS payment_count,
           coalesce(sum(amount) FILTER (payment_status = 'Completed'), 0)::DECIMAL(20,2) AS paid
    FROM owed FULL JOIN {PAYMENTS} USING (booking_id)
    WHERE booking_id IS NOT NULL GROUP BY ALL)
SELECT booking_id, payment_count, paid, due, (due - paid)::DECIMAL(20,2) AS balance,
       CASE WHEN booked IS NULL THEN 'no_booking' WHEN due IS NULL THEN 'no_total'
            WHEN due = paid THEN 'settled' WHEN due > paid THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
FROM accounts
"""

DUPLICATE_CHARGES = f"""
SELECT payment_id, lag(payment_id) OVER charge AS previous_payment_id, booking_id, amount
FROM {PAYMENTS}
WHERE payment_status = 'Completed' AND booking_id IS NOT NULL AND amount IS NOT NULL
    AND payment_date IS NOT NULL
WINDOW charge AS (PARTITION BY booking_id, amount ORDER BY payment_date, payment_id)
QUALIFY epoch_us(payment_date) - epoch_us(lag(payment_date) OVER charge) <= 600000000
"""

PAYMENT_RETRY_RECOVERY = f"""
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY payment_date, payment_id) AS turn
    FROM {PAYMENTS} WHERE booking_id IS NOT NULL AND payment_date IS NOT NULL),
failures AS (
    FROM attempts WHERE payment_status = 'Failed'
    QUALIFY turn = min(turn) OVER (PARTITION BY booking_id)),
waits AS (
    SELECT payment_method, (
        SELECT epoch_us(min(a.payment_date)) FROM attempts a
        WHERE a.booking_id = f.booking_id AND a.turn > f.turn AND a.payment_status = 'Completed'
    ) - epoch_us(payment_date) AS wait
    FROM failures f)
SELECT payment_method, count(*) AS failed_bookings, count(wait) AS recovered_bookings,
       median(wait) / 1e6 AS median_wait_seconds
FROM waits GROUP BY ALL
"""
