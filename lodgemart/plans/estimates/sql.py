"""DuckDB reference queries that compute exact values for the approximate aggregates."""

from __future__ import annotations

from lodgemart.plans.reports.sql import (
    BOOKINGS,
    REVENUE_BOOKINGS,
    LISTINGS_WITH_PROPERTY,
)

EXACT_DISTINCT_GUESTS = f"""
SELECT country, month, count(DISTINCT guest_id) AS guests
FROM (SELECT country, date_trunc('month', booking_date)::DATE AS month, guest_id
      FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
      WHERE country IS NOT NULL AND guest_id IS NOT NULL AND booking_date IS NOT NULL)
GROUP BY ROLLUP (country, month) HAVING guests > 0
"""

SORTED_BOOKING_VALUES = f"""
SELECT country, city, list(total_amount ORDER BY total_amount) AS amounts
FROM {REVENUE_BOOKINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) WHERE total_amount IS NOT NULL GROUP BY ALL
"""

APPROX_BOOKING_HEAVY_HITTERS = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {kind}_id AS entity_id, count(*) AS bookings
        FROM {BOOKINGS} WHERE {kind}_id IS NOT NULL GROUP BY {kind}_id
        QUALIFY count(*) >= 0.002 * sum(count(*)) OVER ()"""
    for kind in ("listing", "guest")
)
