"""DuckDB reference queries for the listing jobs."""

from __future__ import annotations

from lodgemart.plans.reports.sql import (
    BOOKINGS,
    LISTINGS_WITH_PROPERTY,
    RATED_REVIEWS,
    RATINGS,
    STAYS,
    rounded_ratio_sql,
)

_AMENITY_NAMES = """(
    SELECT DISTINCT listing_id, amenity_name FROM listing_amenity JOIN amenity USING (amenity_id)
    WHERE amenity_name IS NOT NULL)"""
_LISTINGS_WITH_CITY = (
    f"(FROM {LISTINGS_WITH_PROPERTY} WHERE country IS NOT NULL AND city IS NOT NULL)"
)
_BOOKED_NIGHTS = f"""(
    SELECT DISTINCT listing_id,
           unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY))::DATE AS night
    FROM {STAYS})"""

HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"


def within(km: float) -> str:
    """Build a SQL predicate for points ``a`` and ``b`` being within ``km`` by haversine distance."""
    return f"""b.latitude BETWEEN a.latitude - {km / 100} AND a.latitude + {km / 100}
        AND 2 * 6371 * asin(least(1, sqrt(
            pow(sin(radians(a.latitude - b.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
                * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= {km}"""


LISTING_SEARCH = f"""
SELECT listing_id, country, city, price_per_night,
       (row_number() OVER (same_city ORDER BY price_per_night, listing_id))::INT AS city_rank,
       count(*) OVER same_city AS city_matches
FROM {_LISTINGS_WITH_CITY}
WHERE availability_status = 'Available' AND price_per_night > 0 AND max_guests >= 2
    AND listing_id IN (SELECT listing_id FROM {_AMENITY_NAMES} WHERE amenity_name = 'Wireless network')
    AND listing_id IN (SELECT listing_id FROM {_AMENITY_NAMES} WHERE amenity_name = 'Cooktop')
    AND listing_id NOT IN (SELECT listing_id FROM {STAYS}
                           WHERE check_in_date < '2026-01-12' AND check_out_date > '2026-01-09')
WINDOW same_city AS (PARTITION BY country, city)
QUALIFY city_rank <= 20
"""

TOP_LISTINGS_PER_CITY = f"""
SELECT listing_id, country, city, (row_number() OVER best)::INT AS city_rank, avg_rating,
       review_count
FROM {RATINGS} JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id) WHERE review_count >= 2
WINDOW best AS (PARTITION BY country, city ORDER BY avg_rating DESC, review_count DESC, listing_id)
QUALIFY city_rank <= 5
"""

SIMILAR_LISTING_CANDIDATES = f"""
WITH sets AS (
    SELECT listing_id, property_id, country, city, list(DISTINCT amenity_id) AS items
    FROM {_LISTINGS_WITH_CITY} JOIN listing_amenity USING (listing_id) SEMI JOIN amenity USING (amenity_id)
    WHERE availability_status = 'Available' GROUP BY ALL)
SELECT a.listing_id, b.listing_id AS similar_listing_id,
       len(list_intersect(a.items, b.items)) / len(list_distinct(a.items || b.items)) AS similarity
FROM sets a JOIN sets b USING (country, city)
WHERE a.property_id <> b.property_id AND similarity >= 0.4
"""

CITY_MONTHLY_OCCUPANCY = f"""
WITH offered AS (
    SELECT listing_id, country, city,
           unnest(range(greatest(created_at::DATE, DATE '2022-01-01'), DATE '2026-01-01',
                        INTERVAL 1 DAY))::DATE AS night
    FROM {LISTINGS_WITH_PROPERTY})
SELECT country, city, date_trunc('month', night)::DATE AS month, count(*) AS offered_nights,
       count(taken) AS occupied_nights,
       {rounded_ratio_sql("100 * count(taken)", "count(*)", 5)} AS occupancy_pct
FROM offered LEFT JOIN (SELECT *, true AS taken FROM {_BOOKED_NIGHTS}) USING (listing_id, night)
GROUP BY 1, 2, 3
"""

LISTING_VACANCY_GAPS = f"""
SELECT listing_id, night + 1 AS gap_start, gap_end, (gap_end - night - 1)::INT AS gap_nights
FROM (SELECT *, lead(night) OVER (PARTITION BY listing_id ORDER BY night) AS gap_end FROM {_BOOKED_NIGHTS})
WHERE gap_nights > 0
"""

RELISTING_PRICE_HISTORY = """
WITH relistings AS (
    FROM listing WHERE property_id IS NOT NULL AND created_at IS NOT NULL AND price_per_night > 0
    QUALIFY listing_id = max(listing_id) OVER (PARTITION BY property_id, created_at)),
changes AS (
    SELECT *, price_per_night - lag(price_per_night) OVER (
        PARTITION BY property_id ORDER BY created_at) AS price_change
    FROM relistings QUALIFY price_change IS DISTINCT FROM 0)
SELECT property_id, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY property_id ORDER BY created_at) AS valid_to,
       listing_id, price_per_night, price_change
FROM changes
"""

NEARBY_PRICE_COMPARISON = f"""
WITH offers AS (
    FROM {LISTINGS_WITH_PROPERTY} WHERE availability_status = 'Available' AND price_per_night > 0 AND {HAS_VALID_COORDINATES}),
rivals AS (
    SELECT a.listing_id, b.price_per_night AS price
    FROM offers a JOIN offers b ON a.property_id <> b.property_id AND {within(0.5)})
SELECT listing_id, count(price) AS competitors,
       count(*) FILTER (price < price_per_night) AS cheaper_competitors,
       {rounded_ratio_sql("sum(price)", "count(price)", 10)} AS avg_competitor_price
FROM offers LEFT JOIN rivals USING (listing_id) GROUP BY listing_id
"""

AMENITY_PRICE_PREMIUM = f"""
WITH relative_prices AS (
    SELECT listing_id, price_per_night::DOUBLE
               / median(price_per_night::DOUBLE) OVER (PARTITION BY country, city) AS ratio
    FROM {_LISTINGS_WITH_CITY} WHERE price_per_night > 0)
SELECT amenity_name, count(*) AS listing_count, avg(ratio) AS mean_with,
       (SELECT avg(ratio) FROM relative_prices WHERE listing_id NOT IN (
            SELECT listing_id FROM {_AMENITY_NAMES} m WHERE m.amenity_name = n.amenity_name)
       ) AS mean_without
FROM relative_prices JOIN {_AMENITY_NAMES} n USING (listing_id) GROUP BY amenity_name
"""

FREQUENT_AMENITY_BUNDLES = f"""
WITH RECURSIVE available AS (FROM listing WHERE availability_status = 'Available'),
offers AS MATERIALIZED (FROM {_AMENITY_NAMES} SEMI JOIN available USING (listing_id)),
bundles(listing_id, names) AS (
    SELECT listing_id, [amenity_name] FROM offers
    UNION ALL
    SELECT listing_id, list_append(names, amenity_name)
    FROM bundles JOIN offers USING (listing_id) WHERE amenity_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, amenity_name)
        >= (SELECT greatest(5, 0.03 * count(*)) FROM available))
SELECT array_to_string(names, '|') AS bundle, len(names)::INT AS bundle_size,
       count(*) AS listing_count
FROM bundles WHERE len(names) > 1 GROUP BY names
"""

RATING_AT_BOOKING_TIME = f"""
SELECT b.booking_id, count(rating) AS prior_reviews,
       {rounded_ratio_sql("sum(rating)", "count(rating)", 3)} AS prior_avg_rating,
       max({{'at': review_date, 'id': review_id, 'stars': rating}}).stars AS latest_rating
FROM {BOOKINGS} b LEFT JOIN {RATED_REVIEWS} r ON r.listing_id = b.listing_id AND review_date < booking_date
GROUP BY b.booking_id
"""
