"""DuckDB SQL equivalents of the graph jobs."""

from __future__ import annotations

from lodgemart.plans.listings.sql import HAS_VALID_COORDINATES, within
from lodgemart.plans.reports.sql import (
    REVENUE_BOOKINGS,
    LISTINGS_WITH_PROPERTY,
    RATED_REVIEWS,
)

ITERATIONS = range(1, 11)

LINKED_ACCOUNT_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email ' || lower(trim(email, ' ')) AS contact FROM users
    WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT user_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM users
    WHERE length(digits) >= 7),
links AS MATERIALIZED (
    SELECT a.user_id AS one, b.user_id AS other
    FROM contacts a JOIN contacts b USING (contact) WHERE a.user_id <> b.user_id),
reach(user_id, one) AS (
    SELECT one, one FROM links UNION SELECT user_id, other FROM reach JOIN links USING (one))
SELECT user_id, cluster_id, count(*) OVER members AS cluster_size,
       bool_or(status IS NOT DISTINCT FROM 'Suspended') OVER members AS has_suspended
FROM (SELECT user_id, min(one) AS cluster_id FROM reach GROUP BY ALL) JOIN users USING (user_id)
WINDOW members AS (PARTITION BY cluster_id)
"""

REVIEW_RINGS = f"""
WITH RECURSIVE arrows AS MATERIALIZED (
    SELECT DISTINCT guest_id AS tail, host_id AS head FROM review JOIN {LISTINGS_WITH_PROPERTY} USING (listing_id)
    WHERE rating = 5 AND guest_id <> host_id AND guest_id IN (SELECT host_id FROM property)),
reach(origin, tail) AS (
    FROM arrows UNION SELECT origin, head FROM reach JOIN arrows USING (tail))
SELECT there.origin AS user_id, min(there.tail) AS ring_id, count(*) AS ring_size
FROM reach there JOIN reach back ON back.origin = there.tail AND back.tail = there.origin
GROUP BY ALL
"""

_PAGERANK_CTES = "".join(
    f""", ranks_{n} AS MATERIALIZED (
    SELECT other AS node, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score / degree) AS score
    FROM edges JOIN ranks_{n - 1} USING (node) JOIN nodes USING (node) GROUP BY other)"""
    for n in ITERATIONS
)

LISTING_PAGERANK = f"""
WITH pairs AS (
    SELECT DISTINCT 'guest ' || guest_id AS a, 'listing ' || listing_id AS b FROM {REVENUE_BOOKINGS}
    WHERE guest_id IS NOT NULL AND listing_id IS NOT NULL),
edges(node, other) AS MATERIALIZED (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
nodes AS MATERIALIZED (SELECT node, count(*) AS degree FROM edges GROUP BY node),
ranks_0 AS (SELECT node, 1 / count(*) OVER () AS score FROM nodes){_PAGERANK_CTES}
SELECT split_part(node, ' ', 2)::BIGINT AS listing_id, degree AS guests, score
FROM ranks_{ITERATIONS[-1]} JOIN nodes USING (node) WHERE node LIKE 'listing %'
"""

_BIAS_CTES = "".join(
    f""", listings_{n} AS MATERIALIZED (
    SELECT listing_id, count(*) AS review_count, sum(excess - effect) / (count(*) + 5) AS effect
    FROM centred JOIN guests_{n - 1} USING (guest_id) GROUP BY listing_id
), guests_{n} AS MATERIALIZED (
    SELECT guest_id, sum(excess - effect) / (count(*) + 5) AS effect
    FROM centred JOIN listings_{n} USING (listing_id) GROUP BY guest_id)"""
    for n in ITERATIONS
)

BIAS_ADJUSTED_RATINGS = f"""
WITH centred AS MATERIALIZED (
    SELECT guest_id, listing_id, rating, rating - avg(rating) OVER () AS excess FROM {RATED_REVIEWS}
    WHERE guest_id IS NOT NULL AND listing_id IS NOT NULL),
guests_0 AS (SELECT DISTINCT guest_id, 0 AS effect FROM centred){_BIAS_CTES}
SELECT listing_id, review_count, (SELECT avg(rating) FROM centred) + effect AS adjusted_rating
FROM listings_{ITERATIONS[-1]}
"""

PROPERTY_DENSITY_CLUSTERS = f"""
WITH RECURSIVE places AS (FROM property WHERE {HAS_VALID_COORDINATES}),
near AS MATERIALIZED (
    SELECT a.property_id, b.property_id AS other FROM places a JOIN places b ON {within(0.3)}),
from_cores AS MATERIALIZED (FROM near QUALIFY count(*) OVER (PARTITION BY property_id) >= 5),
reach(origin, property_id) AS (
    SELECT property_id, property_id FROM from_cores
    UNION
    SELECT origin, other FROM reach JOIN from_cores USING (property_id))
SELECT property_id,
       CASE WHEN property_id IN (SELECT property_id FROM from_cores) THEN 'core'
            WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
       cluster_id
FROM places LEFT JOIN (SELECT property_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
    USING (property_id)
"""
