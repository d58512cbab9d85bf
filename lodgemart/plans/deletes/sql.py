"""DuckDB reference queries for the delete jobs."""

from __future__ import annotations

from lodgemart.plans.feed.sql import REPLAY_CTES

_CHILDREN = ("payment", "review", "cancellation")


def _purge_summary_sql(deleted_bookings_sql: str, *tables: str) -> str:
    deleted_ids = f"(SELECT booking_id FROM {deleted_bookings_sql})"
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) FILTER (gone) AS rows_removed,
                   count(*) FILTER (NOT gone) AS rows_left,
                   coalesce(sum({table}_id) FILTER (NOT gone), 0)::DECIMAL(38,0) AS key_sum
            FROM (SELECT DISTINCT {table}_id, (booking_id IN {deleted_ids}) IS TRUE AS gone
                  FROM {table})""" for table in tables
    )


CASCADE_DELETE_BOOKINGS = _purge_summary_sql(
    "booking WHERE check_out_date < '2023-01-01'", "booking", *_CHILDREN
)

CASCADE_FEED_DELETES = f"""{REPLAY_CTES},
vanished AS (
    SELECT DISTINCT booking_id FROM replayed
    QUALIFY lag(present) OVER (PARTITION BY booking_id ORDER BY turn) AND NOT present)
SELECT 'booking' AS table_name, (SELECT count(*) FROM vanished) AS rows_removed,
       count(*) AS rows_left, coalesce(sum(booking_id), 0)::DECIMAL(38,0) AS key_sum
FROM (FROM replayed QUALIFY turn = max(turn) OVER (PARTITION BY booking_id) AND present)
UNION ALL {_purge_summary_sql("vanished", *_CHILDREN)}
"""

_BLOCKING_REFERENCES = " UNION ALL ".join(
    f"""SELECT DISTINCT '{table}' AS table_name, '{column}' AS rule_name,
               {table}_id::VARCHAR AS row_key, d.user_id
        FROM {table} t JOIN doomed_{parent} d ON t.{column} = d.{parent_key}"""
    for table, column, parent, parent_key in (
        ("booking", "guest_id", "guests", "user_id"),
        ("booking", "listing_id", "listings", "listing_id"),
        ("booking", "admin_id", "admins", "user_id"),
        ("review", "guest_id", "guests", "user_id"),
        ("review", "listing_id", "listings", "listing_id"),
        ("cancellation", "cancelled_by", "users", "user_id"),
    )
)

_USER_DELETION_CTES = f"""
WITH doomed_users AS (FROM users WHERE status = 'Deactivated'),
doomed_admins AS (FROM doomed_users WHERE admin_role IS NOT NULL),
doomed_guests AS (FROM guest SEMI JOIN doomed_users USING (user_id)),
doomed_hosts AS (FROM host SEMI JOIN doomed_users USING (user_id)),
doomed_properties AS (FROM property JOIN doomed_hosts ON host_id = user_id),
doomed_listings AS (FROM listing JOIN doomed_properties USING (property_id)),
doomed_links AS (
    FROM (SELECT DISTINCT * FROM listing_amenity) JOIN doomed_listings USING (listing_id)),
blocking AS ({_BLOCKING_REFERENCES})
"""

DELETE_BLOCKERS = (
    _USER_DELETION_CTES + "SELECT table_name, rule_name, row_key FROM blocking"
)


def _removed(cte_suffix: str) -> str:
    return f"(SELECT count(*) FROM doomed_{cte_suffix} d WHERE d.user_id = u.user_id AND u.deleted)"


CASCADE_DELETE_USERS = f"""{_USER_DELETION_CTES}
SELECT user_id, deleted, {_removed("guests")} + {_removed("hosts")} AS role_rows,
       {_removed("properties")} AS property_rows, {_removed("listings")} AS listing_rows,
       {_removed("links")} AS amenity_links
FROM (SELECT user_id, user_id NOT IN (SELECT user_id FROM blocking) AS deleted FROM doomed_users) u
"""

CASCADE_DELETE_CATALOG = """
WITH saunas AS (FROM amenity WHERE amenity_name = 'Sauna'),
links AS (SELECT DISTINCT * FROM listing_amenity),
inactive AS (
    SELECT (SELECT count(DISTINCT booking_id) FROM booking b WHERE b.listing_id = l.listing_id)
           + (SELECT count(DISTINCT review_id) FROM review r WHERE r.listing_id = l.listing_id)
               AS uses,
           (SELECT count(*) FROM (FROM links ANTI JOIN saunas USING (amenity_id)) k
            WHERE k.listing_id = l.listing_id) AS link_count
    FROM listing l WHERE availability_status = 'Inactive'),
attempts(request, matched_rows, blocking_rows, link_count) AS (
    SELECT 'retired_amenities', count(*), 0,
           (SELECT count(*) FROM links SEMI JOIN saunas USING (amenity_id)) FROM saunas
    UNION ALL
    SELECT 'inactive_listings', count(*), coalesce(sum(uses), 0), sum(link_count) FROM inactive
    UNION ALL
    SELECT 'unused_listings', count(*), 0, sum(link_count) FROM inactive
    WHERE uses = 0 AND (SELECT sum(uses) FROM inactive) > 0)
SELECT request, matched_rows, blocking_rows::BIGINT AS blocking_rows,
       blocking_rows = 0 AS committed,
       if(committed, coalesce(link_count, 0), 0)::BIGINT AS links_removed
FROM attempts
"""
