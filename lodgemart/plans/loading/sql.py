"""DuckDB reference queries for the results of the loading jobs."""

from __future__ import annotations

import re

from lodgemart.model import TABLES
from lodgemart.plans.integrity.sql import KEYS, ORPHAN, ROW_RULES, UNIQUE, violates_any
from lodgemart.plans.reports.sql import BOOKINGS, RUN_REPORTS


def _prefix_table_names(sql: str, prefix: str) -> str:
    """Rewrite the SQL to read ``<prefix>_<table>`` in place of each landed table."""
    return re.sub(rf"\b(FROM|JOIN) ({'|'.join(KEYS)})\b", rf"\1 {prefix}_\2", sql)


def _validation_ctes(table: str) -> str:
    unique_column = UNIQUE.get(table)
    key = KEYS[table]
    is_conflict = f"{unique_column} IS NOT NULL AND {key} > min({key}) OVER (PARTITION BY {unique_column}, fault)"
    return f"""
    judged_{table} AS MATERIALIZED (
        SELECT * EXCLUDE (fault),
               coalesce(fault, if({is_conflict if unique_column else "false"}, 'clashing', 'loaded')) AS verdict
        FROM (
            SELECT *, CASE WHEN {violates_any(table, ROW_RULES)} THEN 'broken'
                           WHEN {_prefix_table_names(violates_any(table, ORPHAN), "sound")} THEN 'orphaned'
                      END AS fault
            FROM (SELECT DISTINCT * FROM {table}))),
    sound_{table} AS (SELECT * EXCLUDE (verdict) FROM judged_{table} WHERE verdict = 'loaded')"""


_LOAD_CTES = "WITH " + ", ".join(
    [
        *map(_validation_ctes, KEYS),
        *(
            f"stored_{table} AS (FROM sound_{table})"
            for table in KEYS
            if table != "listing"
        ),
        """stored_listing AS (
            SELECT * REPLACE (if(
                listing_id IN (
                    SELECT listing_id FROM sound_booking WHERE booking_status = 'Confirmed'),
                'Booked', availability_status) AS availability_status)
            FROM sound_listing)""",
    ]
)
_CHANGED_LISTING_COUNT = (
    "(SELECT count(*) FROM (FROM stored_listing EXCEPT FROM sound_listing))"
)

LOAD_MARKETPLACE = _LOAD_CTES + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
               (SELECT count(*) FROM {table}) - count(*) AS repeats,
               count(*) FILTER (verdict = 'broken') AS broken,
               count(*) FILTER (verdict = 'orphaned') AS orphaned,
               count(*) FILTER (verdict = 'clashing') AS clashing,
               count(*) FILTER (verdict = 'loaded') AS loaded,
               {_CHANGED_LISTING_COUNT if table == "listing" else "0::BIGINT"} AS marked_booked
        FROM judged_{table}""" for table in KEYS
)

LOAD_AND_REPORT = _LOAD_CTES + _prefix_table_names(RUN_REPORTS, "stored")

_HISTORY_CTES = ", ".join(
    f"{table} AS (FROM main.{table} WHERE ({table}_date >= '2025-12-01') IS NOT TRUE)"
    for table in ("booking", "payment", "review", "cancellation")
)

LOAD_INCREMENT = f"""
SELECT table_name, whole.loaded - earlier.loaded AS appended, whole.loaded AS stored,
       whole.broken + whole.orphaned + whole.clashing AS quarantined
FROM ({LOAD_MARKETPLACE}) whole
    JOIN (WITH {_HISTORY_CTES} FROM ({LOAD_MARKETPLACE})) earlier USING (table_name)
"""

WRITE_TABLE_LAYOUT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{path}' AS access_path,
               (SELECT count(DISTINCT {KEYS[table]}) FROM {table}) AS row_count,
               coalesce(sum(n), 0)::BIGINT AS keyed_rows, count(*) AS distinct_keys,
               coalesce(max(n), 0) AS largest_key_rows
        FROM (SELECT {key_expr} AS value, count(DISTINCT {KEYS[table]}) AS n FROM {table} GROUP BY 1)
        WHERE value IS NOT NULL"""
    for table, path, key_expr in (
        ("property", "host_id", "host_id"),
        ("property", "city", "city"),
        ("listing", "property_id", "property_id"),
        ("listing", "availability_status", "availability_status"),
        ("booking", "guest_id", "guest_id"),
        ("booking", "listing_id", "listing_id"),
        ("booking", "stay_dates", "check_in_date || '/' || check_out_date"),
        ("payment", "booking_id", "booking_id"),
        ("review", "listing_id", "listing_id"),
    )
)

PARTITION_BOOKINGS_BY_YEAR = f"""
SELECT year(check_in_date)::INT AS stay_year, count(*) AS bookings,
       count(*) FILTER (booking_date >= '2025-12-01') AS added,
       sum(total_amount)::DECIMAL(20,2) AS total_amount,
       min(check_in_date) AS first_check_in, max(check_in_date) AS last_check_in
FROM {BOOKINGS} GROUP BY ALL
"""

_CHECKSUM_EXPRESSIONS = {
    "string": "length({})",
    "date": "{} - DATE '1970-01-01'",
    "timestamp_ntz": "epoch_us({})",
}

EXPORT_IMPORT_CSV = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({field.name} IS NULL) AS null_count,
               coalesce(sum({_CHECKSUM_EXPRESSIONS.get(field.type.simpleString(), "{}").format(field.name)}),
                        0)::DECIMAL(38,6) AS value_sum
        FROM {name}"""
    for name, table in TABLES.items()
    for field in table.fields
)

MARK_LISTINGS_BOOKED = """
SELECT listing_id, availability_status AS old_status,
       if(listing_id IN (SELECT listing_id FROM booking WHERE booking_status = 'Confirmed'),
          'Booked', availability_status) AS availability_status
FROM listing
"""
