"""DuckDB reference queries for the feed jobs."""

from __future__ import annotations

from lodgemart.model import PAYLOAD_FIELDS
from lodgemart.plans.integrity.sql import (
    MISSING,
    ORPHAN,
    OUT_OF_RANGE,
    STAY_DATES,
    UNLISTED,
    violates_any,
)
from lodgemart.plans.reports.sql import BOOKINGS

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?"
_FORMATS = {
    "check_in_date": ("DATE", _DATE_PATTERN),
    "check_out_date": ("DATE", _DATE_PATTERN),
    "booking_date": (
        "TIMESTAMP",
        _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
    "no_of_guests": ("INT", _NUMBER_PATTERN),
    "total_amount": ("DECIMAL(10,2)", _NUMBER_PATTERN),
}
_FIELDS = [field.name for field in PAYLOAD_FIELDS]
_ID_COLUMNS = ["guest_id", "listing_id", "admin_id"]

_CONVERSIONS = ", ".join(
    f"""if(regexp_full_match(trim(doc ->> '{name}', ' '), '{pattern}'),
           try_cast(trim(doc ->> '{name}', ' ') AS {sql_type}), NULL) AS {name}"""
    for name, (sql_type, pattern) in _FORMATS.items()
)
_CAST_FAILURES = ", ".join(
    f"if((doc ->> '{name}') IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
    for name in _FORMATS
)

FEED_LINE_CTES = f"""
parsed AS (
    SELECT DISTINCT *,
           CASE WHEN NOT json_valid(payload) THEN NULL
                WHEN json_type(payload) = 'OBJECT' THEN payload END AS doc
    FROM booking_feed),
converted AS (
    SELECT *, doc IS NULL AS malformed, json_keys(doc) AS given,
           doc ->> 'booking_status' AS booking_status, {_CONVERSIONS}
    FROM parsed),
typed AS (SELECT *, if(malformed, NULL, concat_ws(',', {_CAST_FAILURES})) AS bad_fields FROM converted),
inserts AS (
    SELECT * REPLACE (
        if('booking_status' IN given, booking_status, 'Confirmed') AS booking_status,
        if('booking_date' IN given, booking_date, sent_at) AS booking_date)
    FROM typed WHERE operation = 'insert'),
judged AS (
    SELECT *, booking_id IN (SELECT booking_id FROM booking) AS taken,
           CASE WHEN malformed THEN 'malformed'
                WHEN bad_fields <> '' THEN 'ill_typed'
                WHEN booking_id IS NULL OR {violates_any("booking", MISSING)} THEN 'missing'
                WHEN {violates_any("booking", UNLISTED + OUT_OF_RANGE + STAY_DATES)} THEN 'bad_value'
                WHEN {violates_any("booking", ORPHAN)} THEN 'orphan' END AS fault
    FROM inserts),
settled AS (
    SELECT *, coalesce(fault, if(
        taken OR feed_seq > min(feed_seq) OVER (PARTITION BY booking_id, fault),
        'duplicate_key', 'accepted')) AS outcome
    FROM judged)"""

CONFORM_TYPES = f"""
WITH {FEED_LINE_CTES}
SELECT feed_seq, malformed, {", ".join(_FIELDS)}, bad_fields
FROM typed WHERE operation IN ('insert', 'update')
"""

APPLY_DEFAULTS = f"""
WITH {FEED_LINE_CTES}
SELECT feed_seq, booking_id, booking_status, booking_date,
       'booking_status' NOT IN given AS status_defaulted,
       'booking_date' NOT IN given AS date_defaulted
FROM inserts WHERE NOT malformed
"""

INGEST_BOOKING_FEED = f"""
WITH {FEED_LINE_CTES}
SELECT feed_seq, booking_id, outcome,
       {", ".join(f"if(outcome = 'accepted', {name}, NULL) AS {name}" for name in _FIELDS)}
FROM settled
"""

APPEND_BOOKING_BATCHES = f"""
WITH RECURSIVE {FEED_LINE_CTES},
batches AS MATERIALIZED (
    SELECT batch_id, count(*) AS line_count, count(fault) AS bad_lines,
           bad_lines = 0 AND NOT bool_or(taken) AND count(DISTINCT booking_id) = count(*) AS clean
    FROM judged GROUP BY batch_id),
rivals AS MATERIALIZED (
    SELECT batch_id, list(booking_id) AS ids, row_number() OVER (ORDER BY batch_id) AS turn
    FROM (SELECT batch_id, booking_id FROM judged JOIN batches USING (batch_id) WHERE clean
          QUALIFY count(*) OVER (PARTITION BY booking_id) > 1)
    GROUP BY batch_id),
served(turn, batch_id, lost, held) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::BIGINT[]
    UNION ALL
    SELECT r.turn, r.batch_id, list_has_any(held, ids),
           if(list_has_any(held, ids), held, held || ids)
    FROM served s JOIN rivals r ON r.turn = s.turn + 1)
SELECT batch_id, line_count, bad_lines,
       clean AND batch_id NOT IN (SELECT batch_id FROM served WHERE lost) AS committed
FROM batches
"""

_NEXT_IDS = ", ".join(
    f"if(operation = 'insert', l.{name}, s.{name})" for name in _ID_COLUMNS
)
_NEXT_FIELDS = ", ".join(
    f"if(operation = 'insert' OR '{name}' IN given, l.{name}, s.{name})"
    for name in _FIELDS
)

# Replay the feed in order to get each booking's state after every line.
REPLAY_CTES = f"""
WITH RECURSIVE {FEED_LINE_CTES},
usable AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY feed_seq) AS turn
    FROM (FROM inserts UNION ALL FROM typed WHERE operation IN ('update', 'delete'))
    WHERE booking_id IS NOT NULL AND (operation = 'delete' OR bad_fields = '')),
replayed AS (
    SELECT 0::BIGINT AS turn, b.booking_id IS NOT NULL AS present, NULL::BIGINT AS last_seq,
           booking_id, {", ".join(_ID_COLUMNS + _FIELDS)}
    FROM {BOOKINGS} b FULL JOIN (SELECT DISTINCT booking_id FROM usable) USING (booking_id)
    UNION ALL
    SELECT l.turn, operation = 'insert' OR (operation = 'update' AND present), feed_seq,
           s.booking_id, {_NEXT_IDS}, {_NEXT_FIELDS}
    FROM replayed s JOIN usable l ON l.booking_id = s.booking_id AND l.turn = s.turn + 1)
"""

MERGE_BOOKING_CHANGES = f"""{REPLAY_CTES}
SELECT booking_id, guest_id, listing_id, {", ".join(_FIELDS)}, admin_id, last_seq
FROM replayed QUALIFY turn = max(turn) OVER (PARTITION BY booking_id) AND present
"""
