"""DuckDB reference queries for the integrity checks.

The rules are deliberately restated instead of being read from the model, so that an error in the
model's declarations shows up as a result mismatch.
"""

from __future__ import annotations

PAIR_KEY = "listing_id || ':' || coalesce(amenity_id::VARCHAR, 'null')"
KEYS = {
    "users": "user_id",
    "guest": "user_id",
    "host": "user_id",
    "property": "property_id",
    "listing": "listing_id",
    "amenity": "amenity_id",
    "listing_amenity": PAIR_KEY,
    "booking": "booking_id",
    "payment": "payment_id",
    "review": "review_id",
    "cancellation": "cancellation_id",
}
REQUIRED = {
    "users": "full_name email password",
    "property": "host_id title",
    "listing": "property_id price_per_night",
    "amenity": "amenity_name",
    "booking": "guest_id listing_id check_in_date check_out_date",
    "payment": "booking_id amount",
    "review": "booking_id guest_id listing_id rating",
    "cancellation": "booking_id cancelled_by",
}
ALLOWED_VALUES = [
    ("users", "gender", ("Male", "Female", "Other")),
    ("users", "status", ("Active", "Suspended", "Deactivated")),
    ("host", "verification_status", ("Pending", "Verified", "Rejected")),
    (
        "listing",
        "availability_status",
        ("Available", "Booked", "Unavailable", "Inactive"),
    ),
    ("booking", "booking_status", ("Confirmed", "Cancelled", "Completed", "Pending")),
    ("payment", "payment_status", ("Pending", "Completed", "Failed", "Refunded")),
]
BOUNDS = [
    ("users", "access_level", "BETWEEN 1 AND 5"),
    ("guest", "loyalty_points", ">= 0"),
    ("host", "host_rating", "BETWEEN 0 AND 5"),
    ("listing", "price_per_night", "> 0"),
    ("listing", "max_guests", "> 0"),
    ("listing", "bedrooms", ">= 0"),
    ("listing", "bathrooms", ">= 0"),
    ("booking", "no_of_guests", "> 0"),
    ("booking", "total_amount", ">= 0"),
    ("payment", "amount", ">= 0"),
    ("review", "rating", "BETWEEN 1 AND 5"),
    ("cancellation", "refund_amount", ">= 0"),
]
MAX_LENGTHS = {
    "users": dict(
        full_name=100,
        email=150,
        phone=20,
        password=255,
        gender=10,
        status=20,
        admin_role=50,
    ),
    "host": dict(verification_status=20),
    "property": dict(
        title=150, property_type=50, country=50, city=50, state=50, pincode=10
    ),
    "listing": dict(availability_status=20),
    "amenity": dict(amenity_name=100),
    "booking": dict(booking_status=20),
    "payment": dict(payment_method=50, payment_status=20, transaction_ref=100),
}
UNIQUE = {"users": "email", "payment": "transaction_ref", "cancellation": "booking_id"}
PARENT_KEYS = {
    **{table: f"SELECT {key} FROM {table}" for table, key in KEYS.items()},
    "admin": "SELECT user_id FROM users WHERE admin_role IS NOT NULL",
}
REFERENCES = {
    "guest": dict(user_id="users"),
    "host": dict(user_id="users"),
    "property": dict(host_id="host"),
    "listing": dict(property_id="property"),
    "listing_amenity": dict(listing_id="listing", amenity_id="amenity"),
    "booking": dict(guest_id="guest", listing_id="listing", admin_id="admin"),
    "payment": dict(booking_id="booking"),
    "review": dict(booking_id="booking", guest_id="guest", listing_id="listing"),
    "cancellation": dict(booking_id="booking", cancelled_by="users"),
}

# Each rule is a (table, rule name, violation predicate) tuple.
MISSING = [
    (t, c, f"{c} IS NULL") for t, columns in REQUIRED.items() for c in columns.split()
]
PARTIAL_KEYS = [("listing_amenity", "amenity_id", "amenity_id IS NULL")]
UNLISTED = [(t, c, f"{c} NOT IN {values}") for t, c, values in ALLOWED_VALUES]
OUT_OF_RANGE = [(t, c, f"NOT ({c} {bound})") for t, c, bound in BOUNDS]
STAY_DATES = [("booking", "stay_dates", "check_out_date <= check_in_date")]
TOO_LONG = [
    (t, c, f"length(rtrim({c}, ' ')) > {limit}")
    for t, limits in MAX_LENGTHS.items()
    for c, limit in limits.items()
]
CLASHING = [
    (
        t,
        c,
        f"{c} IN (SELECT {c} FROM {t} GROUP BY {c} HAVING count(DISTINCT {KEYS[t]}) > 1)",
    )
    for t, c in UNIQUE.items()
]
ORPHAN = [
    (t, c, f"{c} IS NOT NULL AND {c} NOT IN ({PARENT_KEYS[parent]})")
    for t, references in REFERENCES.items()
    for c, parent in references.items()
]
ROW_RULES = MISSING + PARTIAL_KEYS + UNLISTED + OUT_OF_RANGE + STAY_DATES + TOO_LONG


def violates_any(table: str, rules: list[tuple[str, str, str]]) -> str:
    """Build a predicate, never null, that is true for rows of ``table`` violating any of the rules."""
    predicates = [
        f"coalesce({predicate}, false)"
        for rule_table, _, predicate in rules
        if rule_table == table
    ]
    return f"({' OR '.join(predicates or ['false'])})"


def _violations_sql(rules: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT DISTINCT '{table}' AS table_name, '{name}' AS rule_name,
                   ({KEYS[table]})::VARCHAR AS row_key FROM {table} WHERE {predicate}"""
        for table, name, predicate in rules
    )


CHECK_NOT_NULL = _violations_sql(MISSING)
CHECK_UNIQUE = _violations_sql(CLASHING)
CHECK_ENUMS = _violations_sql(UNLISTED)
CHECK_RANGES = _violations_sql(OUT_OF_RANGE)
CHECK_STAY_DATES = _violations_sql(STAY_DATES)
CHECK_LENGTHS = _violations_sql(TOO_LONG)
CHECK_FOREIGN_KEYS = _violations_sql(ORPHAN)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name,
               if(row_key LIKE '%null%', 'null_key', 'repeated_key') AS rule_name, row_key
        FROM (SELECT coalesce(({key})::VARCHAR, 'null') AS row_key FROM {table})
        QUALIFY count(*) OVER (PARTITION BY row_key) > 1 OR rule_name = 'null_key'"""
    for table, key in KEYS.items()
)

INTEGRITY_SCORECARD = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM {table}) - count(*) AS repeats,
               count(*) FILTER {violates_any(table, MISSING + PARTIAL_KEYS)} AS missing_rows,
               count(*) FILTER {violates_any(table, UNLISTED)} AS unlisted_rows,
               count(*) FILTER {violates_any(table, OUT_OF_RANGE + STAY_DATES)} AS out_of_range_rows,
               count(*) FILTER {violates_any(table, TOO_LONG)} AS too_long_rows,
               count(*) FILTER {violates_any(table, CLASHING)} AS clashing_rows,
               count(*) FILTER {violates_any(table, ORPHAN)} AS orphan_rows,
               count(*) FILTER {violates_any(table, ROW_RULES + CLASHING + ORPHAN)} AS faulty_rows
        FROM (SELECT DISTINCT * FROM {table})""" for table in KEYS
)
