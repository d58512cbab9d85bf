"""Declarative definitions of the marketplace tables: types, keys, defaults and constraints.

Parquet enforces none of this. Reader schemas, checks, loads and cascading deletes are all derived
from these definitions, so each constraint is declared once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
DEGREES = DecimalType(9, 6)

# Sentinel for columns that default to the insert timestamp.
NOW = object()

# Allowed values. Comparisons are case- and whitespace-sensitive.
GENDERS = ("Male", "Female", "Other")
ACCOUNT_STATUSES = ("Active", "Suspended", "Deactivated")
VERIFICATION_STATUSES = ("Pending", "Verified", "Rejected")
AVAILABILITY_STATUSES = ("Available", "Booked", "Unavailable", "Inactive")
BOOKING_STATUSES = ("Confirmed", "Cancelled", "Completed", "Pending")
PAYMENT_STATUSES = ("Pending", "Completed", "Failed", "Refunded")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls pass every constraint except ``required``.

    ``parent`` names the table that a foreign key references. Deleting the parent row also deletes
    the child row if ``cascade`` is set, and is rejected otherwise. A ``secret`` column never
    appears in results or quarantine output.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    one_of: tuple[str, ...] = ()
    at_least: int | None = None
    above: int | None = None
    at_most: int | None = None
    default: object = None
    parent: str | None = None
    cascade: bool = False
    secret: bool = False


@dataclass(frozen=True)
class RowCheck:
    """A named multi-column CHECK constraint, expressed as a SQL condition."""

    name: str
    columns: tuple[str, ...]
    condition: str


@dataclass(frozen=True)
class Table:
    """A table whose first ``key_width`` columns are its primary key.

    A ``log`` table has at-least-once delivery, so it may contain exact duplicate rows.
    """

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    log: bool = False
    row_checks: tuple[RowCheck, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def public_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.secret]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


USERS = Table(
    "users",
    (
        Field("user_id", ID),
        Field("full_name", TEXT, required=True, max_length=100),
        Field("email", TEXT, required=True, unique=True, max_length=150),
        Field("phone", TEXT, max_length=20),
        Field("password", TEXT, required=True, max_length=255, secret=True),
        Field("gender", TEXT, max_length=10, one_of=GENDERS),
        Field("created_at", TIMESTAMP, default=NOW),
        Field("status", TEXT, max_length=20, one_of=ACCOUNT_STATUSES, default="Active"),
        Field("admin_role", TEXT, max_length=50),
        Field("access_level", INT, at_least=1, at_most=5),
    ),
)

GUEST = Table(
    "guest",
    (
        Field("user_id", ID, parent="users", cascade=True),
        Field("loyalty_points", INT, at_least=0, default=0),
        Field("travel_preferences", TEXT),
    ),
)

HOST = Table(
    "host",
    (
        Field("user_id", ID, parent="users", cascade=True),
        Field("host_since", DATE),
        Field("host_rating", DecimalType(2, 1), at_least=0, at_most=5),
        Field(
            "verification_status",
            TEXT,
            max_length=20,
            one_of=VERIFICATION_STATUSES,
            default="Pending",
        ),
    ),
)

PROPERTY = Table(
    "property",
    (
        Field("property_id", ID),
        Field("host_id", ID, required=True, parent="host", cascade=True),
        Field("title", TEXT, required=True, max_length=150),
        Field("description", TEXT),
        Field("property_type", TEXT, max_length=50),
        Field("country", TEXT, max_length=50),
        Field("city", TEXT, max_length=50),
        Field("state", TEXT, max_length=50),
        Field("pincode", TEXT, max_length=10),
        Field("latitude", DEGREES),
        Field("longitude", DEGREES),
    ),
)

LISTING = Table(
    "listing",
    (
        Field("listing_id", ID),
        Field("property_id", ID, required=True, parent="property", cascade=True),
        Field("created_at", TIMESTAMP, default=NOW),
        Field(
            "availability_status",
            TEXT,
            max_length=20,
            one_of=AVAILABILITY_STATUSES,
            default="Available",
        ),
        Field("price_per_night", MONEY, required=True, above=0),
        Field("max_guests", INT, above=0),
        Field("bedrooms", INT, at_least=0),
        Field("bathrooms", INT, at_least=0),
        Field("house_rules", TEXT),
    ),
)

AMENITY = Table(
    "amenity",
    (
        Field("amenity_id", ID),
        Field("amenity_name", TEXT, required=True, max_length=100),
        Field("description", TEXT),
    ),
)

LISTING_AMENITY = Table(
    "listing_amenity",
    (
        Field("listing_id", ID, parent="listing", cascade=True),
        Field("amenity_id", ID, parent="amenity", cascade=True),
    ),
    key_width=2,
    log=True,
)

BOOKING = Table(
    "booking",
    (
        Field("booking_id", ID),
        Field("guest_id", ID, required=True, parent="guest"),
        Field("listing_id", ID, required=True, parent="listing"),
        Field("check_in_date", DATE, required=True),
        Field("check_out_date", DATE, required=True),
        Field("booking_date", TIMESTAMP, default=NOW),
        Field("no_of_guests", INT, above=0),
        Field(
            "booking_status",
            TEXT,
            max_length=20,
            one_of=BOOKING_STATUSES,
            default="Confirmed",
        ),
        Field("total_amount", MONEY, at_least=0),
        Field("admin_id", ID, parent="admin"),
    ),
    log=True,
    row_checks=(
        RowCheck(
            "stay_dates",
            ("check_in_date", "check_out_date"),
            "check_out_date > check_in_date",
        ),
    ),
)

PAYMENT = Table(
    "payment",
    (
        Field("payment_id", ID),
        Field("booking_id", ID, required=True, parent="booking", cascade=True),
        Field("amount", MONEY, required=True, at_least=0),
        Field("payment_date", TIMESTAMP, default=NOW),
        Field("payment_method", TEXT, max_length=50),
        Field(
            "payment_status",
            TEXT,
            max_length=20,
            one_of=PAYMENT_STATUSES,
            default="Pending",
        ),
        Field("transaction_ref", TEXT, unique=True, max_length=100),
    ),
    log=True,
)

REVIEW = Table(
    "review",
    (
        Field("review_id", ID),
        Field("booking_id", ID, required=True, parent="booking", cascade=True),
        Field("guest_id", ID, required=True, parent="guest"),
        Field("listing_id", ID, required=True, parent="listing"),
        Field("rating", INT, required=True, at_least=1, at_most=5),
        Field("comment", TEXT),
        Field("review_date", TIMESTAMP, default=NOW),
    ),
    log=True,
)

CANCELLATION = Table(
    "cancellation",
    (
        Field("cancellation_id", ID),
        Field(
            "booking_id", ID, required=True, unique=True, parent="booking", cascade=True
        ),
        Field("cancelled_by", ID, required=True, parent="users"),
        Field("cancellation_date", TIMESTAMP, default=NOW),
        Field("refund_amount", MONEY, at_least=0),
        Field("reason", TEXT),
    ),
    log=True,
)

# Stored tables in dependency order (parents before children).
TABLES = {
    table.name: table
    for table in (
        USERS,
        GUEST,
        HOST,
        PROPERTY,
        LISTING,
        AMENITY,
        LISTING_AMENITY,
        BOOKING,
        PAYMENT,
        REVIEW,
        CANCELLATION,
    )
}

# Admins are usually ingested as users with an ``admin_role``, but may also be a separate table.
ADMIN_COLUMNS = ("admin_role", "access_level")
ADMIN = Table(
    "admin",
    (
        Field("user_id", ID, parent="users", cascade=True),
        Field("role", TEXT, max_length=50),
        Field("access_level", INT, at_least=1, at_most=5),
    ),
)

# All relations that a foreign key can reference, in dependency order.
RELATIONS = {USERS.name: USERS, ADMIN.name: ADMIN, **TABLES}

# Normalised schema: a separate admin table, and users without the two admin columns.
ACCOUNTS = Table("users", tuple(f for f in USERS.fields if f.name not in ADMIN_COLUMNS))
NORMALISED = {**RELATIONS, ACCOUNTS.name: ACCOUNTS}

# One record per write to ``booking``. Ids are columns and the other fields are in a JSON payload.
BOOKING_FEED = Table(
    "booking_feed",
    (
        Field("feed_seq", ID),
        Field("batch_id", ID, required=True),
        Field("sent_at", TIMESTAMP),
        Field("operation", TEXT),
        Field("booking_id", ID),
        Field("guest_id", ID),
        Field("listing_id", ID),
        Field("admin_id", ID),
        Field("payload", TEXT),
    ),
    log=True,
)


def _merge_fields(tables: Iterable[Table]) -> tuple[Field, ...]:
    """Return the deduplicated union of the tables' fields, without their constraints."""
    return tuple(
        dict.fromkeys(Field(f.name, f.type) for table in tables for f in table.fields)
    )


# One record per row insert or delete on any table. As above, non-id fields are in the payload.
STATEMENT_FEED = Table(
    "statement_feed",
    (
        Field("line_seq", ID),
        Field("statement_id", ID, required=True),
        Field("sent_at", TIMESTAMP),
        Field("operation", TEXT),
        Field("table_name", TEXT),
        *(field for field in _merge_fields(TABLES.values()) if field.type == ID),
        Field("payload", TEXT),
    ),
    log=True,
)

# A subsequent delivery arrives as two multi-table bundles, with each row tagged by target table.
_BUNDLE_FIELDS = (Field("row_seq", ID), Field("table_name", TEXT))
SNAPSHOTS = {name: table for name, table in TABLES.items() if not table.log}
NEXT_SNAPSHOTS = Table(
    "next_snapshots", _BUNDLE_FIELDS + _merge_fields(SNAPSHOTS.values())
)
NEXT_LOGS = Table(
    "next_logs",
    _BUNDLE_FIELDS + _merge_fields(table for table in TABLES.values() if table.log),
    log=True,
)

FEEDS = {
    table.name: table
    for table in (BOOKING_FEED, STATEMENT_FEED, NEXT_SNAPSHOTS, NEXT_LOGS)
}

LOG_TABLE_NAMES = frozenset(
    name for name, table in (TABLES | FEEDS).items() if table.log
)

PAYLOAD_FIELDS = tuple(
    field for field in BOOKING.fields if field.name not in BOOKING_FEED.columns
)


def get_table_definition(name: str) -> Table:
    """Return the definition of a stored table, the admin relation or a feed."""
    definitions = RELATIONS | FEEDS
    if name not in definitions:
        raise KeyError(
            f"unknown table {name!r}; the tables are {', '.join(definitions)}"
        )
    return definitions[name]
