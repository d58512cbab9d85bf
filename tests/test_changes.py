"""Tests for inserts and deletes on any table."""

from datetime import datetime
from decimal import Decimal

import pytest

from lodgemart import (
    ChangeRefused,
    SchemaMismatch,
    Tables,
    append_batch,
    cascade_delete,
    conform,
    fill_defaults,
    jobs,
    load_tables,
    mark_booked,
)
from lodgemart.model import BOOKING, GUEST, LISTING, TABLES, USERS
from tests.support import assert_same_rows, make_minimal_tables, row, collect_tuples

NOW = datetime(2025, 3, 9, 2, 30)
BOOKING_REQUEST_SCHEMA = "booking_id int, guest_id int, listing_id int, check_in_date string, check_out_date string"


@pytest.fixture
def tables(spark, landed):
    """Load tables where host 1 has a booked listing, host 2 an unbooked one, and user 3 is an admin."""
    rows = make_minimal_tables(
        users=[row("users", 1), row("users", 2), row("users", 3, admin_role="Support")],
        host=[row("host", 1), row("host", 2)],
        property=[row("property", 1), row("property", 2, host_id=2)],
        listing=[row("listing", 1), row("listing", 2, property_id=2)],
        amenity=[row("amenity", 1)],
        listing_amenity=[row("listing_amenity", n, amenity_id=1) for n in (1, 2)],
        booking=[row("booking", 1)],
        payment=[row("payment", 1)],
    )
    return load_tables(spark, landed(**rows))


def collect_raised_violations(operation, *args):
    with pytest.raises(ChangeRefused) as exc_info:
        operation(*args)
    return sorted(collect_tuples(exc_info.value.violations))


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    omitted_df = fill_defaults(spark.sql("SELECT 1 AS booking_id"), BOOKING, NOW)
    assert collect_tuples(omitted_df, "booking_status", "booking_date", "admin_id") == [
        ("Confirmed", NOW, None)
    ]
    explicit_null_df = fill_defaults(
        spark.sql("SELECT 1 AS user_id, NULL AS loyalty_points"), GUEST
    )
    assert collect_tuples(explicit_null_df, "loyalty_points") == [(None,)]


def test_every_table_gets_its_declared_defaults(spark):
    defaults_by_table = {}
    for name, table in TABLES.items():
        values = fill_defaults(spark.range(1).select(), table, NOW).first()
        defaults_by_table[name] = [value for value in values if value is not None]
    assert {name: values for name, values in defaults_by_table.items() if values} == {
        "users": [NOW, "Active"],
        "guest": [0],
        "host": ["Pending"],
        "listing": [NOW, "Available"],
        "booking": [NOW, "Confirmed"],
        "payment": [NOW, "Pending"],
        "review": [NOW],
        "cancellation": [NOW],
    }


def test_default_timestamp_is_evaluated_once(spark):
    filled_df = fill_defaults(spark.range(3).toDF("user_id"), USERS).select(
        "created_at"
    )
    assert len(set(collect_tuples(filled_df) + collect_tuples(filled_df))) == 1


def test_unknown_column_raises_schema_mismatch(spark):
    with pytest.raises(SchemaMismatch, match="nickname"):
        fill_defaults(spark.sql("SELECT 'x' AS nickname"), USERS)


def test_conform_rounds_numbers_and_rejects_failed_casts(spark):
    batch_df = spark.createDataFrame(
        [
            ("1", 2.5, "9.995"),
            ("2", 3e10, "ten"),
            ("3", None, None),
            ("4", float("nan"), "1"),
        ],
        "listing_id string, bedrooms double, price_per_night string",
    )
    typed_df, rejected_df = conform(batch_df, LISTING)
    assert collect_tuples(typed_df) == [(1, 3, Decimal("10.00")), (3, None, None)]
    assert collect_tuples(rejected_df, "bad_fields") == [
        ("bedrooms,price_per_night",),
        ("bedrooms",),
    ]


def test_inserts_populate_empty_marketplace(spark):
    # The password is a dummy test value.
    inserts = {
        "users": "1 user_id, 'Ada' full_name, 'ada@example.invalid' email, 'x' password",
        "guest": "1 user_id",
        "host": "1 user_id, '2020-01-10' host_since, 4.45 host_rating",
        "admin": "1 user_id",
        "property": "1 property_id, 1 host_id, 'Loft' title, 12345 pincode",
        "listing": "explode(array(1, 2)) listing_id, 1 property_id, 100 price_per_night",
        "booking": """1 booking_id, 1 guest_id, 1 listing_id, 1 admin_id, 200 total_amount,
            '2026-01-01' check_in_date, '2026-01-03' check_out_date, now() booking_date""",
    }
    tables = Tables.empty(spark)
    for name, select_list in inserts.items():
        tables = append_batch(tables, name, spark.sql(f"SELECT {select_list}"))
    assert collect_tuples(jobs.host_revenue(spark, tables)) == [("Ada", 1, 1, 200)]
    assert collect_tuples(
        jobs.active_listings_with_ratings(spark, tables), "listing_id"
    ) == [(2,)]


def test_booking_defaults_to_confirmed_and_marks_listing_booked(spark, tables):
    batch_df = spark.createDataFrame(
        [(2, 1, 2, "2026-01-01", "2026-01-03")], BOOKING_REQUEST_SCHEMA
    )
    after = append_batch(tables, "booking", batch_df, NOW)
    assert (
        after["booking"].dtypes == tables["booking"].dtypes
        and after["booking"].count() == 2
    )
    statuses = collect_tuples(after["listing"], "listing_id", "availability_status")
    assert_same_rows(statuses, [(1, "Available"), (2, "Booked")])


def test_invalid_rows_reject_batch_and_report_all_violations(spark, tables):
    stay_dates = ("2026-01-01", "2026-01-03")
    batch = [
        (1, 1, 1, *stay_dates),
        (2, 1, 1, *stay_dates),
        (3, 2, 1, *stay_dates),
        *[(4, 1, 1, *stay_dates)] * 2,
    ]
    batch += [
        (5, 1, 1, "2026-02-30", None),
        (6, 1, 1, *stay_dates[::-1]),
        (None, 1, None, *stay_dates),
    ]
    violations = collect_raised_violations(
        append_batch,
        tables,
        "booking",
        spark.createDataFrame(batch, BOOKING_REQUEST_SCHEMA),
    )
    assert [violation[1:] for violation in violations] == [
        ("ill_typed", "check_in_date", "5"),
        ("inconsistent", "stay_dates", "6"),
        ("missing", "listing_id", "null"),
        ("null_key", "booking_id", "null"),
        ("orphan", "guest_id", "3"),
        ("repeated_key", "repeated_key", "1"),
        ("repeated_key", "repeated_key", "4"),
    ]


def test_values_are_cast_before_validation(spark, tables):
    batch_df = spark.sql(
        "SELECT 3 AS listing_id, 1 AS property_id, 0.004 AS price_per_night"
    )
    assert collect_raised_violations(append_batch, tables, "listing", batch_df) == [
        ("listing", "out_of_range", "price_per_night", "3")
    ]


def test_insert_enforces_unique_constraint(spark, tables):
    batch_df = spark.createDataFrame([row("users", 9, email="user1@example.invalid")])
    assert collect_raised_violations(append_batch, tables, "users", batch_df) == [
        ("users", "clashing", "email", "9")
    ]


def test_admin_supports_table_inserts_and_deletes(spark, tables):
    batch_df = spark.sql("SELECT 2 AS user_id, 'Billing' AS role, 4 AS access_level")
    after = append_batch(tables, "admin", batch_df)
    after = cascade_delete(after, "admin", spark.sql("SELECT 3 AS user_id"))
    assert (
        collect_tuples(after["admin"]) == [(2, "Billing", 4)]
        and after["users"].count() == 3
    )


def test_user_delete_cascades_to_listing_amenities(spark, tables):
    keys_df = spark.sql("SELECT explode(array(2, 2, 404)) AS user_id")
    after = cascade_delete(tables, "users", keys_df)
    for name in ("host", "property", "listing", "listing_amenity"):
        assert collect_tuples(after[name], TABLES[name].key[0]) == [(1,)]
    assert jobs.check_foreign_keys(spark, after).isEmpty()


def test_referencing_booking_blocks_entire_delete(spark, tables):
    keys_df = spark.sql("SELECT explode(array(1, 2)) AS user_id")
    assert collect_raised_violations(cascade_delete, tables, "host", keys_df) == [
        ("booking", "listing_id", "1")
    ]


def test_booking_delete_is_never_blocked(spark, tables):
    after = cascade_delete(tables, "booking", spark.sql("SELECT 1 AS booking_id"))
    assert after["booking"].isEmpty() and after["payment"].isEmpty()


def test_mark_booked_is_idempotent(spark, odd):
    tables = load_tables(spark, odd)
    marked_df = mark_booked(tables["listing"], tables["booking"])
    assert_same_rows(
        collect_tuples(mark_booked(marked_df, tables["booking"])),
        collect_tuples(marked_df),
    )
    other_columns = [
        column for column in LISTING.columns if column != "availability_status"
    ]
    assert_same_rows(
        collect_tuples(marked_df, *other_columns),
        collect_tuples(tables["listing"], *other_columns),
    )
