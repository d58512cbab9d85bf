from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgemart import SchemaMismatch, Store, create_views, jobs, load_tables
from lodgemart.model import BOOKING, GUEST, NORMALISED, TABLES
from lodgemart.operators.rules import ALL_VIOLATION_TYPES
from lodgemart.plans.integrity.checks import find_violations
from lodgemart.plans.loading.increment import append_to_store
from lodgemart.plans.loading.layout import (
    read_bookings_by_check_in,
    read_listings_by_status,
)
from lodgemart.plans.loading.marketplace import load_store
from lodgemart.plans.loading.sql import LOAD_MARKETPLACE
from lodgemart.plans.loading.yearly import append_yearly_bookings, read_yearly_bookings
from lodgemart.sources.csv import read_csv, write_csv
from lodgemart.sources.store import Transaction
from tests.odd_rows import EDGE_CASE_TEXTS
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_minimal_tables,
    row,
    run_sql,
    capture_write_scans,
    collect_tuples,
)
from tests.test_plans import get_planned_shuffles


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_restarted_load_produces_valid_store_and_complete_quarantine(
    spark, odd, out, monkeypatch
):
    def interrupt_commit(transaction):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "commit", interrupt_commit)
        jobs.load_marketplace(spark, odd, out)
    assert "users" not in Store(spark, out).snapshot()

    summary = jobs.load_marketplace(spark, odd, out).collect()
    assert_same_rows(
        [tuple(table) for table in summary], run_sql(LOAD_MARKETPLACE, odd)[1]
    )
    assert all(table.loaded for table in summary)
    snapshot = Store(spark, out).snapshot()
    assert find_violations(snapshot.tables(), *ALL_VIOLATION_TYPES).isEmpty()
    assert jobs.check_primary_keys(spark, snapshot.tables()).isEmpty()
    assert all(
        out in path for path in spark.table("active_listings_with_ratings").inputFiles()
    )

    quarantine = snapshot.read("quarantine").collect()
    assert len(quarantine) == sum(t.broken + t.orphaned + t.clashing for t in summary)
    assert all(entry.reasons and "password" not in entry.row for entry in quarantine)
    assert "made-up-secret" not in str(quarantine)


def test_incremental_load_preserves_stored_rows_and_releases_resolved_orphans(
    spark, landed, out
):
    orphan_payment = row("payment", 5, transaction_ref="T")
    store = Store(spark, out)
    load_store(
        load_tables(spark, landed(**make_minimal_tables(payment=[orphan_payment]))),
        store,
    )
    increment_root = landed(
        users=[
            row("users", 1, full_name="Other"),
            row("users", 0, email="user1@example.invalid"),
        ],
        booking=[row("booking", 1, booking_status="Confirmed")] * 2,
        payment=[orphan_payment, row("payment", 6, transaction_ref="T")],
    )
    after = append_to_store(load_tables(spark, increment_root), store)
    assert collect_tuples(after.read("users"), "user_id", "full_name") == [
        (1, "Ada Example")
    ]
    assert collect_tuples(after.read("payment"), "payment_id") == [(5,)]
    assert collect_tuples(after.read("listing"), "availability_status") == [("Booked",)]
    quarantine = collect_tuples(
        after.read("quarantine"), "table_name", "row_key", "verdict"
    )
    expected_conflicts = [("payment", "6"), ("users", "0"), ("users", "1")]
    assert_same_rows(quarantine, [(*entry, "clashing") for entry in expected_conflicts])


def test_redelivered_and_stored_rows_are_each_shuffled_once(
    spark, landed, out, configure, monkeypatch
):
    incoming_tables = load_tables(
        spark, landed(**make_minimal_tables(booking=[row("booking", 1)] * 2))
    )
    store = Store(spark, out)
    original_stage = Transaction.stage
    shuffles = []
    load_store(incoming_tables, store)

    def capture_shuffles(transaction, rows):
        if rows.columns == [*BOOKING.columns, "is_stored"]:
            shuffles.extend(get_planned_shuffles(rows))
        return original_stage(transaction, rows)

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(Transaction, "stage", capture_shuffles)
    after = append_to_store(incoming_tables, store, ["booking"])
    assert (
        sum(columns.count("|--") >= len(BOOKING.columns) for _, columns in shuffles)
        == 2
    )
    assert after.read("booking").count() == 1 and after.read("quarantine").isEmpty()


def test_late_arriving_guest_releases_quarantined_booking_and_payment(
    spark, landed, out
):
    booked_at = "2025-03-09 02:30:00.000001"
    booking = row("booking", 1, booking_status="Confirmed", booking_date=booked_at)
    initial_tables = make_minimal_tables(
        guest=[], booking=[booking], payment=[row("payment", 1)]
    )
    jobs.load_marketplace(spark, landed(**initial_tables), out)
    increment_root = landed(
        guest=[row("guest", 1)], listing=[row("listing", 1, price_per_night=90)]
    )
    summary = {
        name: counts
        for name, *counts in jobs.load_increment(spark, increment_root, out).collect()
    }
    assert summary["guest"] == summary["booking"] == summary["payment"] == [1, 1, 0]
    snapshot = Store(spark, out).snapshot()
    assert collect_tuples(snapshot.read("booking")) == collect_tuples(
        load_tables(spark, landed(**initial_tables))["booking"]
    )
    listings = collect_tuples(
        snapshot.read("listing"), "availability_status", "price_per_night"
    )
    assert listings == [("Booked", 100)]
    quarantine = collect_tuples(snapshot.read("quarantine"), "table_name", "reasons")
    assert quarantine == [("listing", ["clashing:listing_id"])]


def test_store_satisfies_all_constraints_after_next_delivery(spark, sample, out):
    summary = jobs.load_next_delivery(spark, sample, out).collect()
    assert len(summary) == len(TABLES) and all(table.appended for table in summary)
    store = Store(spark, out)
    is_orphan = "verdict = 'orphaned'"
    assert find_violations(store.snapshot().tables(), *ALL_VIOLATION_TYPES).isEmpty()
    assert jobs.check_primary_keys(spark, store.snapshot().tables()).isEmpty()
    orphans_before_df, orphans_after_df = (
        store.snapshot(n).read("quarantine").filter(is_orphan) for n in (1, 2)
    )
    assert not orphans_before_df.join(
        orphans_after_df, ["table_name", "row_key"], "left_anti"
    ).isEmpty()


def write_csv_export(directory, admins_csv):
    """Write a twelve-file CSV export with two users. All data, including passwords, is synthetic."""
    users_csv = (
        "1,Ada,a@example.invalid,,x,,2025-03-09 02:30:00.5,Active\n2,Bo,b,,y,,,\n"
    )
    csv_by_table = {"users": users_csv, "admin": admins_csv}
    for name, table in NORMALISED.items():
        (directory / f"{name}.csv").write_text(
            ",".join(table.columns) + "\n" + csv_by_table.get(name, "")
        )
    return str(directory)


def test_integrity_checks_cover_separate_admin_table(spark, tmp_path):
    root = write_csv_export(tmp_path, "1,Chief,3\n1,Chief,3\n2,Clerk,9\n99,Ghost,1\n")
    tables = load_tables(spark, root, "csv", admin_table=True)
    assert tables["users"].count() == 2
    assert collect_tuples(jobs.check_foreign_keys(spark, tables)) == [
        ("admin", "user_id", "99")
    ]
    assert collect_tuples(jobs.check_ranges(spark, tables)) == [
        ("admin", "access_level", "2")
    ]
    assert (
        collect_tuples(jobs.check_primary_keys(spark, tables))
        == [("admin", "repeated_key", "1")] * 2
    )


def test_invalid_admin_is_quarantined_but_user_is_loaded(spark, tmp_path, out):
    root = write_csv_export(tmp_path, "1,Chief,3\n2,Clerk,9\n99,Ghost,1\n")
    snapshot = load_store(
        load_tables(spark, root, "csv", admin_table=True), Store(spark, out)
    )
    roles = collect_tuples(snapshot.tables()["users"], "user_id", "admin_role")
    assert_same_rows(roles, [(1, "Chief"), (2, None)])
    quarantine = collect_tuples(
        snapshot.read("quarantine"), "table_name", "row_key", "verdict"
    )
    assert_same_rows(
        quarantine, [("admin", "2", "broken"), ("admin", "99", "orphaned")]
    )


def test_csv_export_can_be_rerun(spark, landed, out):
    for _ in range(2):
        jobs.export_import_csv(spark, landed(**make_minimal_tables()), out)
    assert load_tables(spark, f"{out}/000002", "csv")["listing"].count() == 1


def test_database_export_with_admin_table_can_be_queried_in_sql(spark, tmp_path):
    root = write_csv_export(tmp_path, "1,,3\n")
    create_views(spark, load_tables(spark, root, "csv", admin_table=True))
    admins_df = spark.sql(
        "SELECT created_at, a.access_level FROM admin a JOIN users USING (user_id)"
    )
    assert collect_tuples(admins_df) == [(datetime(2025, 3, 9, 2, 30, 0, 500_000), 3)]


def test_scorecard_rejects_mismatched_schema(spark, landed):
    root = landed()
    file = Path(root, "guest.parquet", "part-0.parquet")
    pq.write_table(
        pq.read_table(file).rename_columns({"loyalty_points": "points"}), file
    )
    with pytest.raises(
        SchemaMismatch, match="loyalty_points is missing.*guest.points is int"
    ):
        jobs.integrity_scorecard(spark, root)


def test_csv_round_trip_preserves_special_characters(spark, out):
    # Synthetic text, built from fragments that CSV readers and writers tend to corrupt.
    fragments = [*EDGE_CASE_TEXTS, '"', "\r", "\0", "#", "﻿", "\t", "'"]
    texts = [
        None,
        *(a + b + c for a in fragments for b in fragments for c in fragments),
    ]
    rows = [(n, None, text) for n, text in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, GUEST.schema), out)
    assert_same_rows(collect_tuples(read_csv(spark, out, GUEST.schema)), rows)


@pytest.mark.parametrize(
    "text",
    [
        "loyalty_points,user_id,travel_preferences\n1,2,x\n",
        "user_id,loyalty_points,travel_preferences\n1,many,x\n",
        "user_id,loyalty_points,travel_preferences\n1,2\n",
        "user_id,loyalty_points,travel_preferences\n1,2,x,y\n",
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "guest.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_tables(spark, str(tmp_path), "csv")["guest"].collect()


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_other_formats_are_read_with_declared_schema(spark, odd, out, fmt):
    hosts_df = load_tables(spark, odd)["host"]
    hosts_df.write.format(fmt).save(f"{out}/host.{fmt}")
    assert_same_rows(
        collect_tuples(load_tables(spark, out, fmt)["host"]), collect_tuples(hosts_df)
    )


def test_layout_preserves_values_and_enables_data_skipping(spark, odd, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    jobs.write_table_layout(spark, odd, out)
    snapshot = Store(spark, out).snapshot()
    tables = load_tables(spark, odd)
    for name in ("property", "listing", "booking", "payment", "review"):
        assert_same_rows(
            collect_tuples(snapshot.read(name), *TABLES[name].columns),
            collect_tuples(tables.once(name)),
        )

    assert "PartitionFilters: [isnotnull(status_folder" in executed_plan(
        read_listings_by_status(snapshot, "Booked")
    )
    march_df = read_bookings_by_check_in(snapshot, date(2025, 3, 1), date(2025, 3, 31))
    assert (
        "PartitionFilters: [isnotnull(stay_year" in executed_plan(march_df)
        and not march_df.isEmpty()
    )

    cities_per_file = [
        pq.read_table(file)["city"].drop_null()
        for file in get_parquet_mtimes(f"{out}/property")
    ]
    city_ranges = sorted(
        (min(cities.to_pylist()), max(cities.to_pylist())) for cities in cities_per_file
    )
    assert len(city_ranges) > 1 and all(
        a[1] <= b[0] for a, b in zip(city_ranges, city_ranges[1:])
    )


def test_yearly_append_writes_only_affected_partitions_and_is_idempotent(
    spark, landed, out
):
    def append_bookings(**check_ins):
        rows = [
            row("booking", ord(key), check_in_date=day)
            for key, day in check_ins.items()
        ]
        append_yearly_bookings(
            load_tables(spark, landed(booking=rows * 2))["booking"], out
        )

    append_bookings(a="2024-05-01", b="2025-05-01", c=None)
    mtimes_2024 = get_parquet_mtimes(f"{out}/stay_year=2024")
    append_bookings(b="2025-05-01", c=None, d="2025-06-01")
    all_mtimes = get_parquet_mtimes(out)
    append_bookings(c=None, d="2025-06-01")
    assert (
        get_parquet_mtimes(f"{out}/stay_year=2024") == mtimes_2024
        and get_parquet_mtimes(out) == all_mtimes
    )
    stored_df = read_yearly_bookings(spark, out)
    assert_same_rows(
        collect_tuples(stored_df, "stay_year"), [(2024,), (2025,), (2025,), (None,)]
    )


def test_load_scans_foreign_keys_and_shared_parents_once(
    spark, odd, out, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    scans = capture_write_scans(monkeypatch)
    jobs.load_marketplace(spark, odd, out)
    # One scan for the full rows, plus one per foreign key.
    assert sum(f"{odd}/booking.parquet" in scan for scan in scans) == 1 + 3
    assert sum(f"{odd}/listing.parquet" in scan for scan in scans) == 1 + 1
    # One scan shared by payments, reviews and cancellations, and one to mark listings as Booked.
    assert sum(f"{out}/booking/" in scan and "kept=true" in scan for scan in scans) == 2


def test_load_reports_null_keys_duplicate_keys_and_null_foreign_keys(
    spark, landed, out
):
    bookings = [
        *2 * [row("booking", 1)],
        *2 * [row("booking", 2, guest_id=9, listing_id=9)],
        row("booking", 3, listing_id=None),
        row("booking", 4, listing_id=2),
        row("booking", None, guest_id=9),
    ]
    tables = make_minimal_tables(
        listing=[
            *2 * [row("listing", 1)],
            row("listing", 2),
            row("listing", 2, property_id=9),
        ],
        booking=bookings,
        payment=[row("payment", 1, booking_id=2)],
        review=[row("review", 1)],
    )
    summary_rows = collect_tuples(jobs.load_marketplace(spark, landed(**tables), out))
    summary = {name: counts for name, *counts in summary_rows}
    assert summary["listing"] == [4, 0, 0, 2, 0, 2, 0]
    assert summary["booking"] == [7, 2, 2, 2, 0, 1, 0]
    assert summary["payment"] == [1, 0, 0, 1, 0, 0, 0]
    assert summary["review"] == [1, 0, 0, 0, 0, 1, 0]
    assert summary["cancellation"] == 7 * [0]
    quarantine_df = (
        Store(spark, out).read("quarantine").filter("table_name = 'booking'")
    )
    assert dict(collect_tuples(quarantine_df, "row_key", "reasons")) == {
        "2": ["orphan:guest_id", "orphan:listing_id"],
        "3": ["missing:listing_id"],
        "4": ["orphan:listing_id"],
        "null": ["null_key:booking_id"],
    }
