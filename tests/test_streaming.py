"""Test that streaming jobs produce the same tables regardless of arrival order or batching."""

import os
from pathlib import Path

import pytest

from lodgemart import Store, jobs, load_tables
from lodgemart.sources.tables import read_stream
from lodgemart.streaming import sql
from lodgemart.streaming.availability import start_listing_availability_stream
from lodgemart.streaming.sessions import read_sessions_between
from lodgemart.streaming.sink import STATE_SETTINGS
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    make_feed_record,
    make_minimal_tables,
    row,
    running_ahead,
    collect_tuples,
    write_tables,
)

STREAMED_TABLES = {
    "stream_listing_availability": ["booking"],
    "stream_booking_changes": ["booking_feed"],
    "stream_booking_ingest": ["booking_feed"],
    "stream_monthly_booking_trend": ["booking"],
    "stream_host_revenue": ["booking"],
    "stream_listing_ratings": ["review"],
    "stream_payment_health": ["payment"],
    "stream_unpaid_bookings": ["booking", "payment"],
    "stream_review_reminders": ["booking", "review"],
    "stream_guest_booking_sessions": ["booking"],
}


def remove_first_checkpoint_commit(out):
    """Simulate a crash after the table commit but before Spark's checkpoint commit."""
    (commits_dir,) = Path(out).glob("_progress/*/commits")
    for name in ("0", ".0.crc"):
        (commits_dir / name).unlink()


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run_and_compare(name):
        job = getattr(jobs, name)
        tables = generate_edge_case_tables()
        out = str(base_dir / name / "out")
        streamed_tables = {table: tables[table] for table in STREAMED_TABLES[name]}
        first_batch = {table: rows[::2] for table, rows in streamed_tables.items()}
        root = write_tables(base_dir / name / "landed", tables | first_batch)
        job(spark, root, out)
        remove_first_checkpoint_commit(out)
        for table, rows in streamed_tables.items():
            append_parquet_file(root, table, rows[1::2] + rows[:100])
        assert_matches_sql(job(spark, root, out), getattr(sql, name.upper()), root)
        assert list(Store(spark, out).snapshot().marks.values()) == [1]

    with running_ahead(request, run_and_compare) as futures:
        yield futures


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_out_of_order_rows_duplicates_and_replay(
    request, interrupted_runs, name
):
    interrupted_runs[request.node].result()


def test_stream_fails_to_start_when_checkpoint_is_missing(spark, landed, out):
    with Store(spark, out).transaction() as txn:
        txn.marks["payment_health.last_batch"] = 7
    with pytest.raises(FileNotFoundError, match="progress"):
        jobs.stream_payment_health(spark, landed(), out)


def test_late_record_replaces_accepted_booking_and_reverts_listing_status(
    spark, landed, out
):
    listings = [row("listing", 1), row("listing", 2)]
    root = landed(
        **make_minimal_tables(listing=listings, booking_feed=[make_feed_record(2, 7)])
    )
    assert (1, 1, "Booked") in collect_tuples(
        jobs.stream_booking_ingest(spark, root, out)
    )
    append_parquet_file(
        root,
        "booking_feed",
        [make_feed_record(1, 7, listing_id=2, booking_status="Pending")],
    )
    actual = collect_tuples(jobs.stream_booking_ingest(spark, root, out))
    assert_same_rows(actual, [(1, 0, "Available"), (2, 1, "Available")])
    snapshot = Store(spark, out).snapshot()
    assert collect_tuples(snapshot.read("booking"), "booking_id", "listing_id") == [
        (7, 2)
    ]
    assert collect_tuples(snapshot.read("quarantine"), "feed_seq", "reason") == [
        (2, "duplicate_key")
    ]


def test_late_booking_merges_two_sessions(spark, landed, out):
    def make_bookings_at(*minutes):
        return [
            row("booking", m, booking_date=f"2025-02-01 12:{m:02}") for m in minutes
        ]

    root = landed(booking=make_bookings_at(0, 10, 40, 50))
    assert jobs.stream_guest_booking_sessions(spark, root, out).count() == 2
    append_parquet_file(root, "booking", make_bookings_at(25))
    sessions_df = jobs.stream_guest_booking_sessions(spark, root, out)
    assert collect_tuples(sessions_df, "bookings", "total_amount") == [(5, 1500)]


def test_session_read_pushes_down_date_filter(spark, landed, out, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    bookings = [
        row("booking", day, booking_date=f"2025-02-{day:02} 23:50")
        for day in range(1, 9)
    ]
    jobs.stream_guest_booking_sessions(spark, landed(booking=bookings), out)
    sessions_df = read_sessions_between(
        Store(spark, out).snapshot(), "2025-02-03", "2025-02-04"
    )
    assert (
        sessions_df.count() == 2
        and "GreaterThanOrEqual(last_day,2025-02-03)" in executed_plan(sessions_df)
    )


def test_early_payment_is_buffered_until_booking_arrives(spark, landed, out):
    root = landed(payment=[row("payment", 1), row("payment", 2, booking_id=2)])
    jobs.stream_unpaid_bookings(spark, root, out)
    append_parquet_file(root, "booking", [row("booking", 1)])
    assert collect_tuples(jobs.stream_unpaid_bookings(spark, root, out)) == [
        (1, 1, False)
    ]
    assert collect_tuples(Store(spark, out).read("early_payments"), "payment_id") == [
        (2,)
    ]


def test_file_with_old_modification_time_is_not_skipped(spark, landed, out):
    root = landed(booking=[row("booking", 1)])
    jobs.stream_monthly_booking_trend(spark, root, out)
    os.utime(append_parquet_file(root, "booking", [row("booking", 2)]), (1, 1))
    assert collect_tuples(
        jobs.stream_monthly_booking_trend(spark, root, out), "bookings"
    ) == [(2,)]


def test_running_query_processes_new_files(spark, landed, out):
    root = landed(**make_minimal_tables())
    store = Store(spark, out)
    bookings_df = read_stream(spark, root, "booking")
    listings_df = load_tables(spark, root)["listing"]
    query = start_listing_availability_stream(
        bookings_df, listings_df, store, every="100 milliseconds"
    )
    try:
        assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
        append_parquet_file(
            root, "booking", [row("booking", 1, booking_status="Confirmed")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(store.read("listing"), "availability_status") == [("Booked",)]
