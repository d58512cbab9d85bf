"""Tests for the tables that the feed jobs write to their stores. All payloads are synthetic."""

from collections import Counter

import pytest

from lodgemart import Store, jobs
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_feed_record,
    make_minimal_tables,
    row,
    running_ahead,
    collect_tuples,
    write_tables,
)


def marketplace(feed):
    listings = [row("listing", 1), row("listing", 2)]
    return make_minimal_tables(
        listing=listings, booking=[row("booking", 1)] * 2, booking_feed=feed
    )


def test_reingestion_appends_only_new_records(spark, landed, out):
    feed = [
        make_feed_record(1, 1, listing_id=2),
        make_feed_record(2, 2),
        make_feed_record(3, 2),
        make_feed_record(4, 3, total_amount="lots"),
    ]
    root = landed(**marketplace(feed))
    jobs.ingest_booking_feed(spark, root, out)
    append_parquet_file(
        root,
        "booking_feed",
        [
            make_feed_record(2, 2),
            make_feed_record(5, 2),
            make_feed_record(6, 3, booking_status=None),
        ],
    )
    outcomes = jobs.ingest_booking_feed(spark, root, out).orderBy("feed_seq").collect()
    assert [seq for seq, _, outcome, *_ in outcomes if outcome == "accepted"] == [2, 6]

    snapshot = Store(spark, out).snapshot()
    expected_statuses = [(1, "Completed"), (2, "Confirmed"), (3, None)]
    assert_same_rows(
        collect_tuples(snapshot.read("booking"), "booking_id", "booking_status"),
        expected_statuses,
    )
    listings = collect_tuples(
        snapshot.read("listing"), "listing_id", "availability_status"
    )
    assert_same_rows(listings, [(1, "Booked"), (2, "Available")])
    quarantine = {
        entry.feed_seq: entry for entry in snapshot.read("quarantine").collect()
    }
    assert sorted(quarantine) == [1, 3, 4, 5]
    assert quarantine[4][-3:] == (feed[3]["payload"], "ill_typed", "total_amount")


def test_rejected_batch_does_not_reserve_booking_ids(spark, landed, out):
    booking_ids_by_batch = {
        1: [10, 11],
        2: [11, 12],
        3: [12, 13],
        4: [14, 14],
        5: [1, 15],
        6: [14, 15],
    }
    feed = [
        make_feed_record(
            10 * batch_id + n,
            booking_id,
            batch_id=batch_id,
            listing_id=2 if batch_id == 2 else 1,
        )
        for batch_id, booking_ids in booking_ids_by_batch.items()
        for n, booking_id in enumerate(booking_ids)
    ]
    root = landed(**marketplace(feed))
    jobs.append_booking_batches(spark, root, out)
    batches_df = jobs.append_booking_batches(spark, root, out)
    assert_same_rows(
        collect_tuples(batches_df.filter("committed"), "batch_id"), [(1,), (3,), (6,)]
    )

    snapshot = Store(spark, out).snapshot()
    assert sorted(b.booking_id for b in snapshot.read("booking").collect()) == [
        1,
        *range(10, 16),
    ]
    assert (
        snapshot.read("listing").filter("availability_status = 'Booked'").count() == 1
    )
    reason_counts = Counter(
        entry.reason for entry in snapshot.read("quarantine").collect()
    )
    assert reason_counts == {"duplicate_key": 4, "batch_refused": 2}


@pytest.fixture(scope="module")
def two_deliveries(request, spark, odd, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("deliveries")

    def assert_incremental_matches_full_load(name):
        job = getattr(jobs, name)
        tables = generate_edge_case_tables()
        full_store = Store(spark)
        incremental_store = Store(spark)
        feed = tables["booking_feed"]
        root = write_tables(base_dir / name, tables | {"booking_feed": feed[::2]})
        job(spark, root, incremental_store.root)
        append_parquet_file(root, "booking_feed", feed[1::2] + feed[:50])
        expected = collect_tuples(job(spark, odd, full_store.root))
        assert_same_rows(
            collect_tuples(job(spark, root, incremental_store.root)), expected
        )
        for table in ("booking", "listing", "quarantine"):
            assert_same_rows(
                collect_tuples(incremental_store.read(table)),
                collect_tuples(full_store.read(table)),
            )

    with running_ahead(request, assert_incremental_matches_full_load) as futures:
        yield futures


@pytest.mark.parametrize("name", ["ingest_booking_feed", "append_booking_batches"])
def test_out_of_order_incremental_loads_match_full_load(request, two_deliveries, name):
    two_deliveries[request.node].result()


def test_late_invalid_record_rolls_back_batch_and_unblocks_conflicting_batch(
    spark, landed, out
):
    root = landed(
        **marketplace(
            [make_feed_record(1, 10), make_feed_record(5, 10, batch_id=2, listing_id=2)]
        )
    )
    jobs.append_booking_batches(spark, root, out)
    late_records_root = landed(
        **marketplace(
            [make_feed_record(2, 11), make_feed_record(3, 12, no_of_guests=0)]
        )
    )
    batches_df = jobs.append_booking_batches(spark, late_records_root, out)
    assert_same_rows(collect_tuples(batches_df), [(1, 3, 1, False), (2, 1, 0, True)])
    snapshot = Store(spark, out).snapshot()
    assert_same_rows(
        collect_tuples(snapshot.read("booking"), "booking_id", "listing_id"),
        [(1, 1), (10, 2)],
    )
    listings = collect_tuples(
        snapshot.read("listing"), "listing_id", "availability_status"
    )
    assert_same_rows(listings, [(1, "Available"), (2, "Booked")])
    assert_same_rows(
        collect_tuples(snapshot.read("quarantine"), "feed_seq"), [(1,), (2,), (3,)]
    )


def test_feed_deletes_cascade_to_child_tables_after_merge(spark, landed, out):
    feed = [
        make_feed_record(1, 1, "delete"),
        make_feed_record(2, 1),
        make_feed_record(3, 2, "update", booking_status="Cancelled"),
        make_feed_record(4, 3, "delete"),
        make_feed_record(5, 4),
    ]
    table_names = ("booking", "payment", "review", "cancellation")
    tables = {
        name: [row(name, n, booking_id=n) for n in (1, 2, 3)] for name in table_names
    }
    root = landed(**make_minimal_tables(**tables, booking_feed=feed))
    jobs.merge_booking_changes(spark, root, out)
    for _ in range(2):
        summary = collect_tuples(jobs.cascade_feed_deletes(spark, root, out))
        assert_same_rows(
            summary,
            [("booking", 2, 3, 7), *((name, 2, 1, 2) for name in table_names[1:])],
        )
    bookings = collect_tuples(
        Store(spark, out).read("booking"), "booking_id", "booking_status"
    )
    assert_same_rows(bookings, [(1, "Confirmed"), (2, "Cancelled"), (4, "Confirmed")])


def test_merge_tracks_skipped_records_and_deleted_ids(spark, landed, out):
    feed = [
        make_feed_record(1, 1, "delete"),
        make_feed_record(2, 1, "update", no_of_guests="9"),
        make_feed_record(3, 2, "delete"),
        make_feed_record(4, 2),
        make_feed_record(5, 2, "update", booking_status=None),
        make_feed_record(6, 3),
        make_feed_record(7, 3, "delete"),
        make_feed_record(8, 3),
        make_feed_record(9, 3, "upsert"),
        make_feed_record(10, None),
    ]
    merged_df = jobs.merge_booking_changes(
        spark, landed(**marketplace(feed[::-1])), out
    )
    remaining = collect_tuples(merged_df, "booking_id", "booking_status", "last_seq")
    assert_same_rows(remaining, [(2, None, 5), (3, "Confirmed", 8)])
    snapshot = Store(spark, out).snapshot()
    assert_same_rows(
        collect_tuples(snapshot.read("deleted_bookings")), [(1, False), (3, True)]
    )
    skipped = collect_tuples(snapshot.read("quarantine"), "feed_seq", "reason")
    assert_same_rows(skipped, [(9, "unknown_operation"), (10, "no_booking_id")])


def test_typed_and_rejected_rows_are_written_separately(spark, landed, out):
    feed = [
        make_feed_record(1, 1, no_of_guests="2.5"),
        make_feed_record(2, 2, no_of_guests="two"),
    ]
    jobs.conform_types(spark, landed(booking_feed=feed), out)
    snapshot = Store(spark, out).snapshot()
    assert collect_tuples(snapshot.read("typed"), "feed_seq", "no_of_guests") == [
        (1, 3)
    ]
    assert collect_tuples(snapshot.read("rejects"), "feed_seq", "payload") == [
        (2, feed[1]["payload"])
    ]
