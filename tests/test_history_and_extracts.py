from collections import Counter, defaultdict
from datetime import date

import pytest

from lodgemart import Store, Tables, jobs, load_tables
from lodgemart.model import SNAPSHOTS, TABLES
from lodgemart.plans.loading.extracts import OWNER_KEY_COLUMNS, read_extract
from lodgemart.plans.loading.history import merge_delivery, tables_as_of
from lodgemart.sources.store import Transaction
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_minimal_tables,
    read_rows,
    row,
    collect_tuples,
)
from tests.test_plans import get_planned_shuffles

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def test_history_adds_versions_only_for_new_and_changed_rows(spark, landed, out):
    incoming_rows = [
        row("listing", 1, price_per_night=1),
        row("listing", 1, price_per_night=120, house_rules=""),
        row("listing", 2),
        row("listing", 4),
        row("listing", None),
    ]
    snapshot_rows = [
        dict(record, row_seq=n, table_name="listing")
        for n, record in enumerate(incoming_rows)
    ]
    snapshot_rows.append(dict(row("listing", 5), row_seq=9, table_name="Listing"))
    root = landed(
        listing=[row("listing", n) for n in (1, 2, 3)], next_snapshots=snapshot_rows
    )
    jobs.track_snapshot_history(spark, root, out)
    assert sorted(
        collect_tuples(jobs.track_snapshot_history(spark, root, out).drop("table_name"))
    ) == [
        (1, JANUARY, FEBRUARY, None),
        (1, FEBRUARY, None, "price_per_night,house_rules"),
        (2, JANUARY, None, None),
        (3, JANUARY, None, None),
        (4, FEBRUARY, None, None),
    ]
    store = Store(spark, out)

    def get_prices_as_of(as_of_date):
        listings_df = tables_as_of(store.snapshot(), as_of_date)["listing"]
        assert listings_df.columns == SNAPSHOTS["listing"].columns
        return sorted(collect_tuples(listings_df, "listing_id", "price_per_night"))

    assert get_prices_as_of(date(2025, 12, 31)) == []
    assert get_prices_as_of(date(2026, 1, 31)) == [(1, 100), (2, 100), (3, 100)]
    assert get_prices_as_of(FEBRUARY) == [(1, 120), (2, 100), (3, 100), (4, 100)]
    correction = load_tables(spark, landed(listing=[row("listing", 1)]))
    assert (
        merge_delivery(store, correction, FEBRUARY).read("listing_history").count() == 4
    )
    assert get_prices_as_of(FEBRUARY)[0] == (1, 100)
    with pytest.raises(ValueError, match="already reaches"):
        merge_delivery(store, correction, date(2026, 1, 15))


def expected_country_extract(rows_by_table, country):
    """Return a country's rows by table: its properties, their descendants and all referenced rows."""
    extract = defaultdict(
        list, property=[p for p in rows_by_table["property"] if p["country"] == country]
    )
    for name, column in OWNER_KEY_COLUMNS.items():
        parent_keys = {parent[column] for parent in extract[column.removesuffix("_id")]}
        extract[name] = [
            record for record in rows_by_table[name] if record[column] in parent_keys
        ]
    by_key = {
        name: {r[table.key[0]]: r for r in rows_by_table[name]}
        for name, table in TABLES.items()
    }
    by_key["admin"] = {
        n: u for n, u in by_key["users"].items() if u["admin_role"] is not None
    }
    for name, table in reversed(TABLES.items()):
        for field in table.references:
            referenced_keys = {record[field.name] for record in extract[name]} & by_key[
                field.parent
            ].keys()
            extract[field.parent.replace("admin", "users")] += map(
                by_key[field.parent].get, referenced_keys
            )
    return {
        name: {tuple(record.values()) for record in extract[name]} for name in TABLES
    }


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_country_extract_contains_own_and_referenced_rows(spark, request, out, tables):
    root = request.getfixturevalue(tables)
    rows_by_table = {name: read_rows(root, name) for name in TABLES}
    extracts = {
        c: expected_country_extract(rows_by_table, c)
        for c in {p["country"] for p in rows_by_table["property"]}
    }
    expected = [
        (country, name, len(records), sum(record[0] for record in records))
        for country, extract in extracts.items()
        for name, records in extract.items()
        if records
    ]
    assert_same_rows(
        collect_tuples(jobs.split_marketplace_by_country(spark, root, out)), expected
    )
    null_country_extract = read_extract(Store(spark, out).snapshot(), None)
    for name in ("users", "property", "review"):
        assert_same_rows(
            collect_tuples(null_country_extract[name]), list(extracts[None][name])
        )
    assert "PartitionFilters: [isnotnull(extract" in executed_plan(
        null_country_extract["booking"]
    )


def make_paid_booking_tables(num_listings):
    """Build tables with `num_listings` listings, each with one booking and one payment."""
    ids = range(1, num_listings + 1)
    return make_minimal_tables(
        listing=[row("listing", n) for n in ids],
        booking=[row("booking", n, listing_id=n) for n in ids],
        payment=[row("payment", n, booking_id=n) for n in ids],
    )


def test_split_reuses_join_shuffle_for_deduplication(
    spark, landed, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = make_paid_booking_tables(20)
    full_row_shuffles = {}
    original_replace = Transaction.replace
    tables["review"] = [row("review", n, booking_id=max(n - 20, 1)) for n in range(40)]

    def capture_shuffles(transaction, name, rows, **options):
        if name in ("booking", "payment", "review"):
            last_column = TABLES[name].columns[-1]
            full_row_shuffles[name] = [
                keys
                for keys, columns in get_planned_shuffles(rows)
                if last_column in columns
            ]
        original_replace(transaction, name, rows, **options)

    monkeypatch.setattr(Transaction, "replace", capture_shuffles)
    jobs.split_marketplace_by_country(spark, landed(**tables))
    # One shuffle to join with the parent table, and one to repartition for the write.
    assert len(full_row_shuffles["booking"]) == len(full_row_shuffles["payment"]) == 2
    # Reviews of the one skewed booking are partitioned by their own columns to spread the load.
    assert any("review_id#" in keys for keys in full_row_shuffles["review"])


def test_split_drops_only_exact_duplicates_for_skewed_and_unskewed_keys(
    spark, landed, out
):
    tables = make_paid_booking_tables(40)
    tables["payment"] += [row("payment", n, booking_id=1) for n in range(100, 140)]
    for booking_id in (1, 2):
        edge_cases = [(None, 5), (None, None), (booking_id, 7), (booking_id, None)]
        tables["payment"] += 2 * [
            row("payment", n, booking_id=booking_id, amount=a) for n, a in edge_cases
        ]
    matched_counts = Counter(
        (p["payment_id"], p["booking_id"], p["amount"]) for p in tables["payment"]
    )
    tables["payment"] += [
        row("payment", 200, booking_id=None),
        row("payment", 201, booking_id=99),
    ]
    tables["booking"] += [row("booking", None), row("booking", 99, listing_id=None)]
    source = load_tables(spark, landed(**tables))

    def split_and_count_payments(source):
        jobs.split_marketplace_by_country(spark, source, out)
        extract = read_extract(Store(spark, out).snapshot(), "Norland")
        assert extract["booking"].count() == 41 and extract["review"].isEmpty()
        return Counter(
            collect_tuples(extract["payment"], "payment_id", "booking_id", "amount")
        )

    assert split_and_count_payments(source) == Counter(set(matched_counts))
    assert (
        split_and_count_payments(
            Tables.of({name: source[name] for name in TABLES}, with_copies=())
        )
        == matched_counts
    )


def test_empty_marketplace_has_no_extracts(spark, landed):
    assert jobs.split_marketplace_by_country(spark, landed()).isEmpty()
