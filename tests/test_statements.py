"""Test the statement jobs against a sequential replay of the feed. All payloads are synthetic."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lodgemart import Store, jobs
from lodgemart.model import DATE, ID, INT, NORMALISED, NOW, TEXT, TIMESTAMP
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    make_minimal_tables,
    read_rows,
    row,
    capture_write_scans,
    make_statement_feed,
    collect_tuples,
)
from tests.test_parsing import parse_strict_json_object

BOOKING_DEFAULTS = dict(
    guest_id=1, check_in_date="2026-02-01", check_out_date="2026-02-03"
)


def read_normalised_tables(root):
    rows = {name: read_rows(root, name) for name in NORMALISED if name != "admin"}
    admins = (user for user in rows["users"] if user["admin_role"] is not None)
    rows["admin"] = [dict(user, role=user["admin_role"]) for user in admins]
    return {
        name: {get_primary_key(t, r): r for r in rows[name]}
        for name, t in NORMALISED.items()
    }


def get_primary_key(table, values):
    return tuple(values[column] for column in table.key)


def read_statements(root, operation):
    statements = defaultdict(list)
    for record in read_rows(root, "statement_feed"):
        if record["operation"] == operation and record["table_name"] in NORMALISED:
            statements[record["statement_id"], record["table_name"]].append(record)
    return sorted(statements.items())


def cast_text(text, data_type):
    text = json.dumps(text) if isinstance(text, (bool, list, dict)) else text
    if text is None or data_type == TEXT:
        return text
    text = text.strip(" ")
    date_pattern = r"\d{4}-\d\d-\d\d"
    patterns = {
        DATE: date_pattern,
        TIMESTAMP: date_pattern + r" \d\d:\d\d:\d\d(\.\d{1,6})?",
    }
    if not re.fullmatch(patterns.get(data_type, r"[+-]?\d+(\.\d+)?"), text, re.ASCII):
        raise ValueError(text)
    if data_type in patterns:
        return (date if data_type == DATE else datetime).fromisoformat(text)
    scale = 0 if data_type == INT else data_type.scale
    number = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    limit = (
        2**31 + (number < 0)
        if data_type == INT
        else 10 ** (data_type.precision - scale)
    )
    if abs(number) >= limit:
        raise ValueError(text)
    return number


def parse_statement_row(record, table):
    """Parse a feed record into a row, or return the rejection reason if parsing fails."""
    payload = parse_strict_json_object(record["payload"] or "")
    if payload is None:
        return "malformed"
    defaults = {
        f.name: record["sent_at"] if f.default is NOW else f.default
        for f in table.fields
    }
    provided = [
        field for field in table.fields if field.name in payload and field.type != ID
    ]
    try:
        parsed = {
            field.name: cast_text(payload[field.name], field.type) for field in provided
        }
    except (ValueError, ArithmeticError):
        return "ill_typed"
    return (
        defaults
        | parsed
        | {f.name: record[f.name] for f in table.fields if f.type == ID}
    )


def satisfies_field_constraints(field, value):
    return (
        (not field.one_of or value in field.one_of)
        and (not field.max_length or len(value.rstrip(" ")) <= field.max_length)
        and (field.at_least is None or value >= field.at_least)
        and (field.above is None or value > field.above)
        and (field.at_most is None or value <= field.at_most)
    )


def get_unique_keys(table, values):
    unique = {(c, values[c]) for c in table.unique_columns if values[c] is not None}
    return unique | {get_primary_key(table, values)}


def failure(values, table, tables, existing_keys):
    if isinstance(values, str):
        return values
    non_null_fields = [
        field for field in table.fields if values[field.name] is not None
    ]
    if any(
        f not in non_null_fields
        for f in table.fields
        if f.required or f.name in table.key
    ):
        return "missing"
    has_invalid_dates = (
        table.row_checks and values["check_out_date"] <= values["check_in_date"]
    )
    if has_invalid_dates or not all(
        satisfies_field_constraints(field, values[field.name])
        for field in non_null_fields
    ):
        return "bad_value"
    if any(
        f.parent and (values[f.name],) not in tables[f.parent] for f in non_null_fields
    ):
        return "orphan"
    return "taken" if get_unique_keys(table, values) & existing_keys else None


def measured(value):
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days
    return len(value) if isinstance(value, str) else value or 0


def replay_inserts(root, tables):
    statements = read_statements(root, "insert")
    for name, table in NORMALISED.items():
        existing_keys = set().union(
            *(get_unique_keys(table, values) for values in tables[name].values())
        )
        for (statement_id, _), records in (
            entry for entry in statements if entry[0][1] == name
        ):
            rows = {
                record["line_seq"]: parse_statement_row(record, table)
                for record in records
            }
            failures = {
                seq: failure(values, table, tables, existing_keys)
                for seq, values in rows.items()
            }
            row_keys = {
                seq: get_unique_keys(table, rows[seq])
                for seq in rows
                if not failures[seq]
            }
            key_counts = Counter(key for keys in row_keys.values() for key in keys)
            failures |= {
                seq: "doubled"
                for seq in row_keys
                if max(map(key_counts.get, row_keys[seq])) > 1
            }
            if any(failures.values()):
                for seq in rows:
                    yield seq, statement_id, name, failures[seq] or "rolled_back", None
                continue
            existing_keys.update(key_counts)
            for seq, values in rows.items():
                tables[name][get_primary_key(table, values)] = values
                yield seq, statement_id, name, "inserted", sum(
                    map(measured, values.values())
                )


def replay_deletes(root, tables):
    children = defaultdict(list)
    for name, table in NORMALISED.items():
        for field in table.references:
            for key, values in tables[name].items():
                children[field.parent, (values[field.name],)].append(
                    (name, key, field.cascade)
                )
    for (statement_id, name), records in read_statements(root, "delete"):
        keys = {get_primary_key(NORMALISED[name], record) for record in records}
        to_delete = [
            (name, key) for key in keys if key in tables[name] and None not in key
        ]
        matched_count, blockers = len(to_delete), set()
        for parent in to_delete:
            for child, key, cascades in children[parent]:
                if key in tables[child]:
                    (to_delete.append if cascades else blockers.add)((child, key))
        deleted = [] if blockers else to_delete
        for table, key in deleted:
            del tables[table][key]
        yield statement_id, name, matched_count, len(blockers), not blockers, len(
            deleted
        )


@pytest.mark.parametrize(
    ("job", "replay"),
    [
        (jobs.apply_insert_statements, replay_inserts),
        (jobs.apply_delete_statements, replay_deletes),
    ],
)
def test_job_matches_sequential_replay_on_sample(spark, sample, out, job, replay):
    tables = read_normalised_tables(sample)
    assert_same_rows(
        collect_tuples(job(spark, sample, out)), list(replay(sample, tables))
    )
    snapshot = Store(spark, out).snapshot()
    for name, table in NORMALISED.items():
        assert snapshot.read(name).schema.simpleString() == table.schema.simpleString()
        assert_same_rows(
            collect_tuples(snapshot.read(name), *table.key), list(tables[name])
        )


def test_late_malformed_record_rolls_back_statement_and_dependent_rows(
    spark, landed, out
):
    user = dict(full_name="Bo", email="bo@example.invalid", password="made-up-secret")
    feed = make_statement_feed(
        (
            1,
            "insert",
            "booking",
            dict(BOOKING_DEFAULTS, booking_id=1, listing_id=1, admin_id=2),
        ),
        (2, "insert", "admin", dict(user_id=2)),
        (3, "insert", "users", dict(user, user_id=2)),
        (4, "insert", "users", dict(user, user_id=3)),
        (
            3,
            "insert",
            "users",
            dict(user_id=4, payload='{"password": "made-up-secret", "ema'),
        ),
    )
    root = landed(**make_minimal_tables(statement_feed=feed[:4]))
    store = Store(spark, out)

    def run_inserts():
        outcomes_df = jobs.apply_insert_statements(spark, root, out).orderBy("line_seq")
        user_ids = sorted(
            user_id for (user_id,) in collect_tuples(store.read("users"), "user_id")
        )
        status = store.read("listing").first().availability_status
        return (
            " ".join(outcome for (outcome,) in collect_tuples(outcomes_df, "outcome")),
            user_ids,
            status,
        )

    assert run_inserts() == ("inserted inserted inserted taken", [1, 2], "Booked")
    assert collect_tuples(store.read("admin")) == [(2, None, None)]
    append_parquet_file(root, "statement_feed", feed)
    assert run_inserts() == (
        "orphan orphan rolled_back inserted malformed",
        [1, 3],
        "Available",
    )
    assert store.read("booking").isEmpty() and store.read("admin").isEmpty()
    assert sorted(collect_tuples(store.read("refused_inserts"), "line_seq")) == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    for file in set(Path(out).rglob("*.parquet")) - set(Path(out, "users").rglob("*")):
        assert "made-up-secret" not in str(pq.read_table(file).to_pylist())
    with pytest.raises(ValueError, match="no longer holds"):
        jobs.apply_insert_statements(spark, landed(statement_feed=feed[4:]), out)


def test_inserts_scan_feed_and_parent_table_once(
    spark, landed, out, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    feed = make_statement_feed(
        (1, "insert", "booking", dict(BOOKING_DEFAULTS, booking_id=2, listing_id=1)),
        (2, "insert", "payment", dict(payment_id=1, booking_id=2, amount=5)),
        (
            3,
            "insert",
            "cancellation",
            dict(cancellation_id=1, booking_id=1, cancelled_by=1),
        ),
    )
    root = landed(
        **make_minimal_tables(booking=[row("booking", 1)], statement_feed=feed)
    )
    scans = capture_write_scans(monkeypatch)
    assert collect_tuples(
        jobs.apply_insert_statements(spark, root, out), "outcome"
    ) == 3 * [("inserted",)]
    assert sum(f"{root}/statement_feed.parquet" in scan for scan in scans) == 1
    assert sum(f"{out}/booking/" in scan for scan in scans) == 1


def test_inserts_handle_null_keys_duplicates_and_unknown_tables(spark, landed, out):
    def make_user(user_id, name):
        email = name and f"{name}@example.invalid"
        return dict(
            user_id=user_id, full_name="Bo", email=email, password="made-up-secret"
        )

    cases = [
        ("taken", (1, "insert", "users", make_user(1, "bo"))),
        ("rolled_back", (1, "insert", "users", make_user(2, "bo"))),
        ("doubled", (2, "insert", "users", make_user(3, "cy"))),
        ("doubled", (2, "insert", "users", make_user(3, "di"))),
        ("missing", (3, "insert", "users", make_user(None, "ed"))),
        ("missing", (3, "insert", "users", make_user(4, None))),
        ("inserted", (4, "insert", "users", make_user(5, "bo"))),
        ("inserted", (5, "insert", "guest", dict(user_id=5))),
        ("orphan", (6, "insert", "guest", dict(user_id=2))),
        ("taken", (7, "insert", "guest", dict(user_id=1))),
        ("malformed", (8, "insert", "host", dict(user_id=5, payload=None))),
        (None, (9, "insert", "Users", make_user(6, "fay"))),
        (None, (9, "insert", None, make_user(6, "fay"))),
        (None, (9, None, "users", make_user(6, "fay"))),
    ]
    feed = make_statement_feed(*(record for _, record in cases))
    users = [row("users", 1), row("users", 1), row("users", None)]
    root = landed(**make_minimal_tables(users=users, statement_feed=2 * feed))
    actual = collect_tuples(
        jobs.apply_insert_statements(spark, root, out), "line_seq", "outcome"
    )
    assert sorted(actual) == [
        (n, outcome) for n, (outcome, _) in enumerate(cases, 1) if outcome
    ]


def test_empty_feed_inserts_no_rows(spark, landed, out):
    assert jobs.apply_insert_statements(
        spark, landed(**make_minimal_tables()), out
    ).isEmpty()
    assert collect_tuples(Store(spark, out).read("users"), "user_id") == [(1,)]


def test_rejected_delete_succeeds_after_blocking_rows_are_deleted(spark, landed, out):
    feed = make_statement_feed(
        (1, "delete", "users", dict(user_id=1)),
        (1, "delete", "users", dict(user_id=2)),
        (2, "delete", "users", dict(user_id=1)),
        (2, "delete", "booking", dict(booking_id=1)),
        (3, "delete", "listing", dict(listing_id=1)),
        (4, "delete", "listing_amenity", dict(listing_id=9)),
        (5, "Delete", "users", dict(user_id=2)),
    )
    tables = make_minimal_tables(
        users=[row("users", 1, admin_role="Chief"), row("users", 2)],
        listing_amenity=[row("listing_amenity", 1), row("listing_amenity", 9)],
        booking=[row("booking", 1)] * 2,
        payment=[row("payment", 1)],
    )
    outcomes_df = jobs.apply_delete_statements(
        spark, landed(**tables, statement_feed=feed * 2), out
    )
    assert sorted(collect_tuples(outcomes_df)) == [
        (1, "users", 2, 1, False, 0),
        (2, "booking", 1, 0, True, 2),
        (2, "users", 1, 0, True, 7),
        (3, "listing", 0, 0, True, 0),
        (4, "listing_amenity", 0, 0, True, 0),
    ]
    assert collect_tuples(Store(spark, out).read("listing_amenity")) == [(9, None)]
    blockers = sorted(collect_tuples(Store(spark, out).read("blocking_references")))
    assert blockers == [
        (1, "users", "booking", rule, "1") for rule in ("guest_id", "listing_id")
    ]


def test_admin_check_includes_rejected_inserts(spark, landed):
    admins = [
        dict(user_id=1, role="x" * 50 + "  ", access_level=5),
        dict(user_id=2, role="é" * 51, access_level="5.5"),
        dict(user_id=3, access_level=0),
        dict(user_id=3, access_level=0),
        dict(user_id=4, access_level="high"),
        dict(user_id=4, payload="{"),
        dict(),
    ]
    feed = make_statement_feed(
        *((1, "insert", "admin", values) for values in admins),
        (2, "insert", "users", dict(user_id=2, payload="{")),
        (3, "delete", "admin", dict(user_id=1)),
    )
    root = landed(users=[row("users", 1, admin_role="Chief")], statement_feed=feed * 2)
    assert Counter(
        collect_tuples(jobs.check_admin_table(spark, root), "rule_name", "row_key")
    ) == {
        ("repeated_key", "1"): 2,
        ("role", "2"): 1,
        ("access_level", "2"): 1,
        ("repeated_key", "3"): 2,
        ("user_id", "3"): 2,
        ("access_level", "3"): 2,
        ("null_key", "null"): 1,
    }
