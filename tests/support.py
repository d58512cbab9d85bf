"""Test helpers for building small tables and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from lodgemart.model import FEEDS, TABLES, get_table_definition

LANDING_TABLES = [*TABLES, *FEEDS]

# Default column values. A default row passes every validation rule if its parent rows have id 1.
# The password is a dummy value for tests.
VALID_DEFAULTS = {
    "users": dict(full_name="Ada Example", password="made-up-secret", status="Active"),
    "property": dict(host_id=1, title="Loft", country="Norland", city="Ashby"),
    "listing": dict(
        property_id=1, availability_status="Available", price_per_night=100
    ),
    "amenity": dict(amenity_name="Kettle"),
    "booking": dict(
        guest_id=1,
        listing_id=1,
        check_in_date="2025-03-01",
        check_out_date="2025-03-04",
        booking_date="2025-02-01 12:00",
        booking_status="Completed",
        total_amount=300,
    ),
    "payment": dict(
        booking_id=1,
        amount=300,
        payment_date="2025-02-01 12:05",
        payment_status="Completed",
    ),
    "review": dict(
        booking_id=1, guest_id=1, listing_id=1, rating=5, review_date="2025-03-05"
    ),
    "cancellation": dict(booking_id=1, cancelled_by=1),
    "booking_feed": dict(
        batch_id=1,
        sent_at="2026-01-05 09:00",
        operation="insert",
        guest_id=1,
        listing_id=1,
    ),
}


def row(table, key, **overrides):
    """Build a row with the given primary key from the table's valid defaults and any overrides."""
    unique_fields = {"email": f"user{key}@example.invalid"} if table == "users" else {}
    return {
        get_table_definition(table).key[0]: key,
        **VALID_DEFAULTS.get(table, {}),
        **unique_fields,
        **overrides,
    }


def make_feed_record(
    seq, booking_id, operation="insert", batch_id=1, listing_id=1, **fields
):
    """Build a synthetic booking feed record with the given fields in its JSON payload."""
    if operation == "insert":
        fields = {
            "check_in_date": "2026-02-01",
            "check_out_date": "2026-02-03",
            **fields,
        }
    ids = dict(booking_id=booking_id, batch_id=batch_id, listing_id=listing_id)
    return row(
        "booking_feed", seq, operation=operation, payload=json.dumps(fields), **ids
    )


def make_statement_feed(*records):
    """Build a synthetic statement feed from (statement_id, operation, table, values) tuples."""
    feed = []
    for seq, (statement_id, operation, table, values) in enumerate(records, 1):
        ids = {
            name: value
            for name, value in values.items()
            if name.endswith(("_id", "_by"))
        }
        fields = {name: value for name, value in values.items() if name not in ids}
        payload = fields["payload"] if "payload" in fields else json.dumps(fields)
        metadata = dict(
            line_seq=seq, statement_id=statement_id, sent_at="2026-01-05 09:00"
        )
        feed.append(
            dict(
                metadata, operation=operation, table_name=table, payload=payload, **ids
            )
        )
    return feed


def make_minimal_tables(**tables):
    """Build a user, guest, host, property and listing with id 1; ``tables`` adds or replaces tables."""
    parents = ("users", "guest", "host", "property", "listing")
    return {**{name: [row(name, 1)] for name in parents}, **tables}


def _cast_to_arrow_type(value, arrow_type):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(arrow_type):
        return (date if pa.types.is_date(arrow_type) else datetime).fromisoformat(value)
    return value


def append_parquet_file(root, table_name, rows):
    """Append rows to a landing table as a new Parquet file and return its path."""
    table_dir = Path(root) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(get_table_definition(table_name).schema)
    columns = [
        [_cast_to_arrow_type(record.get(field.name), field.type) for record in rows]
        for field in schema
    ]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark ignores hidden files, so write to one and rename it to hide partial writes from streams.
    pq.write_table(pa.table(columns, schema=schema), table_dir / ".arriving")
    return (table_dir / ".arriving").rename(part_path)


def write_tables(root, tables):
    for name in LANDING_TABLES:
        append_parquet_file(root, name, tables.get(name, []))
    return str(root)


def read_rows(root, table_name):
    """Return a landing table's distinct rows as dictionaries."""
    rows = pq.read_table(Path(root) / f"{table_name}.parquet").to_pylist()
    return list({tuple(record.values()): record for record in rows}.values())


def run_sql(sql, root):
    """Run a DuckDB query over the tables under ``root`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in (name for name in LANDING_TABLES if name in sql):
            path = Path(root) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE TABLE {name} AS FROM '{files}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df, *columns):
    """Collect a DataFrame, or the given columns of it, as tuples, preserving row order."""
    return [
        tuple(record) for record in (df.select(*columns) if columns else df).collect()
    ]


def sort_rows(rows):
    def non_float_sort_key(record):
        return [
            (value is None, value) for value in record if not isinstance(value, float)
        ]

    return sorted(rows, key=non_float_sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def assert_matches_sql(df, sql, root):
    columns, expected = run_sql(sql, root)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(collect_tuples(df), expected)


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_scans(monkeypatch):
    """Return a list that accumulates the FileScan plan lines of each subsequent Parquet write."""
    scans = []
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path):
        plan_lines = executed_plan(writer._df).splitlines()
        scans.extend([line for line in plan_lines if "FileScan" in line])
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    return scans


@contextmanager
def running_ahead(request, check):
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    A single small job leaves most cores idle, so the checks run concurrently in a thread pool.
    Yields a dict mapping each test to its future.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {test: pool.submit(check, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
