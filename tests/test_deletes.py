"""Tests for the tables that the bulk delete jobs write to their stores."""

import pytest

from lodgemart import Store, jobs, load_tables
from lodgemart.model import TABLES
from tests.support import running_ahead, collect_tuples

# Job name -> (output tables, expression summed over the job's result to count deleted rows).
DELETES = {
    "cascade_delete_bookings": ("booking payment review cancellation", "rows_removed"),
    "cascade_delete_users": (
        "users guest host property listing listing_amenity",
        "int(deleted)",
    ),
    "cascade_delete_catalog": (
        "listing amenity listing_amenity",
        "matched_rows * int(committed)",
    ),
}


@pytest.fixture(scope="module")
def deletes(request, spark, odd):
    before = load_tables(spark, odd)
    existing_orphans = set(collect_tuples(jobs.check_foreign_keys(spark, before)))

    def verify_delete_job(name):
        job, (output_tables, deleted_count_expr), store = (
            getattr(jobs, name),
            DELETES[name],
            Store(spark),
        )
        assert (
            job(spark, before, store.root)
            .selectExpr(f"sum({deleted_count_expr})")
            .first()[0]
            > 0
        )
        remaining_dfs = {
            table: store.read(table) for table in TABLES if table in store.snapshot()
        }
        assert list(remaining_dfs) == output_tables.split()
        for table, df in remaining_dfs.items():
            rows = collect_tuples(df)
            assert len(set(rows)) == len(rows) and set(rows) <= set(
                collect_tuples(before[table])
            )
        after = before.replace(**remaining_dfs)
        assert (
            set(collect_tuples(jobs.check_foreign_keys(spark, after)))
            <= existing_orphans
        )
        assert (
            job(spark, after).selectExpr(f"sum({deleted_count_expr})").first()[0] == 0
        )

    with running_ahead(request, verify_delete_job) as futures:
        yield futures


@pytest.mark.parametrize("name", DELETES)
def test_delete_preserves_other_rows_adds_no_orphans_and_is_idempotent(
    request, deletes, name
):
    deletes[request.node].result()
