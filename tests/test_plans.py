"""Test the physical plan properties that performance at scale depends on."""

from collections import Counter

import pytest

from lodgemart import Tables, jobs, load_tables
from lodgemart.model import BOOKING, PAYMENT, REVIEW
from lodgemart.operators.joins import (
    lookup_join,
    filter_by_batch_keys,
    prefilter_by_batch_keys,
)
from lodgemart.operators.rules import find_foreign_key_violations
from lodgemart.plans.loading.marketplace import validate_rows
from tests.support import executed_plan

# Thresholds scaled down so that a few thousand rows behave like a table too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, how):
    configure(LARGE_DATA_CONF)
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "xxhash64(id) load"
    )
    counts_df = skewed_df.filter("load > 0").groupBy("key").count()
    assert "skew=true" in executed_plan(
        lookup_join(skewed_df, counts_df, "key", how).groupBy("key").max()
    )


def test_foreign_key_check_uses_skew_join_for_hot_parent_key(spark, configure):
    configure(LARGE_DATA_CONF)
    ids_df = spark.range(0, 60_000, 1, 8)
    payments_df = ids_df.selectExpr(
        "xxhash64(id) payment_id", "if(id % 3 = 0, 0, id) booking_id"
    )
    parent_tables = Tables.of({"booking": spark.range(6_000).toDF("booking_id")})
    (violations_df,) = find_foreign_key_violations(payments_df, PAYMENT, parent_tables)
    assert "skew=true" in executed_plan(violations_df)
    assert violations_df.count() == 36_000


@pytest.mark.parametrize("key", ["nullif(id, 0)", "string(nullif(id, 0))"])
def test_large_batch_prefilters_unmatched_rows_before_shuffle(spark, configure, key):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_df, batch_df = (
        spark.range(0, 100_000, step).selectExpr(f"{key} AS key") for step in (1, 10)
    )
    matched_df = filter_by_batch_keys(table_df, batch_df, "key")
    assert "BroadcastHashJoin" in executed_plan(matched_df)
    assert Counter(matched_df.collect()) == Counter(batch_df.collect())
    assert prefilter_by_batch_keys(table_df, batch_df, "key").count() < 12_000


def get_planned_shuffles(df):
    """Yield the partitioning and schema of each shuffle in a DataFrame's initial physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            yield node.outputPartitioning().toString(), node.schema().treeString()


@pytest.mark.parametrize(
    "table", [BOOKING, PAYMENT, REVIEW], ids=lambda table: table.name
)
def test_load_shuffles_full_rows_once_and_filters_null_keys(
    spark, odd, configure, table
):
    configure(LARGE_DATA_CONF)
    tables = load_tables(spark, odd)
    shuffles = list(get_planned_shuffles(validate_rows(tables, table, tables)))
    assert sum(schema.count("|--") >= len(table.columns) for _, schema in shuffles) == 1
    for field in table.fields[1:]:
        field_shuffles = [
            schema
            for partitioning, schema in shuffles
            if f"{field.name}#" in partitioning
        ]
        assert bool(field_shuffles) == bool(field.parent or field.unique)
    plan = executed_plan(validate_rows(tables, table, tables))
    assert all(
        f"isnotnull({f.name}#" in plan for f in table.fields if f.parent or f.unique
    )


def test_reports_push_down_filters_and_prune_columns(spark, odd, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(jobs.host_revenue(spark, odd))
    assert "In(booking_status, [Completed,Confirmed])" in plan
    assert not any(
        unused in plan for unused in ("check_in_date", "password", "EvalPython")
    )


def test_row_rules_are_pushed_down_to_scan(spark, odd, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert "Or(LessThan(rating,1),GreaterThan(rating,5))" in executed_plan(
        jobs.check_ranges(spark, odd)
    )


def test_top_n_limits_are_applied_before_shuffle(spark, odd):
    assert "TakeOrderedAndProject" in executed_plan(jobs.top_rated_listings(spark, odd))
    assert "5, Partial" in executed_plan(jobs.top_listings_per_city(spark, odd))


def test_tables_without_duplicates_skip_deduplication_shuffle(spark, odd):
    raw_tables = load_tables(spark, odd)
    deduplicated_tables = Tables.of({"payment": raw_tables["payment"]}, with_copies=())
    plans = [
        executed_plan(jobs.payment_status_breakdown(spark, t))
        for t in (raw_tables, deduplicated_tables)
    ]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [2, 1]


@pytest.mark.parametrize(
    "job",
    [
        jobs.overlapping_stays,
        jobs.nearby_price_comparison,
        jobs.host_revenue_concentration,
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, odd, job):
    plan = executed_plan(job(spark, odd))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
