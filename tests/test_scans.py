"""Test the ordered scan and order statistics against pure Python reference implementations."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from lodgemart.operators import ranking
from lodgemart.operators.scans import (
    _assign_slices,
    next_value,
    group_sum,
    ordered_scan,
    previous_non_null,
    row_number,
    running_sum,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("partitions", [1, 40])
def test_ordered_scan_matches_sequential_scan_per_group(
    spark, configure, by, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(partitions)
    keys = [None, 1, 1, 1, 1, *range(8)]
    times = [None, *range(20)]
    rows = [
        (rng.choice(keys), rng.choice(times), n, rng.choice([None, None, None, -2, 5]))
        for n in range(600)
    ]
    groups, expected = defaultdict(list), []
    for record in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2])):
        groups[record[0] if by else None].append(record)
    for group in groups.values():
        amounts = [record[3] for record in group]
        for i, record in enumerate(group):
            preceding = [amount for amount in amounts[:i] if amount is not None]
            sums = sum(filter(None, amounts[: i + 1])), sum(filter(None, amounts))
            next_id = group[i + 1][2] if i + 1 < len(group) else None
            expected.append(
                (*record, i + 1, *sums, preceding[-1] if preceding else None, next_id)
            )
    scanned_df = ordered_scan(
        spark.createDataFrame(rows, "key int, time int, id int, amount int"),
        by,
        ["time", "id"],
        place=row_number(),
        so_far=running_sum("amount"),
        total=group_sum("amount"),
        before=previous_non_null("amount"),
        after=next_value("id"),
    )
    assert_same_rows(collect_tuples(scanned_df), expected)


def test_skewed_group_is_split_into_small_slices_despite_equal_times(spark, configure):
    configure({"spark.sql.shuffle.partitions": 50})
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    slice_counts_df = (
        _assign_slices(skewed_df, ["key"], ["time", "id"])
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg({"count": "max"}).first()[0] < 2 * 60_000 / 50


def test_medians_are_exact(spark):
    rng = random.Random(2)
    sizes = {None: 2, "one": 1, "three": 3, "even": 400, "odd": 301}
    groups = {
        k: [Decimal(rng.randrange(500)) / 100 for _ in range(n)]
        for k, n in sizes.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key string, value decimal(10,2)")
    medians = dict(collect_tuples(ranking.exact_median(df, ["key"], "value")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_explode_sequence_crosses_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranking, "NUMBERS_PER_ARRAY", 3)
    exploded_df = ranking.explode_sequence(spark.range(1, 9), "id", "number")
    assert_same_rows(
        collect_tuples(exploded_df),
        [(n, i) for n in range(1, 9) for i in range(1, n + 1)],
    )


def test_ordered_scan_can_be_planned_for_thousands_of_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20000"})
    numbered_df = ordered_scan(spark.range(0, 50, 1, 1), [], ["id"], place=row_number())
    assert sorted(collect_tuples(numbered_df)) == [(n, n + 1) for n in range(50)]
