"""Skew-resistant ordered window calculations.

A window sends a whole group to one task, which becomes a straggler when one listing or guest has
a third of the rows. ``ordered_scan`` samples a fixed number of rows by hash and uses them as range
boundaries to split their groups into slices. Large groups get many boundaries and small groups
rarely get any, so slices stay small regardless of skew. The window runs per slice, and a small
broadcast table propagates each slice's partial aggregate to the other slices of its group. The
rows are shuffled once.

The boundaries are checkpointed so that slice assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lodgemart.functions.amounts import coalesce_zero
from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.session import shuffle_partitions
from lodgemart.sources.scratch import checkpointed

BOUNDARIES_PER_PARTITION = 4
# Limits the size of both broadcast tables: the boundaries and the carry-over values.
MAX_BOUNDARIES = 2**16 - 1

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and then merged.

    ``within`` computes a row's value within its slice. ``summary`` aggregates a slice to one value,
    ``across`` computes the carry-over from other slices, and ``combine`` merges the local value
    with the carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum the non-null values up to and including the current row, or 0 if there are none."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carry_over: coalesce_zero(local)
        + coalesce_zero(carry_over),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum the non-null values over the entire group."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carry_over: F.coalesce(carry_over, local),
    )


def previous_non_null(column: str) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        within=lambda rows: F.last(column, True).over(
            rows.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_position"))),
        across=lambda last_values, window: F.last(last_values, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def next_value(column: str) -> WindowMeasure:
    """Get the next row's value. The column must not contain nulls."""
    return WindowMeasure(
        within=lambda rows: F.lead(column).over(rows),
        summary=F.min_by(column, "_position"),
        across=lambda first_values, window: F.lead(first_values).over(window),
    )


def ordered_scan(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, calculated over each ``by`` group in ascending ``order``.

    Nulls sort first, and null is a valid grouping key. If ``by`` is empty, all rows form one group.
    Rows that tie on ``order`` stay in the same slice, so end it with a unique tiebreaker column.
    """
    sliced = _assign_slices(rows, by, order)
    cross_slice_window = Window.partitionBy(*by, "_is_cut").orderBy("_slice")
    carry_over = (
        sliced.filter("_is_cut")
        .groupBy(*by, "_is_cut", "_slice")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .select(
            *by,
            "_slice",
            *(
                m.across(name, cross_slice_window).alias(f"_carried_{name}")
                for name, m in measures.items()
            ),
        )
    )
    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    local_results = sliced.withColumns(
        {
            f"_own_{name}": measure.within(slice_window)
            for name, measure in measures.items()
        }
    )
    return null_safe_lookup_join(
        local_results, F.broadcast(carry_over), [*by, "_slice"], "left"
    ).select(
        *rows.columns,
        *(
            measure.combine(F.col(f"_own_{name}"), F.col(f"_carried_{name}")).alias(
                name
            )
            for name, measure in measures.items()
        ),
    )


def _assign_slices(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice index: the number of its group's boundaries at or before it."""
    num_samples = min(
        BOUNDARIES_PER_PARTITION * shuffle_partitions(rows.sparkSession) - 1,
        MAX_BOUNDARIES,
    )
    columns = [*by, *order]
    sample_hash = F.xxhash64(*columns, *(F.isnull(column) for column in columns))
    boundaries = checkpointed(
        rows.select(*columns, sample_hash.alias("_lot"))
        .groupBy(F.pmod("_lot", F.lit(num_samples)))
        .agg(*(F.min_by(column, "_lot").alias(column) for column in columns))
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
    )
    if by:
        sliced = null_safe_lookup_join(rows, F.broadcast(boundaries), by, "left")
    else:
        sliced = rows.withColumn("_cuts", boundaries.scalar())
    sliced = sliced.withColumns(
        {
            "_position": F.struct(*order),
            "_slice": F.lit(0),
            "_is_cut": F.isnotnull("_cuts"),
        }
    )
    # Unroll the binary search so that it stays in generated code.
    for step in (2**bit for bit in reversed(range(num_samples.bit_length()))):
        step_expr = (
            f"if(get(_cuts, _slice + {step - 1}) <= _position, _slice + {step}, _slice)"
        )
        sliced = sliced.withColumn("_slice", F.expr(step_expr))
    # The optimizer expands the aliases behind a join key, which would triple the expression size
    # with each search step. The explode generator acts as an optimization barrier.
    return sliced.drop("_cuts").withColumn("_slice", F.explode(F.array("_slice")))
