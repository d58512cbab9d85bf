"""First-come, first-served allocation, where each claimant gets all of its items or none.

Whether a claimant succeeds depends on which earlier ones did, so this is a greedy maximal
independent set. It is computed in parallel rounds (after Blelloch, Fineman and Shun, 2012): each
task resolves a range of claimants in order, deferring those that depend on an earlier range, and
then any claimant that conflicts with an accepted one is rejected. A chain of conflicts within a
range takes one round, any other at most one per two edges, and each round reads only the
unresolved claims.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.operators.joins import lookup_join, null_safe_lookup_join, union_all
from lodgemart.session import register_pickle_by_value_module
from lodgemart.sources.scratch import staged

register_pickle_by_value_module(__name__)

# Target number of claims per task. This affects only partitioning, not the result.
CLAIMS_PER_TASK = 100_000


def find_rejected_claimants(claims: DataFrame, claimant: str, item: str) -> DataFrame:
    """Allocate items in ascending claimant order and return the claimants that are rejected.

    A claimant is rejected if any of its items is already allocated. ``claims`` must contain
    distinct, non-null (claimant, item) pairs, and claimants must be bigints.
    """
    unresolved = _contested(claims.select(claimant, item).toDF("claimant", "item"))
    rejected_dfs = []
    while claim_count := unresolved.count():
        partitioned = unresolved.repartitionByRange(
            math.ceil(claim_count / CLAIMS_PER_TASK), "claimant"
        )
        schema = StructType([*unresolved.schema]).add("won", "boolean")
        outcomes = staged(
            partitioned.sortWithinPartitions("claimant").mapInArrow(
                _resolve_claims, schema
            )
        )
        rejected_dfs.append(outcomes.filter("NOT won").select("claimant"))
        pending = outcomes.filter("won IS NULL")
        if pending.isEmpty():
            break
        conflicts = null_safe_lookup_join(
            pending, outcomes.filter("won").select("item"), "item", "left_semi"
        )
        rejected_dfs.append(staged(conflicts.select("claimant").distinct()))
        unresolved = _contested(
            lookup_join(pending, rejected_dfs[-1], "claimant", "left_anti")
        )
    if not rejected_dfs:
        return claims.select(claimant).limit(0)
    return staged(union_all(rejected_dfs).distinct().toDF(claimant))


def _resolve_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``won`` flag to a sorted partition of claims; null if the claimant is unresolved."""
    if not (input_batches := list(batches)):
        return
    claims, is_free, outcomes = pa.Table.from_batches(input_batches), {}, {}
    for claimant, group in groupby(zip(*claims.to_pydict().values()), itemgetter(0)):
        # Availability is unknown if the item's first claimant is in an earlier partition.
        availability = {
            item: is_free.get(item, first_claimant == claimant or None)
            for _, item, first_claimant in group
        }
        won = (
            False
            if False in availability.values()
            else None if None in availability.values() else True
        )
        is_free |= (
            availability
            if won is False
            else dict.fromkeys(availability, False if won else None)
        )
        outcomes[claimant] = won
    claim_outcomes = [outcomes[claimant] for claimant in claims["claimant"].to_pylist()]
    yield from claims.append_column(
        "won", pa.array(claim_outcomes, pa.bool_())
    ).to_batches()


def _contested(claims: DataFrame) -> DataFrame:
    """Return claims on items with multiple claimants, with the first claimant as ``head``."""
    claims = claims.select("claimant", "item")
    item_stats = claims.groupBy("item").agg(
        F.min("claimant").alias("head"), F.count("*").alias("size")
    )
    return staged(
        null_safe_lookup_join(
            claims, item_stats.filter("size > 1").drop("size"), "item"
        )
    )
