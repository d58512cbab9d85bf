"""Approximate top-k search for similar sets within a group, using Jaccard similarity.

Each group is sorted several times by different MinHash signatures to place similar sets close
together, and each ordering is split into blocks of bounded size. Sets in the same block form the
candidate pairs. They are scored exactly with one matrix multiplication, and the task emits only
each set's top k matches. The cost is therefore roughly linear in group size, not quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.operators.ranking import top_per_group
from lodgemart.operators.scans import group_sum, ordered_scan, row_number
from lodgemart.session import register_pickle_by_value_module, shuffle_partitions
from lodgemart.sources.scratch import checkpointed

register_pickle_by_value_module(__name__)

# Pack one byte from each of eight MinHash values. Sets that share many of them sort close together.
SIGNATURE = " | ".join(
    f"shiftleft(array_min(transform(items, item -> xxhash64(item, ordering, {n}))) & 255, {8 * n})"
    for n in range(8)
)


@dataclass(frozen=True)
class SetSimilaritySearch:
    """Search for each set's top ``k`` matches with a similarity of at least ``threshold``."""

    k: int
    threshold: float
    block_size: int = 512
    orders: int = 6

    def find(self, sets: DataFrame) -> DataFrame:
        """Return ``id`` and ``match`` pairs with their exact Jaccard ``similarity``.

        ``sets`` must have the columns ``id`` and ``owner`` (bigint), ``group``, and ``items`` (a
        sorted array of distinct bigints). Sets with the same owner must belong to the same group
        and are never matched with each other.
        """
        # An owner's duplicate sets have the same matches, and a top-k result needs at most k of them.
        dedup_keys = ["owner", "items"]
        candidates = top_per_group(sets, dedup_keys, ["id"], self.k, "twin")
        matches = self._compare(self._blocks(candidates.drop("twin"))).distinct()
        top_matches = top_per_group(
            matches, dedup_keys, [F.desc("similarity"), "match"], self.k, "rank"
        )
        return null_safe_lookup_join(sets, top_matches, dedup_keys).select(
            "id", "match", "similarity"
        )

    def _blocks(self, sets: DataFrame) -> DataFrame:
        """Replicate each set once per ``ordering`` and assign it a ``block`` in that ordering."""
        replicated = sets.selectExpr(
            "*", f"explode(sequence(1, {self.orders})) AS ordering"
        )
        with_signatures = replicated.selectExpr(
            "*", f"{SIGNATURE} AS signature", "xxhash64(items) AS content"
        )
        ranked = ordered_scan(
            checkpointed(with_signatures),
            by=["group", "ordering"],
            order=["signature", "content", "id"],
            place=row_number(),
            places=group_sum(F.lit(1)),
        )
        # Size a group's blocks evenly so that none has too few candidates.
        block_expr = f"(place - 1) * ceil(places / {self.block_size}) div places"
        return ranked.withColumn("block", F.expr(block_expr))

    def _compare(self, blocks: DataFrame) -> DataFrame:
        k = self.k
        threshold = self.threshold
        block_keys = ["group", "ordering", "block"]
        return (
            blocks.select(*block_keys, "id", "owner", "items")
            .repartition(shuffle_partitions(blocks.sparkSession), *block_keys)
            .groupBy(*block_keys)
            .applyInArrow(
                lambda block: _top_matches_in_block(block, k, threshold),
                "owner bigint, items array<bigint>, match bigint, similarity double",
            )
        )


def _top_matches_in_block(block: pa.Table, k: int, threshold: float) -> pa.Table:
    """Return each set's owner and items with its top ``k`` matches that meet ``threshold``."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    owners = block["owner"].to_numpy()
    items = block["items"].combine_chunks()
    sizes = items.value_lengths().to_numpy()
    vocabulary, item_indices = np.unique(
        items.flatten().to_numpy(), return_inverse=True
    )
    multi_hot = np.zeros((len(ids), len(vocabulary)), np.float32)
    multi_hot[np.repeat(np.arange(len(ids)), sizes), item_indices] = 1

    intersection_sizes = multi_hot @ multi_hot.T
    similarity = intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
    similarity[owners[:, None] == owners] = -1

    query_indices = np.arange(len(ids))
    num_matches = min(k, len(ids))
    match_indices = np.zeros((num_matches, len(query_indices)), int)
    scores = np.zeros((num_matches, len(query_indices)))
    for rank in range(num_matches):
        match_indices[rank] = similarity.argmax(axis=1)
        scores[rank] = similarity[query_indices, match_indices[rank]]
        similarity[query_indices, match_indices[rank]] = -1
    meets_threshold = scores >= threshold
    query_rows = block.select(["owner", "items"]).take(meets_threshold.nonzero()[1])
    query_columns = [
        query_rows["owner"],
        query_rows["items"].cast(pa.list_(pa.int64())),
    ]
    result_columns = [
        *query_columns,
        ids[match_indices[meets_threshold]],
        scores[meets_threshold],
    ]
    return pa.table(result_columns, names=["owner", "items", "match", "similarity"])
