"""Apriori frequent itemset mining (Agrawal and Srikant, 1994), with all itemsets kept in Spark.

Spark's FP-growth sends every basket to one task per item, so with a few dozen items each task
holds a large part of the data. Here the frequent itemsets of one size are self-joined on their
common prefix to generate the next candidates. Support is then counted for each pair of candidate
and basket blocks with bitwise operations, and only the partial counts are aggregated.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.blocks import compare_in_blocks
from lodgemart.operators.joins import null_safe_lookup_join, union_all
from lodgemart.session import register_pickle_by_value_module
from lodgemart.sources.scratch import staged

register_pickle_by_value_module(__name__)

# Each task compares about this many baskets against this many candidates.
BLOCK_ROWS = 2**17
_CANDIDATES_PER_BATCH = 256


def frequent_itemsets(
    baskets: DataFrame, min_count: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the sorted ``items`` and ``count`` of each itemset in at least ``min_count`` baskets.

    ``baskets`` has a unique ``id`` and ``items``, an array of distinct strings.
    """

    def filter_frequent(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("items").agg(F.sum("count").alias("count"))
        return staged(totals.filter(F.col("count") >= min_count))

    baskets = staged(baskets.select("id", "items"))
    basket_count = baskets.count()
    items = baskets.select(F.explode("items").alias("item"))
    itemset_dfs = [
        filter_frequent(items.selectExpr("array(item) AS items", "1 AS count"))
    ]
    while candidate_count := (
        candidates := staged(_generate_candidates(itemset_dfs[-1]))
    ).count():
        block_counts = tuple(
            F.lit(ceil(row_count / block_rows))
            for row_count in (basket_count, candidate_count)
        )
        schema = "items array<string>, count bigint"
        itemset_dfs.append(
            filter_frequent(
                compare_in_blocks(baskets, candidates, block_counts, _count, schema)
            )
        )
    return union_all(itemset_dfs)


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of itemsets that differ only in their last item."""
    split = itemsets.selectExpr(
        "slice(items, 1, size(items) - 1)", "element_at(items, -1)"
    )
    pairs = null_safe_lookup_join(
        split.toDF("prefix", "first"), split.toDF("prefix", "second"), "prefix"
    )
    candidates = pairs.filter("first < second").selectExpr(
        "prefix || array(first, second) AS items"
    )
    return candidates.withColumn("id", F.xxhash64("items"))


def _count(baskets: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count each candidate's support by intersecting its items' bitmaps (one bit per basket)."""
    encoded_items = (
        pc.list_flatten(candidates["items"]).combine_chunks().dictionary_encode()
    )
    candidate_codes = encoded_items.indices.to_numpy().reshape(candidates.num_rows, -1)
    item_codes = pc.index_in(
        pc.list_flatten(baskets["items"]), encoded_items.dictionary
    ).fill_null(-1)
    basket_indices = np.repeat(
        np.arange(baskets.num_rows), pc.list_value_length(baskets["items"])
    )
    bitmaps = np.zeros(
        (len(encoded_items.dictionary) + 1, ceil(baskets.num_rows / 64)), np.uint64
    )
    np.bitwise_or.at(
        bitmaps,
        (item_codes.to_numpy(), basket_indices // 64),
        1 << (basket_indices % 64).view(np.uint64),
    )
    batches = np.array_split(
        candidate_codes, ceil(len(candidate_codes) / _CANDIDATES_PER_BATCH)
    )
    intersections = (np.bitwise_and.reduce(bitmaps[batch], axis=1) for batch in batches)
    counts = np.concatenate(
        [np.bitwise_count(bits).sum(axis=1, dtype=np.int64) for bits in intersections]
    )
    return pa.table({"items": candidates["items"], "count": counts}).filter(counts > 0)
