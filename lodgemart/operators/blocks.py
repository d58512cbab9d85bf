"""Block nested-loop comparison of two DataFrames that are both too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lodgemart.session import shuffle_partitions


def compare_in_blocks(
    index_df: DataFrame,
    query_df: DataFrame,
    block_counts: tuple[Column, Column],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to every pair of index and query blocks within each ``by`` group.

    ``block_counts`` sets how many blocks each side is hash-partitioned into by id, which bounds the
    input size of each ``compare`` call. Pairs with an empty block are skipped.
    """
    block_cols = ("index_block", "query_block")
    n_partitions = shuffle_partitions(index_df.sparkSession)

    def group_by_block(df: DataFrame, side: int, other_side: int) -> GroupedData:
        df = df.withColumn(
            block_cols[side], F.pmod(F.xxhash64("id"), block_counts[side])
        )
        other_block_ids = F.sequence(
            F.lit(0).cast("bigint"), block_counts[other_side] - 1
        )
        df = df.withColumn(block_cols[other_side], F.explode(other_block_ids))
        # Re-alias the columns to avoid ambiguity when both sides derive from the same DataFrame.
        return (
            df.toDF(*df.columns)
            .repartition(n_partitions, *by, *block_cols)
            .groupBy(*by, *block_cols)
        )

    def compare_blocks(index_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return (
            compare(index_block, query_block)
            if index_block.num_rows and query_block.num_rows
            else pa.table({})
        )

    return (
        group_by_block(index_df, 0, 1)
        .cogroup(group_by_block(query_df, 1, 0))
        .applyInArrow(compare_blocks, schema)
    )
