"""Joins that tolerate key skew on the larger side, and union helpers.

Spark broadcasts the smaller side while its size allows. Beyond that, adaptive query execution
splits skewed partitions, but only if both sides come directly from a shuffle and nothing after
the join relies on its partitioning. A plain join next to an aggregation on the same key meets
neither condition. These joins match on an equivalent expression of the join key instead of the key
itself, which forces a dedicated shuffle. Two consecutive joins on the same key would still share
a shuffle: combine the two smaller sides first, with a plain join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

JoinKeys = str | Sequence[str]

# A batch of up to this many rows is broadcast directly and needs no Bloom filter.
SMALL_BATCH_THRESHOLD = 5_000
# Keys per 64-bit word of the Bloom filter. The filter is broadcast, so its size is capped.
KEYS_PER_WORD, MAX_WORDS = 4, 2**19
# Above this many keys per word, false positives would let most rows through the Bloom filter.
BLOOM_SATURATION_THRESHOLD = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per integer key. Null keys never match."""
    return _join(df, lookup_df, on, how, "~{} = ~{}")


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key. Null keys match each other."""
    return _join(df, lookup_df, on, how, "{} <=> {}")


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, condition_template: str
) -> DataFrame:
    right_aliases = {
        key: f"_their_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    condition = F.expr(
        " AND ".join(
            condition_template.format(*names) for names in right_aliases.items()
        )
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*right_aliases.values())
    )


def flag_matches(df: DataFrame, ids: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column marking rows whose ids occur in ``ids``, which must be distinct."""
    joined = lookup_join(
        df, ids.selectExpr("*", f"true AS {flag_column}"), ids.columns, "left"
    )
    return joined.withColumn(flag_column, F.expr(f"{flag_column} IS NOT NULL"))


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Semi-join a large table to a batch on ``keys``, shuffling few non-matching rows."""
    candidates = prefilter_by_batch_keys(
        table, batch, *keys, above=SMALL_BATCH_THRESHOLD
    )
    return null_safe_lookup_join(
        candidates, batch.select(*keys).distinct(), keys, "left_semi"
    )


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, *keys: str, above: int = 0
) -> DataFrame:
    """Filter a large table by a batch's ``keys`` without shuffling it. May keep false positives.

    Ids increase over time and batches favour recent ones, so their range is pushed down to the
    scan to skip row groups and pages outside it. A Bloom filter of the batch's keys drops most
    other non-matching rows, which a join would have to shuffle if the batch is too large to
    broadcast. The Bloom filter is only built for a batch of more than ``above`` rows.
    """
    leading_key = F.col(keys[0])
    batch_size, min_key, max_key = batch.agg(
        F.count("*"), F.min(leading_key), F.max(leading_key)
    ).first()
    if batch.schema[keys[0]].dataType == LongType():
        table = table.filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
    key_types_match = table.select(*keys).dtypes == batch.select(*keys).dtypes
    if not (
        key_types_match and above < batch_size <= BLOOM_SATURATION_THRESHOLD * MAX_WORDS
    ):
        return table
    word_index, mask = _bloom_word_and_mask(
        keys, min(batch_size // KEYS_PER_WORD + 1, MAX_WORDS)
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_word_and_mask(keys: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a row's key, and a mask of its three hash bits."""
    hash_sql = f"xxhash64({', '.join(keys)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return F.expr(f"pmod(shiftright({hash_sql}, 18), {num_words})"), F.expr(mask_sql)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
