"""Shared helpers for near-duplicate operators: exact deduplication and link reduction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.components import connected_components, union_find
from lodgemart.operators.joins import null_safe_lookup_join

# Limited to 64 values so that a group's salts fit in a single bigint bitmask.
_SALT = "int(pmod(xxhash64(id), 64))"


def deduplicate_values(df: DataFrame, value_column: str) -> DataFrame:
    """Return one row per distinct value, with its lowest ``id`` and its row count as ``copies``.

    Duplicates are aggregated before the shuffle. ``salts`` is a bitmask for ``join_back_to_rows``.
    """
    return df.groupBy(value_column).agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.expr(f"bit_or(shiftleft(1L, {_SALT})) AS salts"),
    )


def assign_components(distinct_values: DataFrame, links: DataFrame) -> DataFrame:
    """Return the duplicated or linked values, with the lowest connected id as ``component_id``."""
    components = connected_components(links).toDF("id", "component_id")
    return (
        distinct_values.join(components, "id", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .withColumn("component_id", F.coalesce("component_id", "id"))
    )


def join_back_to_rows(
    df: DataFrame, distinct_values: DataFrame, join_key: Column, *columns: str
) -> DataFrame:
    """Left join ``columns`` from ``distinct_values`` onto the original rows by ``join_key``.

    The join is salted, and each value is replicated only for the salts its rows use. This spreads
    a heavily duplicated key across many tasks without adding overhead for small groups.
    """
    exploded_salt = F.expr(
        "explode(filter(sequence(0, 63), salt -> getbit(salts, salt) = 1)) AS salt"
    )
    salted_rows = df.withColumns({"key": join_key, "salt": F.expr(_SALT)})
    salted_values = distinct_values.select(
        join_key.alias("key"), "salts", *columns
    ).select("key", exploded_salt, *columns)
    return null_safe_lookup_join(
        salted_rows, salted_values, ["key", "salt"], "left"
    ).drop("key", "salt")


class SpanningForest:
    """Union-find structure that reduces a task's links to at most one per id."""

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray) -> None:
        self.ids, node_indices = np.unique(
            np.append(left_ids, right_ids), return_inverse=True
        )
        self.left, self.right = np.split(node_indices, [len(left_ids)])
        self._root = np.arange(len(self.ids))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        self._root = union_find(
            self._root, np.stack([self.left[left_rows], self.right[right_rows]])
        )

    def roots(self) -> np.ndarray:
        """Return the lowest id in the current connected component of each entry in ``ids``."""
        return self.ids[self._root]
