"""Shared helpers for the embedding operators: vector validation, sampling and code packing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select the id and vector columns, aliased as ``id`` and ``vector``."""
    return df.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )


def is_valid_vector() -> Column:
    """Check that a row has a non-null id and a finite, non-zero vector with no null elements."""
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_valid = (
        (max_abs > 0) & (max_abs < float("inf")) & F.forall("vector", F.isnotnull)
    )
    return F.isnotnull("id") & is_valid


@dataclass(frozen=True)
class VectorShape:
    """Row count and maximum dimension of a set of vectors."""

    rows: int
    dimension: int

    @classmethod
    def of(cls, vectors: DataFrame) -> VectorShape:
        n_rows, max_dimension = vectors.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        return cls(n_rows, max_dimension or 1)


def sample_vectors(vectors: DataFrame, shape: VectorShape, max_rows: int) -> np.ndarray:
    """Sample up to ``max_rows`` vectors, ordered deterministically by id hash."""
    hashed_df = vectors.select(F.xxhash64("id").alias("lot"), "vector")
    # Pre-filter so that each partition does not have to send a full-size sample.
    filtered_df = hashed_df.filter(
        F.pmod("lot", F.lit(max(shape.rows, 1))) < 2 * max_rows
    )
    sample = filtered_df.orderBy("lot").limit(max_rows).toArrow()
    return to_matrix(sample["vector"], shape.dimension)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter ones."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return matrix


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows are unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def pack_codes(codes: np.ndarray) -> pa.Array:
    """Pack a byte matrix into one binary value per row."""
    return pa.array(map(bytes, codes), pa.binary(), size=len(codes))


def unpack_codes(codes: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def sum_lookup_tables(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each code and query, sum ``tables[position, byte, query]`` over the code's bytes."""
    sums = np.zeros((len(codes), tables.shape[2]), tables.dtype)
    for table, byte in zip(tables, codes.T):
        sums += table.take(byte, axis=0)
    return sums
