"""Nearest-neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is encoded as the signs of its rotated residual from the centre, plus two scalars: the
residual's norm and its alignment with the sign vector. These give an unbiased estimate of the inner
product with any query, along with an error bound. Exact distances are computed only for candidates
that the bound cannot prune against the current top k.

Queries and indexed rows are compared in blocks, so neither side is broadcast or collected. The cost
is proportional to the number of queries times the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.llm.vectors import (
    VectorShape,
    to_matrix,
    select_vectors,
    sample_vectors,
    is_valid_vector,
    pack_codes,
    sum_lookup_tables,
    l2_normalise,
    unpack_codes,
)
from lodgemart.operators.blocks import compare_in_blocks

SAMPLE_ROWS = 2**12
BLOCK_ROWS = 2**14
# Vectors are padded to a multiple of this before rotating. Longer codes have tighter bounds.
CODE_BITS = 128
_QUERIES_PER_BATCH = 32
# Prevents rounding errors from pruning a vector that ties with the current best.
_ROUNDING_TOLERANCE = 1e-6
# Lookup table from each byte value to the eight signs it encodes.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)


@dataclass(frozen=True)
class BitQuantiser:
    """One-bit quantiser defined by a ``centre`` and a random ``rotation`` (one column per bit)."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> BitQuantiser:
        dimension = sample.shape[1]
        num_bits = CODE_BITS * ceil(dimension / CODE_BITS)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, dimension))
        )
        # Use the median rather than the mean because it is robust to outliers.
        return cls(
            np.median(sample, axis=0) if len(sample) else np.zeros(dimension), basis.T
        )

    def _rotated(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's norm and rotated direction, scaled for dot products with signs."""
        residuals = vectors - self.centre
        directions = (
            l2_normalise(residuals) @ self.rotation / np.sqrt(self.rotation.shape[1])
        )
        return np.linalg.norm(residuals, axis=1), directions

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode each vector as packed sign bits, distance from the centre and sign alignment."""
        norms, directions = self._rotated(vectors)
        alignments = np.where(norms > 0, np.abs(directions).sum(axis=1), 1.0)
        return np.packbits(directions > 0, axis=1), norms, alignments

    def lower_bounds(
        self, entries: tuple[np.ndarray, ...], queries: np.ndarray, confidence: float
    ) -> np.ndarray:
        """Return a probabilistic lower bound on the squared distance of each query-vector pair."""
        codes, norms, alignments = entries
        query_norms, directions = self._rotated(queries)
        tables = _SIGNS @ directions.T.reshape(-1, 8, len(queries)).astype(np.float32)
        std_devs = np.sqrt(
            np.maximum(1 - alignments**2, 0) / (self.rotation.shape[1] - 1)
        )
        max_cosines = (
            sum_lookup_tables(tables, codes).T + confidence * std_devs
        ) / alignments
        squared_norm_sums = (query_norms[:, None] ** 2 + norms**2) * (
            1 - _ROUNDING_TOLERANCE
        )
        return squared_norm_sums - np.outer(2 * query_norms, norms) * max_cosines


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 3.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest rows as ``query_id``, ``rank``, row id and ``distance``.

    Distances are exact Euclidean distances in double precision, with ties broken by lowest id. A
    query never matches its own id, and matches all other rows if there are fewer than ``k``. The
    error bound spans ``confidence`` standard deviations. The centre is estimated from at most
    ``sample_rows`` vectors.

    On both sides, rows are dropped if the id is null or if the vector is null, empty, zero or has a
    null or non-finite component. Shorter vectors are zero-padded. Duplicate ids are returned once,
    at their minimum distance, and queries with the same id share one result set. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_dfs = [
        select_vectors(df, id_column, vector_column).filter(is_valid_vector())
        for df in (rows, queries)
    ]
    shapes = [VectorShape.of(df) for df in valid_dfs]
    padded_shape = VectorShape(shapes[0].rows, max(shape.dimension for shape in shapes))
    quantiser = BitQuantiser.fit(
        sample_vectors(valid_dfs[0], padded_shape, sample_rows), seed
    )
    top_k_per_block = compare_in_blocks(
        _build_index(valid_dfs[0], quantiser),
        valid_dfs[1],
        tuple(F.lit(max(1, ceil(shape.rows / block_rows))) for shape in shapes),
        partial(_search_block, quantiser, k, confidence),
        "query_id bigint, id bigint, distance double",
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked = top_k_per_block.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "distance")


def _build_index(vectors: DataFrame, quantiser: BitQuantiser) -> DataFrame:
    @F.arrow_udf("code binary, length double, alignment double")
    def encode(batch: pa.Array) -> pa.Array:
        codes, *scalars = quantiser.encode(to_matrix(batch, len(quantiser.centre)))
        field_names = ["code", "length", "alignment"]
        return pa.StructArray.from_arrays([pack_codes(codes), *scalars], field_names)

    return vectors.withColumn("entry", encode("vector")).select(
        "id", "vector", "entry.*"
    )


def _search_block(
    quantiser: BitQuantiser,
    k: int,
    confidence: float,
    block: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    """Find each query's ``k`` nearest rows in a block. Rows with the same id always share a block."""
    ids = block["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    stored, query_vectors = (
        to_matrix(table["vector"], len(quantiser.centre)) for table in (block, queries)
    )
    entries = (
        unpack_codes(block["code"]),
        block["length"].to_numpy(),
        block["alignment"].to_numpy(),
    )
    results = []
    for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        batch_bounds = quantiser.lower_bounds(entries, query_vectors[batch], confidence)
        for query_id, query, lower_bounds in zip(
            query_ids[batch], query_vectors[batch], batch_bounds
        ):
            rerank = partial(_exact_knn, ids, stored, query_id, query, k)
            # Rerank the candidates with the smallest lower bounds to set the pruning threshold.
            _, distances = rerank(
                np.argpartition(lower_bounds, min(4 * k, len(ids) - 1))[: 4 * k]
            )
            threshold = distances[-1] ** 2 if len(distances) == k else np.inf
            neighbour_ids, distances = rerank(np.flatnonzero(lower_bounds <= threshold))
            results.append(
                (np.full(len(neighbour_ids), query_id), neighbour_ids, distances)
            )
    matches = pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "distance"]
    )
    deduplicated = matches.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("distance", "min")]
    )
    return deduplicated.rename_columns({"distance_min": "distance"})


def _exact_knn(
    ids: np.ndarray,
    stored: np.ndarray,
    query_id: int,
    query: np.ndarray,
    k: int,
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids among the candidate ``rows``, with their distances."""
    rows = rows[ids[rows] != query_id]
    distances = np.sqrt(((stored[rows] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[rows], distances))
    _, first_occurrences = np.unique(ids[rows[order]], return_index=True)
    top_k = order[np.sort(first_occurrences)[:k]]
    return ids[rows[top_k]], distances[top_k]
