"""Near-duplicate embedding detection with a product-quantised index and exact verification.

Each distinct vector is assigned to the inverted list of its nearest centroid and probes its nearest
lists, using lookup tables to compute its distance to each stored code. Every code is stored with
its quantisation error, so by the triangle inequality this filter has no false negatives: only
unprobed lists reduce recall. Candidates are reranked by exact cosine similarity. Tasks return link
counts and spanning forests instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.groups import (
    SpanningForest,
    join_back_to_rows,
    deduplicate_values,
    assign_components,
)
from lodgemart.llm.product_codes import CALIBRATION_PAIRS, ProductQuantiser
from lodgemart.llm.vectors import (
    VectorShape,
    to_matrix,
    select_vectors,
    sample_vectors,
    is_valid_vector,
    pack_codes,
    l2_normalise,
    unpack_codes,
)
from lodgemart.operators.blocks import compare_in_blocks
from lodgemart.sources.scratch import staged

SAMPLE_ROWS = 2**16
BLOCK_ROWS = 2**14
_SAMPLE_ROWS_PER_LIST = 16
_HOLDOUT_DIVISOR = 4
_PAIRS_PER_BATCH = 2**18
_MAX_QUERIES_PER_BATCH = 256
# Allows for rounding error in the single-precision distance tables.
_ROUNDING_TOLERANCE = 1e-4


def cluster_embeddings(
    df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_links`` to other rows and ``component_id`` (lowest connected id).

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    The number of probes is calibrated on held-out vectors to achieve ``recall`` for pairs exactly
    at that threshold. A ``recall`` of 1 probes all lists, which is exact but has quadratic cost.
    The index is trained on at most ``sample_rows`` vectors and then populated with all of them.
    ``block_rows`` only affects how the work is partitioned.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Rows with a null id have no links and a null component. Shorter vectors are zero-padded.
    Duplicate rows are preserved in the result and link to each other. Other columns are ignored,
    and empty input gives an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors = select_vectors(df, id_column, vector)
    distinct_vectors = staged(
        deduplicate_values(vectors.filter(is_valid_vector()), "vector")
    )
    shape = VectorShape.of(distinct_vectors)
    if not shape.rows:
        return vectors.selectExpr("id", "0L", "id").toDF(
            id_column, "n_links", "component_id"
        )

    sample = l2_normalise(
        sample_vectors(distinct_vectors, shape, sample_rows + CALIBRATION_PAIRS)
    )
    quantiser, n_probes = fit_calibrated_quantiser(
        sample, shape.rows, min_cosine, recall, sample_rows
    )
    index = staged(_build_index(distinct_vectors, quantiser, n_probes))
    matches = staged(_search_index(index, quantiser, min_cosine, block_rows))

    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    groups = assign_components(
        distinct_vectors.join(link_counts, "id", "left"), matches.select("id", "root")
    )
    # Use a 128-bit digest of the vector as the join key to keep the shuffled rows narrow.
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    flagged = vectors.withColumn("usable", is_valid_vector())
    return join_back_to_rows(
        flagged, groups, digest, "copies", "links", "component_id"
    ).select(
        F.col("id").alias(id_column),
        F.expr(
            "if(usable, coalesce(copies - 1, 0) + coalesce(links, 0), 0) AS n_links"
        ),
        F.expr("if(usable, coalesce(component_id, id), id) AS component_id"),
    )


def fit_calibrated_quantiser(
    sample: np.ndarray,
    n_rows: int,
    min_cosine: float,
    recall: float,
    sample_rows: int = SAMPLE_ROWS,
) -> tuple[ProductQuantiser, int]:
    """Fit a quantiser for ``n_rows`` vectors and calibrate its probe count on a holdout split."""
    holdout_size = min(CALIBRATION_PAIRS, len(sample) // _HOLDOUT_DIVISOR)
    training, held_out = np.split(
        sample, [min(sample_rows, len(sample) - holdout_size)]
    )
    n_lists = max(1, min(isqrt(n_rows), len(training) // _SAMPLE_ROWS_PER_LIST))
    quantiser = ProductQuantiser.fit(training, n_lists)
    return quantiser, quantiser.sufficient_probes(held_out, min_cosine, recall)


def _build_index(
    distinct_vectors: DataFrame, quantiser: ProductQuantiser, n_probes: int
) -> DataFrame:
    """Add each vector's ``lists`` to probe (assigned list first), ``code`` and ``error``."""

    @F.arrow_udf("lists array<int>, code binary, error double")
    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalise(to_matrix(vectors, quantiser.centres.shape[1]))
        lists = quantiser.nearest_lists(unit_vectors, n_probes)
        codes, errors = quantiser.encode(unit_vectors, lists[:, 0])
        columns = [pa.array(list(lists)), pack_codes(codes), errors.astype(np.float64)]
        return pa.StructArray.from_arrays(columns, ["lists", "code", "error"])

    encoded = distinct_vectors.withColumn("entry", encode("vector"))
    return encoded.select("id", "vector", "copies", "entry.*")


def _search_index(
    index: DataFrame, quantiser: ProductQuantiser, min_cosine: float, block_rows: int
) -> DataFrame:
    """Search each vector's probed lists, splitting large lists into a grid of blocks."""
    probes = index.select("*", F.posexplode("lists").alias("probe", "list"))
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    block_counts = probes.groupBy("list").agg(
        F.ceil(F.count_if(F.col("probe") == 0) / block_rows).alias("index_blocks"),
        F.ceil(F.count("*") / block_rows).alias("query_blocks"),
    )
    probes = probes.join(F.broadcast(block_counts.filter("index_blocks > 0")), "list")
    return compare_in_blocks(
        probes.filter("probe = 0"),
        probes.withColumn("home", F.col("lists")[0]).drop(
            "lists", "code", "error", "probe"
        ),
        (F.col("index_blocks"), F.col("query_blocks")),
        partial(_link_block, quantiser, min_cosine),
        "id bigint, links bigint, root bigint",
        by=["list"],
    )


def _link_block(
    quantiser: ProductQuantiser,
    min_cosine: float,
    members: pa.Table,
    visitors: pa.Table,
) -> pa.Table:
    """Return each linked id with its linked-row count and lowest connected id within this block.

    ``members`` are the vectors indexed in the list, and ``visitors`` are the queries probing it.
    """
    member_ids = members["id"].to_numpy()
    query_ids = visitors["id"].to_numpy()
    member_copies = members["copies"].to_numpy()
    query_copies = visitors["copies"].to_numpy()
    member_probes = np.stack(members["lists"].to_numpy())
    query_list_ids = visitors["home"].to_numpy()
    forest = SpanningForest(member_ids, query_ids)
    link_counts = np.zeros(len(forest.ids), np.int64)
    for member_idx, query_idx in _find_similar_pairs(
        quantiser, min_cosine, members, visitors
    ):
        # Count a pair found in both vectors' lists only once, where the query has the lower id.
        found_twice = (
            member_probes[member_idx] == query_list_ids[query_idx, None]
        ).any(axis=1)
        keep_mask = ~found_twice | (query_ids[query_idx] < member_ids[member_idx])
        member_idx = member_idx[keep_mask]
        query_idx = query_idx[keep_mask]
        forest.link(member_idx, query_idx)
        np.add.at(link_counts, forest.left[member_idx], query_copies[query_idx])
        np.add.at(link_counts, forest.right[query_idx], member_copies[member_idx])
    return pa.table(
        {"id": forest.ids, "links": link_counts, "root": forest.roots()}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    quantiser: ProductQuantiser,
    min_cosine: float,
    members: pa.Table,
    visitors: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of member-query pairs that meet ``min_cosine``, in bounded batches."""
    dimension = quantiser.centres.shape[1]
    list_id = members["list"][0].as_py()
    member_vectors, query_vectors = (
        to_matrix(table["vector"], dimension) for table in (members, visitors)
    )
    member_sq_norms = (member_vectors**2).sum(axis=1)
    query_sq_norms = (query_vectors**2).sum(axis=1)
    codes = unpack_codes(members["code"])
    max_sq_distances = (
        np.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy()[:, None]
    ) ** 2 + _ROUNDING_TOLERANCE
    batch_size = min(_MAX_QUERIES_PER_BATCH, 1 + _PAIRS_PER_BATCH // len(codes))
    for start in range(0, len(query_vectors), batch_size):
        queries = l2_normalise(query_vectors[start : start + batch_size])
        is_candidate = (
            quantiser.squared_distances(codes, list_id, queries) <= max_sq_distances
        )
        member_idx = np.flatnonzero(is_candidate.any(axis=1))
        query_idx = start + np.flatnonzero(is_candidate.any(axis=0))
        norm_products = np.sqrt(
            np.outer(member_sq_norms[member_idx], query_sq_norms[query_idx])
        )
        rows, columns = np.nonzero(
            member_vectors[member_idx] @ query_vectors[query_idx].T / norm_products
            >= min_cosine
        )
        yield member_idx[rows], query_idx[columns]
