from collections import Counter

import numpy as np
import pytest

from lodgemart.llm import jobs
from lodgemart.llm.embedding_groups import fit_calibrated_quantiser, cluster_embeddings
from lodgemart.llm.neighbours import BitQuantiser, nearest_neighbours
from lodgemart.llm.product_codes import ProductQuantiser
from lodgemart.llm.vectors import l2_normalise
from tests.llm.corpus import (
    INVALID_VECTORS,
    embeddings,
    reference_connected_components,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def random_unit_vectors(seed, count, dimension=64):
    return l2_normalise(np.random.default_rng(seed).normal(size=(count, dimension)))


def vectors_at_cosines(vectors, cosines, seed):
    """Return vectors with exactly the given cosine similarities to the input unit vectors."""
    directions = random_unit_vectors(seed, *vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalise(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def stack_with_float32_precision(*arrays):
    return np.vstack(arrays).astype(np.float32).astype(float)


def similarity_adjacency_matrix(vectors):
    return (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def exact_nearest_neighbours(vectors, query_id, k=10):
    distances = np.sqrt(((vectors - vectors[query_id]) ** 2).sum(axis=1))
    neighbour_ids = [
        n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
    ][:k]
    return [
        (query_id, rank, n, distances[n]) for rank, n in enumerate(neighbour_ids, 1)
    ]


def test_finds_pairs_near_threshold_without_false_positives(spark, tmp_path):
    originals = random_unit_vectors(1, 3000)
    vectors = stack_with_float32_precision(
        originals,
        7 * vectors_at_cosines(originals[:1000], np.linspace(0.88, 0.92, 1000), 2),
    )
    root = save_tables(tmp_path, embeddings=embeddings(spark, enumerate(vectors)))
    actual = jobs.embedding_near_duplicates(spark, root).orderBy("vec_id").toPandas()
    expected_degrees = similarity_adjacency_matrix(vectors).sum(axis=1)
    assert (actual.n_links <= expected_degrees).all()
    assert actual.n_links.sum() >= 0.98 * expected_degrees.sum() > 900
    assert (
        actual.component_id
        == np.where(actual.n_links, actual.vec_id % 3000, actual.vec_id)
    ).all()
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_finds_pairs_when_table_is_much_larger_than_sample(spark):
    originals = random_unit_vectors(12, 4000)
    vectors = stack_with_float32_precision(
        originals, vectors_at_cosines(originals, 0.9001, 13)
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors)), sample_rows=1024
    )
    assert clusters_df.where("component_id = vec_id - 4000").count() >= 0.99 * 4000


@pytest.mark.parametrize("lists", [1024, 4096])
def test_calibrated_probe_count_gives_high_recall_on_unseen_pairs(lists):
    quantiser, n_probes = fit_calibrated_quantiser(
        random_unit_vectors(14, 65_536 + 4096), lists**2, 0.9, 0.995
    )
    unseen = random_unit_vectors(15, 5000)
    left_lists, right_lists = (
        quantiser.nearest_lists(v, n_probes)
        for v in (unseen, vectors_at_cosines(unseen, 0.9, 16))
    )
    assert len(quantiser.centres) == lists and n_probes < lists / 20
    assert (
        (left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1])
    ).any(axis=1).mean() >= 0.99


def test_full_recall_finds_every_pair_at_threshold(spark):
    originals = random_unit_vectors(17, 4000)
    vectors = stack_with_float32_precision(
        originals, vectors_at_cosines(originals, 0.9001, 18)
    )
    clusters_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors)), recall=1, sample_rows=256
    )
    assert sorted(collect_tuples(clusters_df)) == [
        (n, 1, n % 4000) for n in range(8000)
    ]


def test_small_blocks_give_exact_counts_for_dense_clusters_duplicates_and_chains(spark):
    originals = random_unit_vectors(3, 200, 20)
    chain = [random_unit_vectors(4, 1, 20)]
    for step in range(30):
        chain.append(vectors_at_cosines(chain[-1], 0.94, step + 10))
    vectors = stack_with_float32_precision(
        originals,
        vectors_at_cosines(originals[[0] * 150], 0.99, 5),
        originals[[0] * 70 + [1] * 2],
        *chain,
    )
    ids = list(range(len(vectors), 0, -1))
    adjacency = similarity_adjacency_matrix(vectors)
    invalid_rows = [*enumerate(INVALID_VECTORS * 2, 1000), (None, originals[0])]
    df = with_conflicting_columns(
        embeddings(spark, [*zip(ids, vectors), *invalid_rows])
    )
    component_ids = reference_connected_components(ids, adjacency)
    expected = [
        (n, degree, component_ids[n]) for n, degree in zip(ids, adjacency.sum(axis=1))
    ]
    actual = collect_tuples(cluster_embeddings(df, recall=1, block_rows=64))
    assert Counter(actual) == Counter(
        [*expected, *((n, 0, n) for n, _ in invalid_rows)]
    )


def test_clusters_duplicate_short_and_extreme_magnitude_vectors(spark):
    rows = [
        (1, [3e38, 0.0]),
        (2, [1e-44]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (4, [-1.0, 0.0]),
    ]
    actual = sorted(collect_tuples(cluster_embeddings(embeddings(spark, rows))))
    assert actual == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (3, 1, 3), (4, 0, 4)]


def test_product_quantiser_distances_are_within_quantisation_error():
    vectors = random_unit_vectors(6, 2000)
    queries = random_unit_vectors(7, 50)
    quantiser = ProductQuantiser.fit(vectors, 1)
    codes, errors = quantiser.encode(vectors, np.zeros(2000, int))
    estimates = np.sqrt(quantiser.squared_distances(codes, 0, queries))
    exact = np.linalg.norm(vectors[:, None] - queries, axis=2)
    assert (abs(estimates - exact) <= errors[:, None]).all() and errors.mean() < 0.6


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_neighbours_match_brute_force_search(spark, block_rows):
    originals = random_unit_vectors(8, 900, 48) * np.linspace(0.5, 3, 900)[:, None] + 5
    vectors = stack_with_float32_precision(
        originals,
        originals[[0] * 300],
        originals[1] + random_unit_vectors(9, 200, 48) / 1000,
    )
    df = embeddings(
        spark, [*enumerate(vectors), *enumerate(INVALID_VECTORS * 20, 2000)]
    )
    df = with_conflicting_columns(df)
    actual = collect_tuples(
        nearest_neighbours(df, df.where("vec_id % 20 = 0"), block_rows=block_rows)
    )
    expected = [
        match
        for query_id in range(0, 1400, 20)
        for match in exact_nearest_neighbours(vectors, query_id)
    ]
    assert sorted(match[:2] for match in actual) == [match[:2] for match in expected]
    assert len({*actual} & {*expected}) >= 0.97 * len(expected)
    assert sorted(actual)[:10] == exact_nearest_neighbours(vectors, 0)
    assert all(
        d == np.sqrt(((vectors[q] - vectors[n]) ** 2).sum()) for q, _, n, d in actual
    )


def test_neighbours_handle_small_inputs_duplicates_and_short_vectors(spark):
    df = embeddings(
        spark, [(1, [1.0]), (2, [1.0, 2.0]), (3, [4.0, 4.0]), (None, [1.0])] * 2
    )
    actual = collect_tuples(nearest_neighbours(df, df.where("vec_id = 1")))
    assert sorted(actual) == [(1, 1, 2, 2.0), (1, 2, 3, 5.0)]
    assert nearest_neighbours(df.where("vec_id = 1"), df.where("vec_id = 1")).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()
    assert nearest_neighbours(df, df.limit(0)).isEmpty()


def test_distance_lower_bound_holds_and_prunes_most_candidates():
    vectors = random_unit_vectors(10, 20_000)
    queries = random_unit_vectors(11, 20)
    quantiser = BitQuantiser.fit(vectors, seed=0)
    bounds = quantiser.lower_bounds(quantiser.encode(vectors), queries, confidence=3)
    squared_distances = 2 - 2 * queries @ vectors.T
    assert (bounds <= squared_distances).mean() > 0.995
    assert (bounds <= np.sort(squared_distances)[:, [9]]).mean() < 0.1


def test_nearest_vectors_job_has_high_recall_on_sample(spark, sample):
    embeddings_df = spark.read.parquet(f"{sample}/embeddings.parquet").orderBy("vec_id")
    vectors = np.array(
        [vector for (vector,) in collect_tuples(embeddings_df, "embedding")]
    )
    expected = {
        match
        for query_id in range(0, len(vectors), 100)
        for match in exact_nearest_neighbours(vectors, query_id)
    }
    actual = collect_tuples(jobs.nearest_vectors(spark, sample))
    assert len(actual) == len(expected) and len(expected & {*actual}) >= 0.95 * len(
        expected
    )
