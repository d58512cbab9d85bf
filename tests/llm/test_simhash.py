import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lodgemart.llm import jobs
from lodgemart.llm.simhash import drop_near_duplicates, simhash, simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples


def fingerprint(text, width=3):
    words = split_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42) for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_clusters(rows, width=3, radius=3):
    fingerprints = np.array([fingerprint(text, width) for _, text in rows], np.uint64)
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = reference_connected_components(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    return [
        (doc_id, int(bits), cluster_ids[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    ]


def make_near_duplicate_chain(seed, count):
    """Yield ``count`` texts, each differing from the previous text by one word."""
    rng = random.Random(seed)
    words = prose(seed, 300).split()
    for step in range(count):
        words[rng.randrange(len(words))] = f"edit{step}"
        yield " ".join(words)


@pytest.mark.parametrize(("width", "radius", "tile_rows"), [(3, 3, 8), (2, 6, 10_000)])
def test_clusters_match_all_pairs_comparison(spark, width, radius, tile_rows):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(60)),
        *make_near_duplicate_chain(1, 80),
        *make_near_duplicate_chain(2, 40),
    ]
    texts += [prose(7).upper()] * 150 + [prose(8, 20_000), prose(8, 20_000) + " more"]
    ids = random.Random(3).sample(range(-500, 500), len(texts))
    rows = [*zip(ids, texts), (ids[20], texts[20]), (2**63 - 1, prose(7))]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, prose(7))]))
    actual = collect_tuples(simhash_groups(docs, width, radius, tile_rows=tile_rows))
    expected = reference_simhash_clusters(rows, width, radius)
    assert (
        len({cluster_id for *_, cluster_id in expected})
        < len({bits for _, bits, _ in expected}) - 20
    )
    expected.append((None, fingerprint(prose(7), width), None))
    assert Counter(
        (n, bits % 2**64, cluster_id) for n, bits, cluster_id in actual
    ) == Counter(expected)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, " Ab\tCÄ\n")])
    assert collect_tuples(docs.select(simhash("text"))) == collect_tuples(
        docs.selectExpr("xxhash64('ab cÄ')")
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (5, prose(1)),
        (2, prose(1)),
        (2, prose(1)),
        (3, prose(2)),
        (7, None),
        (8, " "),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, prose(1)), (None, prose(3))])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(collect_tuples(deduped_df)) == Counter(
        {r for r in collect_tuples(docs) if r[0] in (2, 3, 7, None)}
    )


def test_simhash_job_matches_reference_clusters_on_sample(spark, sample):
    rows = collect_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{bits:016x}", cluster_id)
        for doc_id, bits, cluster_id in reference_simhash_clusters(rows)
    ]
    assert sorted(
        collect_tuples(jobs.simhash_near_duplicates(spark, sample))
    ) == sorted(expected)
