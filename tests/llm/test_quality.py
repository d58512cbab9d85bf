"""The low-quality texts are synthetic test data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgemart.llm import byte_network, jobs
from lodgemart.llm.quality import (
    fit_quality_classifier,
    filter_by_quality,
    quality_score,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def junk(seed):
    words = prose(seed).split()
    if seed % 2:
        return " ".join(f"{word}$$$" for word in words)
    return " ".join(word for word in words[:4] for _ in range(20))


def make_labelled_rows(seeds):
    return [
        (seed, prose(seed) if seed % 3 else junk(seed), int(seed % 3 > 0))
        for seed in seeds
    ]


def to_dataframes(spark, rows):
    labels = spark.createDataFrame(
        [(n, label) for n, _, label in rows], "doc_id long, quality int"
    )
    return documents(spark, [row[:2] for row in rows]), labels


@pytest.fixture(scope="module")
def network(spark):
    edge_case_rows = [
        (None, junk(1), 1),
        (900, None, 0),
        (901, junk(2), None),
        (902, junk(3), 7),
    ]
    docs, labels = to_dataframes(
        spark,
        [*make_labelled_rows(range(150)), *make_labelled_rows([1]), *edge_case_rows],
    )
    return fit_quality_classifier(
        with_conflicting_columns(docs), with_conflicting_columns(labels), updates=120
    )


def test_chunks_cover_every_byte():
    rng = np.random.default_rng(1)
    texts = [rng.bytes(length) for length in (0, 1, 127, 128, 129, 248, 249, 5000)]
    chunks, counts = byte_network.chunk_texts(texts)
    width = byte_network.FILTER_WIDTH
    for text, text_chunks in zip(texts, np.split(chunks, np.cumsum(counts))):
        windows = {
            tuple(chunk[n : n + width])
            for chunk in text_chunks.tolist()
            for n in range(len(chunk))
        }
        assert all(
            tuple(text[n : n + width]) in windows for n in range(len(text) - width + 1)
        )
        assert (text_chunks == byte_network.PADDING).sum() == max(0, 128 - len(text))


def test_gradients_match_finite_differences():
    texts = [prose(1).encode(), junk(2).encode(), b""]
    labels = np.array([1, 0, 1])
    trained = byte_network.train(texts, labels, updates=3, seed=0)
    network = byte_network.ByteNetwork(*(weights.astype(float) for weights in trained))

    def compute_loss():
        return -np.log(
            abs(1 - labels - byte_network.predict_proba(network, texts))
        ).mean()

    for weights, gradients in zip(
        network, byte_network.compute_gradients(network, texts, labels)
    ):
        delta = np.random.default_rng(2).normal(0, 1e-8, weights.shape)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradients * delta).sum(), rel=1e-3, abs=1e-15
        )


def test_quality_filter_generalises_to_unseen_documents(spark, network):
    rows = make_labelled_rows([*range(1000, 1150), 1001])
    docs = with_conflicting_columns(to_dataframes(spark, rows)[0])
    filtered_df = filter_by_quality(docs, network)
    assert filtered_df.columns == docs.columns
    assert Counter(collect_tuples(filtered_df, "doc_id")) == Counter(
        (n,) for n, _, label in rows if label
    )


def test_score_includes_end_of_long_text_and_handles_edge_cases(spark, network):
    long_text = prose(5, 30_000)
    texts = [long_text, long_text + " ".join(map(junk, range(1500))), *EDGE_CASE_TEXTS]
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality_score(network)
    )
    clean, contaminated, null, empty, *others = (
        score for _, score in sorted(collect_tuples(scored_df))
    )
    assert contaminated < 0.3 < clean and null == pytest.approx(empty)
    assert all(0 <= score <= 1 for score in (null, *others))


def test_scores_default_to_one_half_without_labels(spark):
    docs, labels = to_dataframes(spark, make_labelled_rows(range(3)))
    scores = docs.select(quality_score(fit_quality_classifier(docs, labels.limit(0))))
    assert collect_tuples(scores) == [(0.5,)] * 3


def test_quality_job_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{sample}/{t}.parquet") for t in ("documents", "labels")
    )
    scores = jobs.quality_scores(spark, sample).cache()
    labelled_scores = scores.join(labels, "doc_id")
    assert (
        labelled_scores.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.95
    )
    flipped_labels = labelled_scores.select(
        "doc_id", F.expr("if(held_out, 1 - quality, quality) AS quality")
    )
    root = save_tables(
        tmp_path,
        documents=docs.select("doc_id", "text").repartition(3),
        labels=flipped_labels,
    )
    rerun_scores = dict(
        collect_tuples(jobs.quality_scores(spark, root), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx(
        dict(collect_tuples(scores, "doc_id", "score"))
    )
