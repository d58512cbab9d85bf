from collections import Counter
from math import log10, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgemart.llm import bloom, jobs
from lodgemart.llm.language_model import HALF_TRUST_COUNT, MOST_TRUST, LanguageModel
from lodgemart.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(prose, range(150)),
    prose(0),
    prose(500, 20_000),
]
HELD_OUT_TEXTS = [*map(prose, range(200, 230)), "wholly unknown words"]


def tokens(text):
    return [*split_words(text), " end"]


def unigram_scorer(training_texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            sum(log10((c + 1) / denominator) for c in token_counts),
        )

    return score, counts.total()


def ngram_scorer(training_texts, order):
    """Build a reference scorer using the model's smoothing over in-memory quantized counts."""
    padded = [(" start", *tokens(text)) for text in training_texts]
    sizes = range(1, order + 1)
    counts = Counter(
        seq[i : i + size]
        for seq in padded
        for size in sizes
        for i in range(len(seq) - size + 1)
    )
    denominator = sum(len(seq) - 1 for seq in padded) + len(
        {token for seq in padded for token in seq}
    )

    def quantized_count(ngram):
        level = counts[ngram].bit_length()
        return sqrt((2**level - 1) * 2**level / 2)

    def score(text):
        sequence, log_prob = (" start", *tokens(text)), 0
        for pos in range(1, len(sequence)):
            prob = (quantized_count(sequence[pos : pos + 1]) + 1) / denominator
            for start in range(pos - 1, max(pos - order, -1), -1):
                context_count = quantized_count(sequence[start:pos])
                ngram_count = quantized_count(sequence[start : pos + 1])
                weight = MOST_TRUST * context_count / (context_count + HALF_TRUST_COUNT)
                prob = (
                    weight * ngram_count / max(context_count, 1) + (1 - weight) * prob
                )
            log_prob += log10(prob)
        return log_prob

    return score


def test_bloom_levels_never_underestimate_and_rarely_overestimate(spark):
    rng = np.random.default_rng(1)
    keys = bloom.to_sharded_keys(
        rng.integers(2**64, size=40_000, dtype=np.uint64), 0, 1
    )
    counts = np.append(rng.zipf(2, 20_000).clip(max=5000), np.zeros(20_000, int))
    key_batches = np.array_split(rng.permutation(np.repeat(keys, counts)), 2)
    partial_counts = spark.createDataFrame(
        pa.Table.from_batches(map(bloom.partial_counts, key_batches))
    )
    shard = bloom.build_shards(partial_counts).first()
    assert (shard.n_keys, shard.total) == (20_000, counts.sum())
    sizes = np.full(len(keys), shard.n_words)
    levels = bloom.lookup_levels(
        keys, np.frombuffer(shard.words, "<u8"), 0 * sizes, sizes
    )
    true_levels = np.array([count.bit_length() for count in counts.tolist()])
    assert (levels >= true_levels).all() and (levels > true_levels).mean() < 0.015


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_reference_with_and_without_broadcast(spark, order):
    training_docs = documents(spark, enumerate(TRAINING_TEXTS))
    model = LanguageModel.fit(training_docs, order, text_bytes_per_shard=9000)
    rows = [
        *enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS),
        (20, TRAINING_TEXTS[20]),
        (None, HELD_OUT_TEXTS[0]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    broadcast = model.score(docs)
    shuffled = model.score(docs, broadcast_bytes=0)
    assert broadcast.columns == shuffled.columns == docs.columns
    assert Counter(collect_tuples(broadcast)) == Counter(collect_tuples(shuffled))
    reference_score = ngram_scorer(TRAINING_TEXTS, order)
    errors = [
        abs(score / reference_score(text) - 1)
        for text, score in collect_tuples(broadcast, "text", "score")
    ]
    assert (
        len(errors) == len(rows)
        and np.median(errors) < 0.005
        and np.mean(errors) < 0.01
    )


def test_word_order_affects_score_and_empty_model_scores_zero(spark):
    text = " ".join(f"w{n}" for n in range(50))
    docs = documents(spark, [(1, text), (2, " ".join(reversed(text.split())))])
    model = LanguageModel.fit(documents(spark, enumerate([text] * 20)))
    (forward_score,), (reversed_score,) = collect_tuples(
        model.score(docs).orderBy("doc_id"), "score"
    )
    assert reversed_score < 3 * forward_score < 0
    empty_model = LanguageModel.fit(docs.limit(0))
    for threshold in (1, -1):
        assert collect_tuples(
            empty_model.score(docs, broadcast_bytes=threshold), "score"
        ) == [(0.0,), (0.0,)]


@pytest.mark.parametrize("frequent_words", [0, 30])
def test_unigram_scores_are_exact(spark, frequent_words):
    rows = [
        *enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS),
        (20, TRAINING_TEXTS[20]),
        (None, HELD_OUT_TEXTS[0]),
    ]
    model = UnigramModel.fit(documents(spark, enumerate(TRAINING_TEXTS)))
    scored = model.score(
        with_conflicting_columns(documents(spark, rows)), "text", frequent_words
    )
    reference_score, _ = unigram_scorer(TRAINING_TEXTS)
    actual = collect_tuples(
        scored, "doc_id", "row", "n_tokens", "n_known", "base_score"
    )
    assert_same_rows(
        actual, [(doc_id, "mine", *reference_score(text)) for doc_id, text in rows]
    )


def test_job_trains_on_six_sevenths_of_sample(spark, sample):
    rows = collect_tuples(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    held_out = {doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 7 == 2}
    reference_score, train_tokens = unigram_scorer(
        [text for doc_id, text in rows if doc_id not in held_out]
    )
    scores = jobs.language_model_scores(spark, sample)
    actual = collect_tuples(
        scores, *"doc_id held_out train_tokens n_tokens n_known base_score".split()
    )
    assert_same_rows(
        actual,
        [
            (doc_id, doc_id in held_out, train_tokens, *reference_score(text))
            for doc_id, text in rows
        ],
    )
    ratios = dict(
        scores.groupBy("held_out").agg(F.sum("score") / F.sum("base_score")).collect()
    )
    assert ratios[False] < ratios[True] < 1
