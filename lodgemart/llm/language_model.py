"""Text scoring with an n-gram language model backed by a log-frequency Bloom filter.

All training n-grams are counted exactly, without pruning. The filter uses about two bytes per
distinct n-gram. It is broadcast so that scoring takes one pass with no shuffle. If it is too large
to broadcast, the lookups are shuffled to its shards instead, which produces identical scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lodgemart.llm.bloom import (
    COUNTS_SCHEMA,
    to_sharded_keys,
    build_shards,
    iter_shard_slices,
    estimated_counts,
    mix,
    partial_counts,
    lookup_levels,
)
from lodgemart.llm.texts import iter_text_slices, map_texts, utf8, tokenize_words
from lodgemart.session import shuffle_partitions
from lodgemart.sources.scratch import staged

ORDER = 2
BROADCAST_BYTES = 2**28
# Bytes of training text per shard and order. Bounds the n-grams aggregated in a single call.
TEXT_BYTES_PER_SHARD = 2**22
# Maximum interpolation weight for a context, and the context count that gives half that weight.
MOST_TRUST, HALF_TRUST_COUNT = 0.6, 8.0

# Number of text slices whose n-gram counts are pre-aggregated before the shuffle.
_SLICES_PER_AGGREGATION = 8
_BLOCK_BYTES = 2**23
# Words never contain whitespace, so these boundary tokens cannot be mistaken for words.
_START = xxh3_64_intdigest(b" start")
_END = xxh3_64_intdigest(b" end")
_BOUNDARY_TOKEN_BYTES = 10

LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramHasher:
    """Hashes texts to Bloom filter keys. Each order up to ``order`` has ``shards`` shards."""

    order: int
    shards: int

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's position in its text and, per order, the n-gram keys ending there.

        Each text is tokenised as a start token, its words and an end token. N-grams never cross
        text boundaries, so the keys of order n omit tokens before position n - 1.
        """
        words, n_words = tokenize_words(texts)
        encoded = words.dictionary_encode()
        ends = np.cumsum(n_words + 2)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
        )
        positions = np.arange(ends[-1]) - np.repeat(ends - n_words - 2, n_words + 2)
        tokens = np.where(positions > 0, np.uint64(_END), np.uint64(_START))
        tokens[(positions > 0) & (np.roll(positions, -1) > 0)] = word_hashes[
            encoded.indices.to_numpy()
        ]
        hashes = tokens
        keys = [to_sharded_keys(hashes, 0, self.shards)]
        for context_len in range(1, self.order):
            hashes = mix(np.roll(hashes, 1)) + tokens
            keys.append(
                to_sharded_keys(
                    hashes[positions >= context_len],
                    context_len * self.shards,
                    self.shards,
                )
            )
        return positions, keys

    def all_keys(self, texts: list[bytes]) -> np.ndarray:
        return np.concatenate(self.keys(texts)[1])


@dataclass(frozen=True)
class Smoothing:
    """Interpolates add-one smoothed unigrams with higher orders, weighted by context frequency."""

    ngrams: NgramHasher
    tokens: int
    vocabulary: int

    def scores(self, texts: list[bytes], get_levels: LevelLookup) -> pa.Array:
        """Return the log10 probability of each text."""
        positions, keys = self.ngrams.keys(texts)
        levels = _lookup_deduplicated(keys[0], get_levels)
        probs = (estimated_counts(levels) + 1) / (self.tokens + self.vocabulary + 1)
        probs = np.minimum(probs, 1)
        for context_len, ngram_keys in enumerate(keys[1:], 1):
            has_context = positions >= context_len
            context_levels = np.roll(levels, 1) * has_context
            # An n-gram cannot outnumber its prefix or suffix. Capping removes many false positives.
            levels = np.minimum(levels, context_levels)
            levels[has_context] = np.minimum(
                levels[has_context], _lookup_deduplicated(ngram_keys, get_levels)
            )
            counts, context_counts = map(estimated_counts, (levels, context_levels))
            probs += (
                MOST_TRUST
                * (counts - context_counts * probs)
                / (context_counts + HALF_TRUST_COUNT)
            )
        log_probs = np.where(positions > 0, np.log10(probs), 0)
        return pa.array(np.add.reduceat(log_probs, np.flatnonzero(positions == 0)))


def _lookup_deduplicated(keys: np.ndarray, get_levels: LevelLookup) -> np.ndarray:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return get_levels(unique_keys)[inverse]


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model: Bloom filter ``shards``, their size in 64-bit words, and ``smoothing``."""

    shards: DataFrame
    n_words: int
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        text: str = "text",
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> LanguageModel:
        """Fit a model on the lowercased words and n-grams of each full text, plus an end token.

        Null is treated as empty text, and duplicate rows are counted each time. A model fitted on
        empty input contains only the unknown token and scores every text as zero.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        texts = docs.select(utf8(text).alias("text"))
        n_texts, n_bytes = _compute_corpus_size(texts)
        hasher = NgramHasher(order, ceil(n_bytes / text_bytes_per_shard))

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_texts = chain.from_iterable(batch["text"] for batch in batches)
            for keys in batched(
                map(hasher.all_keys, iter_text_slices(partition_texts)),
                _SLICES_PER_AGGREGATION,
            ):
                yield partial_counts(np.concatenate(keys))

        shards = staged(build_shards(texts.mapInArrow(count_ngrams, COUNTS_SCHEMA)))
        n_words, n_tokens, vocab_size = shards.selectExpr(
            "coalesce(sum(n_words), 0)",
            f"coalesce(sum(total) FILTER (WHERE shard < {hasher.shards}) - {n_texts}, 0)",
            f"coalesce(sum(n_keys) FILTER (WHERE shard < {hasher.shards}) - 1, 0)",
        ).first()
        return cls(shards, n_words, Smoothing(hasher, n_tokens, vocab_size))

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Add or replace ``score``: the log10 probability of each full text, end token included.

        Null is scored as empty text. All rows and other columns are preserved.
        """
        if 8 * self.n_words <= broadcast_bytes:
            return self._score_by_broadcast(docs, text)
        return self._score_by_shuffle(docs, text)

    def _score_by_broadcast(self, docs: DataFrame, text: str) -> DataFrame:
        smoothing = self.smoothing
        hasher = self.smoothing.ngrams
        words = np.empty(self.n_words, np.uint64)
        offset = 0
        starts, sizes = np.zeros((2, hasher.order * hasher.shards), np.int64)
        shards = self.shards.select("shard", "n_words", "words")
        for shard, size, packed in shards.toLocalIterator(prefetchPartitions=True):
            starts[shard], sizes[shard], offset = offset, size, offset + size
            words[offset - size : offset] = np.frombuffer(packed, "<u8")
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(
            (words, starts, sizes)
        )

        def get_levels(keys: np.ndarray) -> np.ndarray:
            words, starts, sizes = broadcast_filter.value
            return lookup_levels(keys, words, starts[keys >> 32], sizes[keys >> 32])

        scores = map_texts(
            lambda texts: smoothing.scores(texts, get_levels), "double", text
        )
        return docs.withColumn("score", scores)

    def _score_by_shuffle(self, docs: DataFrame, text: str) -> DataFrame:
        """Score texts in blocks, shuffling each block's distinct keys to the shards for lookup."""
        smoothing = self.smoothing
        numbered = docs.select(F.struct("*"), F.monotonically_increasing_id()).toDF(
            "row", "n"
        )
        rows = staged(numbered).select("row", "n", utf8(f"row.{text}").alias("text"))
        block = F.pmod(
            F.xxhash64("n"), F.lit(ceil(_compute_corpus_size(rows)[1] / _BLOCK_BYTES))
        )
        rows = rows.select(block.alias("block"), "row", "text")

        def score_block(texts: pa.Table, lookups: pa.Table) -> pa.Table:
            lookups = lookups.sort_by("shard")
            keys = np.frombuffer(b"".join(lookups["keys"].to_pylist()), np.uint64)
            levels = np.frombuffer(b"".join(lookups["levels"].to_pylist()), np.uint8)
            scores = smoothing.scores(
                texts["text"].to_pylist(),
                lambda query_keys: levels[np.searchsorted(keys, query_keys)],
            )
            return texts.select(["row"]).append_column("score", scores)

        lookups_by_block = self._answers(rows.select("block", "text")).groupBy("block")
        schema = rows.select("row", F.lit(None).cast("double").alias("score")).schema
        scored = (
            rows.groupBy("block")
            .cogroup(lookups_by_block)
            .applyInArrow(score_block, schema)
        )
        row = F.col("row").withField("score", F.col("score"))
        return scored.select(row.alias("row")).select("row.*")

    def _answers(self, blocks: DataFrame) -> DataFrame:
        """Return the sorted lookup ``keys`` and their ``levels`` per ``block`` and ``shard``."""
        hasher = self.smoothing.ngrams

        def build_requests(texts: pa.Table) -> pa.Table:
            keys = np.unique(hasher.all_keys(texts["text"].to_pylist()))
            block = texts["block"][0]
            shard_slices = iter_shard_slices(keys)
            rows = [
                dict(shard=shard, block=block.as_py(), data=keys[key_slice].tobytes())
                for shard, key_slice in shard_slices
            ]
            return pa.Table.from_pylist(rows)

        requests = blocks.groupBy("block").applyInArrow(
            build_requests, "shard long, block long, data binary"
        )
        return (
            self.shards.selectExpr("shard", "bigint(NULL) AS block", "words AS data")
            .union(requests)
            .repartition(shuffle_partitions(blocks.sparkSession), "shard")
            .sortWithinPartitions("shard", "block")
            .mapInArrow(
                _probe_shards, "shard long, block long, keys binary, levels binary"
            )
        )


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream lookup requests against their shard, which sorts first because its block is null."""
    current_shard = None
    words = np.zeros(0, np.uint64)
    for batch in batches:
        results = []
        for shard, block, data in zip(*batch.to_pydict().values()):
            values = np.frombuffer(data, "<u8")
            if block is None:
                current_shard, words = shard, values
                continue
            sizes = np.full(len(values), len(words) if shard == current_shard else 0)
            levels = lookup_levels(values, words, np.zeros_like(sizes), sizes)
            results.append(
                dict(shard=shard, block=block, keys=data, levels=levels.tobytes())
            )
        if results:
            yield pa.RecordBatch.from_pylist(results)


def _compute_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the text count and size in bytes (always positive), allowing for boundary tokens."""
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    return n_texts, 1 + (n_bytes or 0) + n_texts * _BOUNDARY_TOKEN_BYTES
