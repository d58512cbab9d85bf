"""An exact unigram model with add-one smoothing, used as a baseline for language model scores.

A fixed number of the most frequent words are broadcast and cover most tokens. Only the remaining
tokens are joined to the full vocabulary. This gives exact results for any vocabulary size and
keeps hot keys out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.texts import (
    iter_text_slices,
    map_texts,
    sum_by_text,
    utf8,
    tokenize_words,
)
from lodgemart.operators.joins import null_safe_lookup_join
from lodgemart.sources.scratch import staged

MAX_FREQUENT_WORDS = 2**18
# Longer words are excluded from the broadcast to bound its size.
_FREQUENT_WORD_BYTES = 64
_SLICE_BYTES = 2**23
# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = b""
# Logarithms are summed in fixed point with this resolution so that the sum is order-independent.
_LOG_UNIT = 2.0**-36


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` per ``token``, plus total token count, vocabulary size and end token count."""

    counts: DataFrame
    tokens: int
    vocabulary: int
    ends: int

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> UnigramModel:
        """Count the lower-cased words in each full text, plus one end token per row."""
        partial_counts = docs.select(utf8(text).alias("text")).mapInArrow(
            _count, "token binary, n long"
        )
        counts = staged(partial_counts.groupBy("token").agg(F.sum("n").alias("count")))
        end_count = F.sum(F.when(F.col("token") == _END_TOKEN, F.col("count")))
        totals = counts.agg(F.sum("count"), F.count("*"), end_count).first()
        return cls(counts, *(total or 0 for total in totals))

    def score(
        self,
        docs: DataFrame,
        text: str = "text",
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> DataFrame:
        """Replace the text with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

        Null is treated as empty text, which has only an end token. Returns one row per input row.
        Other columns are preserved unless their names collide with the output columns.
        ``frequent_words`` caps the broadcast vocabulary and only affects performance.
        """
        frequent_broadcast = docs.sparkSession.sparkContext.broadcast(
            self._frequent(frequent_words)
        )
        partial_scores = map_texts(
            lambda texts: _compute_partial_scores(texts, frequent_broadcast.value),
            "n_words long, logs double, rare array<binary>",
            text,
            _SLICE_BYTES,
        )
        row = F.struct("*").withField("n_tokens", F.lit(0)).dropFields(text)
        partial_df = docs.select(row.alias("row"), partial_scores.alias("tally"))
        staged_df = staged(
            partial_df.select(
                "row", "tally.*", F.monotonically_increasing_id().alias("n")
            )
        )

        rare_df = staged_df.select("n", F.explode("rare").alias("token"))
        matched_df = null_safe_lookup_join(rare_df, self.counts, "token")
        log_units = F.round(F.log10(F.col("count") + 1) / _LOG_UNIT).cast(
            "decimal(18, 0)"
        )
        rare_totals_df = matched_df.groupBy("n").agg(
            F.count("*").alias("n_found"), F.sum(log_units).alias("units")
        )
        log_sum = F.col("logs") + F.expr("double(coalesce(units, 0))") * _LOG_UNIT
        n_tokens = F.col("n_words") + 1
        log_denominator = log10(self.tokens + self.vocabulary + 1)
        n_known = F.expr("n_words - n_rare + coalesce(n_found, 0)") + min(self.ends, 1)
        scored_row = (
            F.col("row")
            .withField("n_tokens", n_tokens)
            .withField("n_known", n_known)
            .withField(
                "base_score",
                log_sum + log10(self.ends + 1) - n_tokens * log_denominator,
            )
        )
        doc_totals_df = staged_df.withColumn("n_rare", F.size("rare"))
        return (
            doc_totals_df.join(rare_totals_df, "n", "left")
            .select(scored_row.alias("row"))
            .select("row.*")
        )

    def _frequent(self, max_words: int) -> pa.Table:
        # The count threshold bounds the total rows that partitions send to the top-k merge.
        threshold = max(1, self.tokens // (16 * max(max_words, 1)))
        is_short = F.length("token") <= _FREQUENT_WORD_BYTES
        candidates_df = self.counts.filter(is_short & (F.col("count") > threshold))
        return (
            candidates_df.orderBy(F.desc("count"), "token").limit(max_words).toArrow()
        )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_texts = chain.from_iterable(batch["text"] for batch in batches)
    for texts in iter_text_slices(all_texts, _SLICE_BYTES):
        words, counts = tokenize_words(texts)[0].value_counts().flatten()
        yield pa.record_batch({"token": words.cast(pa.binary()), "n": counts})
        yield pa.record_batch({"token": [_END_TOKEN], "n": [len(texts)]})


def _compute_partial_scores(texts: list[bytes], frequent_counts: pa.Table) -> pa.Array:
    """Return each text's word count, summed log counts of frequent words, and remaining words."""
    words, n_words = tokenize_words(texts)
    indices = (
        pc.index_in(words, frequent_counts["token"].cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )
    log_counts = np.append(np.log10(frequent_counts["count"].to_numpy() + 1), 0)[
        indices
    ]
    n_rare = sum_by_text((indices < 0).astype(np.int32), n_words)
    rare_words = words.filter(indices < 0).cast(pa.binary())
    rare_by_text = pa.ListArray.from_arrays(np.append(0, np.cumsum(n_rare)), rare_words)
    columns = [n_words, sum_by_text(log_counts, n_words), rare_by_text]
    return pa.StructArray.from_arrays(columns, ["n_words", "logs", "rare"])
