"""Train a byte-level quality classifier on a bounded sample and apply it to the full corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.byte_network import ByteNetwork, predict_proba, train
from lodgemart.llm.texts import map_texts, utf8

SAMPLE_ROWS = 4096
SAMPLE_TEXT_BYTES = 2**15
TRAIN_STEPS = 250
THRESHOLD = 0.3


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    sample_text_bytes: int = SAMPLE_TEXT_BYTES,
    updates: int = TRAIN_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier on raw text bytes. Training is deterministic.

    At most ``sample_rows`` labelled documents are sampled by id hash. Texts longer than
    ``sample_text_bytes``, null ids and labels other than 0 or 1 are excluded. Null texts are
    treated as empty and rows are deduplicated. With no training examples, every score is 0.5.
    """
    sampling_key = F.xxhash64("id", F.lit(seed))
    valid_labels = (
        labels.select(id_column, label_column)
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        valid_labels.dropna()
        .distinct()
        .orderBy(sampling_key, "label")
        .limit(sample_rows)
    )
    examples = (
        docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .filter(F.length("text") <= sample_text_bytes)
        .distinct()
        .orderBy(sampling_key, "label", "text")
        .limit(sample_rows)
        .toArrow()
    )
    return train(
        examples["text"].to_pylist(), np.asarray(examples["label"]), updates, seed
    )


def quality_score(network: ByteNetwork, text_column: str = "text") -> Column:
    """Return the probability of label 1 for each untruncated text, treating null as empty."""
    return map_texts(
        lambda texts: pa.array(predict_proba(network, texts)), "double", text_column
    )


def filter_by_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``threshold`` unchanged, without deduplicating or shuffling."""
    return docs.filter(quality_score(network, text_column) >= threshold)
