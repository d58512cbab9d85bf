"""Prepare training tokens from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is
checkpointed to shared storage as Parquet, so losing an executor requires recomputing at most one
stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgemart.llm.byte_pairs import BytePairCodec
from lodgemart.llm.jobs import RANK_FILE, STANDARD_MIX, train_quality_network
from lodgemart.llm.quality import filter_by_quality
from lodgemart.llm.secret_scans import redact_secrets
from lodgemart.llm.simhash import drop_near_duplicates
from lodgemart.llm.tables import read_table, get_tokenizer_path
from lodgemart.sources.scratch import staged


def filter_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return filter_by_quality(docs, train_quality_network(spark, source))


def deduplicate(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replace each secret with a placeholder. Documents without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times."""
    return STANDARD_MIX.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode to the original text."""
    encoded = (
        BytePairCodec.from_file(get_tokenizer_path(RANK_FILE))
        .round_trip()
        .alias("coded")
    )
    return docs.select("doc_id", "lang", "source", "text", encoded).selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.token_ids",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "coded.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_redaction", redact),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the source directory."""
    docs = read_table(spark, source, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, source))
    return docs
