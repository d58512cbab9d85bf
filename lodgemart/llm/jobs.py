"""Jobs that apply the LLM data operators to stored corpus tables.

Each job takes a session and a folder with ``documents``, ``labels`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm import quality
from lodgemart.llm.byte_network import ByteNetwork
from lodgemart.llm.byte_pairs import BytePairCodec
from lodgemart.llm.embedding_groups import cluster_embeddings
from lodgemart.llm.language_model import LanguageModel
from lodgemart.llm.licenses import find_licenses
from lodgemart.llm.mixing import SourceMixer, round_robin_weights
from lodgemart.llm.neighbours import nearest_neighbours
from lodgemart.llm.secret_scans import BASE_RULES, find_secrets
from lodgemart.llm.simhash import simhash_groups
from lodgemart.llm.tables import read_table, get_tokenizer_path
from lodgemart.llm.token_counts import UnigramCounter
from lodgemart.llm.unigrams import UnigramModel

__all__ = [
    "byte_pair_round_trip",
    "embedding_near_duplicates",
    "language_model_scores",
    "license_scan",
    "nearest_vectors",
    "quality_scores",
    "secret_scan",
    "simhash_near_duplicates",
    "source_mix",
    "token_counts",
]

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# Source weights cycle through 1, 2 and 3. The word budget is the corpus size, with up to 3 epochs.
STANDARD_MIX = SourceMixer(round_robin_weights([1, 2, 3]), share=1.0, max_epochs=3)


def simhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHash over three-word shingles differs in at most three bits."""
    groups = simhash_groups(
        read_table(spark, source, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group vectors with cosine similarity >= 0.9 and flag each group's lowest id as ``kept``."""
    groups = cluster_embeddings(read_table(spark, source, "embeddings"), min_cosine=0.9)
    return groups.withColumn("kept", F.expr("vec_id <=> component_id"))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's full-text licence match and all licences it contains."""
    return find_licenses(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "digest",
        "license",
        "bigint(size(matches)) AS n_matches",
        "array_join(sort_array(array_distinct(matches.license)), ',') AS licenses",
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens under its most likely unigram segmentation."""
    counter = UnigramCounter.from_file(get_tokenizer_path(PIECE_FILE, tokenizer_dir))
    docs = read_table(spark, source, "documents")
    return docs.select("doc_id", counter.count().alias("counts")).select(
        "doc_id", "counts.*"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words the standard mix samples from each document, including repeats."""
    return STANDARD_MIX.decisions(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(
    spark: SparkSession, source: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, source, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(vectors, queries, k=10).withColumnRenamed(
        "distance", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    docs = read_table(spark, source, "documents")
    return docs.select("doc_id", codec.round_trip().alias("coded")).selectExpr(
        "doc_id",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "sha2(array_join(cast(coded.token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report the kind and offsets of each document's secrets without exposing their values."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        count = F.size(F.filter("spans", lambda span: span.kind == kind))
        return count.cast("bigint").alias(f"n_{kind}")

    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span.kind.isin(base_kinds))
    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with n-gram and exact unigram models trained on six of seven folds."""
    docs = read_table(spark, source, "documents")
    docs = docs.select("doc_id", _in_fold(2, of=7).alias("held_out"), "text")
    training = docs.filter("NOT held_out")
    baseline = UnigramModel.fit(training)
    model = LanguageModel.fit(training)
    train_tokens = F.lit(baseline.tokens).cast("bigint").alias("train_tokens")
    return baseline.score(model.score(docs)).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score the quality of all documents, holding out a fifth of the labels for evaluation."""
    score = quality.quality_score(train_quality_network(spark, source))
    docs = read_table(spark, source, "documents")
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def train_quality_network(spark: SparkSession, source: str) -> ByteNetwork:
    """Train the quality classifier on the corpus labels, excluding the held-out fifth."""
    labels = read_table(spark, source, "labels").filter(~_in_fold(0, of=5))
    return quality.fit_quality_classifier(
        read_table(spark, source, "documents"), labels
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
