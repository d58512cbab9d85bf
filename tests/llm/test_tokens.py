import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from lodgemart.llm import jobs
from lodgemart.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from lodgemart.llm.tables import get_tokenizer_path
from lodgemart.llm.token_counts import UnigramCounter, load_piece_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def generate_edge_case_texts(count):
    """Generate random strings from characters that exercise the split pattern's boundaries."""
    rng = random.Random(1)
    parts = [*"ab'.,1²é日。🏠 \n\t\x1c\x85 ́_", "  ", "'s", "'ll", "\r\n", " the"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return BytePairCodec.from_file(get_tokenizer_path(jobs.RANK_FILE)).ranks


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("piece_length", [1, 7, 2**16])
def test_chunking_does_not_change_tokens(spark, ranks, encoding, piece_length):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(500),
        prose(1, 20_000),
        "ab" * 100_000,
    ]
    texts += ["x" + " \n" * 60_000 + suffix for suffix in ("", " y", "y", "\x1c")]
    codec = BytePairCodec(ranks, piece_length)
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", codec.encode().alias("ids")
    )
    actual = sorted(
        collect_tuples(encoded_df.withColumn("decoded", codec.decode("ids")))
    )
    full_texts = [text or "" for text in texts]
    assert actual == [
        (n, encoding.encode_ordinary(t), t.encode()) for n, t in enumerate(full_texts)
    ]


def test_whitespace_run_exceeding_regex_limit_round_trips(spark, ranks):
    docs = spark.range(1).select(F.expr("repeat(' ', 1500000) || 'x' AS text"))
    round_trip_df = docs.withColumn("coded", BytePairCodec(ranks).round_trip())
    assert round_trip_df.selectExpr("coded.decoded = binary(text)").first()[0]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, ranks):
    rows = [([ranks[b"\xf0"]],), (None,), ([],), ([len(ranks)],), ([-1],), ([1, None],)]
    encoded_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_df = encoded_df.select(BytePairCodec(ranks).decode("ids"))
    assert collect_tuples(decoded_df) == [
        (b"\xf0",),
        (b"",),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, encoding, tmp_path):
    rows = [*enumerate([*EDGE_CASE_TEXTS, prose(2)]), (3, EDGE_CASE_TEXTS[3])]
    root = save_tables(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )

    def compute_count_and_digests(text):
        ids = encoding.encode_ordinary(text)
        return len(ids), *(
            sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), text)
        )

    expected = [
        (doc_id, *compute_count_and_digests(text or "")) for doc_id, text in rows
    ]
    assert sorted(collect_tuples(jobs.byte_pair_round_trip(spark, root))) == sorted(
        expected
    )


@pytest.mark.parametrize("trie_text_bytes", [1, 2**23])
def test_token_counts_match_reference_unigram_tokenizer(spark, trie_text_bytes):
    scores = load_piece_scores(get_tokenizer_path(jobs.PIECE_FILE))
    fallback = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference_tokenizer = Tokenizer(
        Unigram([("<unk>", 0.0), *fallback, *scores.items()], 0, byte_fallback=True)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(200),
        *[prose(3)] * 2,
        prose(4, 20_000),
        "then" * 5_000,
    ]
    texts.append("".join(generate_edge_case_texts(200)).replace(" ", ""))
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    counts = UnigramCounter.from_scores(scores).count("text", trie_text_bytes)
    actual = collect_tuples(docs.select("doc_id", counts["n_tokens"]))
    expected = [
        len(reference_tokenizer.encode(" " + text).ids) if text else 0 for text in texts
    ]
    assert sorted(actual) == list(enumerate(expected))


def test_trie_scores_shared_prefix_once_and_prefers_fewer_tokens(monkeypatch):
    scored_chars = []
    next_level = UnigramCounter._next_level

    def spy_next_level(*args):
        scored_chars.append("".join(map(chr, args[-1])))
        return next_level(*args)

    monkeypatch.setattr(UnigramCounter, "_next_level", spy_next_level)
    counter = UnigramCounter.from_scores(
        dict(a=-1.0, b=-1.0, c=-1.0, ab=-2.0, bc=-1.5, abc=-9.0)
    )
    counts = counter.terminal_counts(pa.array(["ab", "abc", "abb", "abé", "ab"]))
    assert counts.tolist() == [1, 2, 2, 3, 1] and scored_chars == ["a", "b", "bcé"]


def test_sample_token_counts_are_close_to_sentencepiece(spark, sample):
    model = SentencePieceProcessor(model_file=get_tokenizer_path(jobs.PIECE_FILE))
    texts = [
        text
        for (text,) in collect_tuples(
            spark.read.parquet(f"{sample}/documents.parquet"), "text"
        )
    ]
    counts = [
        count
        for (count,) in collect_tuples(jobs.token_counts(spark, sample), "n_tokens")
    ]
    assert len(counts) == len(texts)
    assert sum(counts) == pytest.approx(sum(map(len, model.encode(texts))), rel=0.1)
