"""The injected duplicates, spam and credentials are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from lodgemart.llm import jobs
from lodgemart.llm.__main__ import JOBS, main
from lodgemart.sources.scratch import staged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    embeddings,
    save_tables,
    with_conflicting_columns,
)
from tests.support import running_ahead, collect_tuples


def test_each_stage_processes_previous_stage_output(spark, sample):
    corpus, labels = (
        spark.read.parquet(f"{sample}/{t}.parquet") for t in ("documents", "labels")
    )
    high_quality_df = corpus.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    first, second = (
        high_quality_df.filter("n_chars > 8000")
        .dropDuplicates(["lang"])
        .orderBy("lang")
        .take(2)
    )
    injected_rows = [
        (-1, first.text, None),
        (-1, first.text, None),
        (10**9, first.text + " Appendix", "web"),
        (-2, second.text + "\npassword = made-up-value", "rare"),
        (-3, "BUY!! NOW!! " * 200, "web"),
        (None, second.text[:2000], None),
        *((-100 - n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(corpus.unionByName(documents(spark, injected_rows)))
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = staged(stage(spark, docs, sample))
        outputs.append(docs.collect())
    filtered, deduped, cleaned, mixed, encoded = (
        Counter(r.doc_id for r in o) for o in outputs
    )

    high_quality_ids = {
        doc_id for (doc_id,) in collect_tuples(high_quality_df, "doc_id")
    }
    assert -3 not in filtered and len(high_quality_ids - set(filtered)) <= 0.02 * len(
        high_quality_ids
    )
    assert (filtered[-1], deduped[-1], deduped[first.doc_id], deduped[10**9]) == (
        2,
        1,
        0,
        0,
    )
    assert cleaned == deduped and set(mixed) < set(cleaned) and encoded == mixed
    (redacted,) = (doc for doc in outputs[2] if doc.doc_id == -2)
    assert redacted.text.endswith("\n[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert mixed[-2] == max(mixed.values()) == 3
    assert all(
        doc.round_trips and doc.n_tokens == len(doc.token_ids) for doc in outputs[4]
    )


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    root = save_tables(
        tmp_path_factory.mktemp("empty"),
        documents=documents(spark, []),
        embeddings=embeddings(spark, []),
        labels=spark.createDataFrame([], "doc_id long, quality int"),
    )
    with running_ahead(request, lambda job: job(spark, root).collect()) as futures:
        yield futures


@pytest.mark.parametrize("job", [corpus_pipeline.run, *JOBS.values()])
def test_empty_corpus_returns_empty_result(request, empty_runs, job):
    assert empty_runs[request.node].result() == []


def test_job_runs_from_cli(spark, tmp_path, out):
    root = save_tables(
        tmp_path, documents=documents(spark, [(1, "All rights reserved.")])
    )
    main([jobs.license_scan.__name__, root, out])
    assert collect_tuples(spark.read.parquet(out), "doc_id", "n_matches") == [(1, 1)]
