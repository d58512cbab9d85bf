import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lodgemart.llm import jobs
from lodgemart.llm.mixing import SourceMixer, fixed_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_tables,
    with_conflicting_columns,
    split_words,
)
from tests.support import executed_plan, collect_tuples


def reference_capped_targets(sizes, weights, budget, epochs):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: epochs * sizes[source] for source in over_cap}


def test_sampled_size_is_close_to_target_for_each_source(spark, tmp_path):
    rng = random.Random(1)
    counts = {
        "hot": 900,
        "B": 3,
        "a": 150,
        "é": 40,
        "🏠": 60,
        "ｚ": 25,
        "": 1,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, prose(n, rng.randint(1, 50)), source) for n, source in enumerate(sources)
    ]
    rows += [(5000 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, prose(1), "a"),
        (6000, None, "blank"),
        (6001, prose(2, 9000), "hot"),
    ]
    root = save_tables(
        tmp_path, documents=with_conflicting_columns(documents(spark, rows))
    )
    result_df = jobs.source_mix(spark, root)
    assert "Python" not in executed_plan(result_df)

    sizes = Counter()
    docs_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = reference_capped_targets(sizes, weights, sizes.total(), 3)
    decisions = result_df.collect()
    assert Counter(d[:2] for d in decisions) == Counter(
        (n, len(split_words(t))) for n, t, _ in rows
    )
    for doc in decisions:
        docs_by_source[doc.source].append(doc)
        assert doc.source_size == sizes[doc.source]
        assert doc.target == pytest.approx(targets[doc.source])
        assert doc.taken == doc.copies * doc.size and 0 <= doc.copies <= 3
    for source, docs in docs_by_source.items():
        assert (
            abs(sum(d.taken for d in docs) - targets[source])
            <= max(d.size for d in docs) / 2
        )
        assert max(d.copies for d in docs) - min(d.copies for d in docs) <= 1


def test_mix_is_quality_weighted_and_independent_of_partitioning(spark):
    rows = [
        (n, "five words of made-up text", "web" if n < 2000 else "spam")
        for n in range(2100)
    ]
    quality = F.expr("array(9.0D, 1.0D, 0.0D, double('nan'), NULL)[doc_id % 5]")
    docs = with_conflicting_columns(documents(spark, rows)).withColumn("grade", quality)
    mixer = SourceMixer(fixed_weights({"web": 1}), share=1.0, quality="grade")
    mixed_df = mixer.mix(docs)
    assert mixed_df.columns == docs.columns
    copies = Counter(doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id"))
    assert sorted(copies) == list(range(2000)) and copies.total() == 2100
    upsampled_by_grade = Counter(
        doc_id % 5 for doc_id, count in copies.items() if count == 2
    )
    assert set(upsampled_by_grade) == {0, 1} and 80 <= upsampled_by_grade[0] <= 97
    selected_df = mixer.decisions(docs.repartition(7)).filter("copies > 0")
    assert dict(collect_tuples(selected_df, "doc_id", "copies")) == copies
