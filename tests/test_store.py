import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lodgemart.sources import store as store_module
from lodgemart.sources.scratch import get_checkpoint_dir
from lodgemart.sources.store import Store
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


def test_multi_table_transaction_is_atomic(spark, store):
    with store.transaction() as txn:
        txn.replace_all({"parent": spark.range(2), "child": spark.range(2)})
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.replace("parent", spark.range(5))
        assert (txn.read("parent").count(), store.read("parent").count()) == (5, 2)
        raise InterruptedError
    assert (store.snapshot().version, store.read("parent").count()) == (1, 2)


def test_replaced_table_is_readable_from_earlier_snapshots(spark, store):
    for row_count in (1, 2, 3):
        with store.transaction() as txn:
            txn.replace("numbers", spark.range(row_count))
    assert [
        store.snapshot(version).read("numbers").count() for version in (1, 2, 3)
    ] == [1, 2, 3]
    assert [Path(path).name[:6] for path in store.snapshot().superseded_folders()] == [
        "000001",
        "000002",
    ]


def test_table_copy_protects_referenced_files_from_expiry(spark, store):
    with store.transaction() as txn:
        txn.replace("numbers", spark.range(1))
        txn.keep_copy("numbers", "original")
        txn.replace("numbers", spark.range(2))
    assert (
        store.read("original").count() == 1
        and not store.snapshot().superseded_folders()
    )


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.marks["writer"] = "slow"
        with store.transaction() as fast_txn:
            fast_txn.marks["writer"] = "fast"
    assert store.snapshot().marks == {"writer": "fast"}


@pytest.mark.parametrize("base_rows", [5, 20_000])
def test_compaction_preserves_upserts_and_deletes(spark, store, monkeypatch, base_rows):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    rng, expected = random.Random(8), dict.fromkeys(range(base_rows), 0)
    with store.transaction() as txn:
        txn.replace("table", spark.range(base_rows).selectExpr("id", "0 AS value"))
    for step in range(1, 7):
        changes = {
            key: rng.choice([step, -1]) for key in rng.sample([None, *range(-2, 5)], 5)
        }
        changes_df = spark.createDataFrame(
            list(changes.items()), "id long, value int"
        ).coalesce(1)
        with store.transaction() as txn:
            txn.upsert("table", changes_df, ["id"], remove=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert_same_rows(collect_tuples(store.read("table")), list(expected.items()))


def test_transaction_cleans_up_scratch_directory(spark, store):
    with store.transaction() as txn:
        txn.replace("numbers", txn.stage(spark.range(3)))
        assert txn.scratch.exists("")
    assert not txn.scratch.exists("") and store.read("numbers").count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
