"""Write streams to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgemart.sources.files import Folder
from lodgemart.sources.store import Store, Transaction

# Without a watermark, state grows unbounded. RocksDB keeps it on disk instead of the heap, and
# changelog checkpointing writes only the state changes instead of a full snapshot.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated row would
    overload one task. This uses an aggregation, which does. It tracks each row's min and max
    checkpointed batch timestamp, and the row is new if the two are equal.
    """
    timestamped = stream_df.withColumn("_batch", F.current_timestamp())
    flagged = timestamped.groupBy(*stream_df.columns).agg(
        F.expr("min(_batch) = max(_batch) AS _is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")


def prepare(store: Store, **tables: DataFrame | str) -> None:
    """Create missing tables, either populated from a DataFrame or empty from a DDL schema."""
    snapshot = store.snapshot()
    missing = {
        name: df_or_schema
        for name, df_or_schema in tables.items()
        if name not in snapshot
    }
    if not missing:
        return
    with store.transaction() as txn:
        txn.replace_all(
            {name: df for name, df in missing.items() if isinstance(df, DataFrame)}
        )
        for name, schema in missing.items():
            if isinstance(schema, str):
                txn.declare(name, StructType.fromDDL(schema))


def add_to_totals(
    txn: Transaction, table_name: str, increments: DataFrame, *key_cols: str
) -> DataFrame:
    """Return the stored totals plus ``increments`` for its keys, summing every non-key column."""
    stored_totals = txn.read_matching(table_name, increments, *key_cols).select(
        *increments.columns
    )
    sums = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in key_cols
    ]
    return increments.union(stored_totals).groupBy(*key_cols).agg(*sums)


def write_to_store(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` in one transaction per micro-batch.

    The batch ID is committed atomically with the writes, so replays after a restart are no-ops.
    ``process_batch`` must read the batch exactly once, as ``Transaction.stage`` does.
    ``every`` sets the trigger interval; without it, the query processes available data and stops.
    """
    batch_id_key = f"{name}.last_batch"
    checkpoint_dir = Folder(store.spark, f"{store.root}/_progress/{name}")
    if batch_id_key in store.snapshot().marks and not checkpoint_dir.exists("offsets"):
        # Without the checkpoint, batch IDs would restart at 0 and be mistaken for replays.
        raise FileNotFoundError(
            f"the stream's saved progress is gone from {checkpoint_dir.root}"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(batch_id_key, -1):
            # The replayed batch must still be consumed to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as txn:
            process_batch(txn, batch_df)
            txn.marks[batch_id_key] = batch_id

    with _use_state_store_settings(store.spark):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", checkpoint_dir.root)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset state store settings. A query copies them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
