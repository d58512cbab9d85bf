"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<table>/<version>-<token>``, and becomes visible once
a commit manifest, ``<root>/_commits/<version>.json``, references it. A job that fails midway
therefore leaves the previous tables readable and mutually consistent, and a rerun replaces them
without overwriting any files. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.operators.joins import null_safe_lookup_join, filter_by_batch_keys
from lodgemart.session import run_in_parallel
from lodgemart.sources.files import Folder, TemporaryFolder
from lodgemart.sources.scratch import new_scratch_path, get_checkpoint_dir
from lodgemart.sources.tables import Tables, empty_dataframe

log = logging.getLogger(__name__)

# Compact a table's change directories once they exceed this count, to keep reads cheap.
MAX_CHANGE_FOLDERS = 16


@dataclass
class StoredTable:
    """A table's storage metadata: a base directory and later change directories, oldest first.

    A table that is declared but not yet written has no base. ``key`` is set once a change has
    upserted or deleted rows; until then changes are append-only.
    """

    schema: dict
    base: str | None = None
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class Snapshot:
    """A read-only view of a store at a committed version. Version 0 is the empty store.

    ``marks`` holds metadata committed with the data, such as the last micro-batch applied.
    """

    def __init__(self, spark: SparkSession, folder: Folder, version: int) -> None:
        self.spark = spark
        self.version = version
        self._folder = folder
        manifest = (
            json.loads(folder.read_text(_commit_file(version))) if version else {}
        )
        self.marks: dict[str, object] = manifest.get("marks", {})
        self._tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows by merging its base data and changes."""
        if name not in self:
            raise KeyError(f"no table {name!r} is committed in {self._folder.root}")
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if table.base is None:
            return empty_dataframe(self.spark, schema)
        base_df = self.spark.read.schema(schema).parquet(self._folder.path(table.base))
        if not table.changes:
            return base_df
        changes_df = self._latest_changes(table)
        if table.key:
            base_df = null_safe_lookup_join(
                base_df, changes_df.select(*table.key), table.key, "left_anti"
            )
        return base_df.unionByName(
            changes_df.filter(~F.col("_removed")).select(*schema.names)
        )

    def read_matching(self, name: str, rows: DataFrame, *key: str) -> DataFrame:
        """Read a table's current rows that match ``rows`` on the ``key`` columns."""
        is_written = self._tables[name].base is not None
        return (
            filter_by_batch_keys(self.read(name), rows, *key)
            if is_written
            else self.read(name)
        )

    def tables(self) -> Tables:
        """Return the stored marketplace tables for use as a job's source."""
        return Tables(self.read, with_copies=(), admin_table="admin" in self)

    def folders(self) -> dict[str, list[str]]:
        """Return each table's current directories: the plain Parquet base, then any changes."""
        return {
            name: [
                self._folder.path(folder)
                for folder in (table.base, *table.changes)
                if folder
            ]
            for name, table in self._tables.items()
        }

    def superseded_folders(self) -> list[str]:
        """List data directories unreferenced by this version, for a retention policy to expire."""
        referenced_paths = [
            path
            for table in self._tables.values()
            for path in (table.base, *table.changes)
        ]
        return [
            self._folder.path(f"{name}/{child}")
            for name in self._tables
            for child in self._folder.children(name)
            if not any(
                path and path.startswith(f"{name}/{child}") for path in referenced_paths
            )
        ]

    def _latest_changes(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        schema = schema.add("_removed", "boolean").add("_order", "integer")
        changes_df = self.spark.read.schema(schema).parquet(
            *map(self._folder.path, table.changes)
        )
        if not table.key or len(table.changes) == 1:
            return changes_df
        latest_first_window = Window.partitionBy(*table.key).orderBy(F.desc("_order"))
        ranked_df = changes_df.withColumn(
            "_age", F.row_number().over(latest_first_window)
        )
        return ranked_df.filter(F.col("_age") == 1).drop("_age")


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after commit.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, folder: Folder, version: int) -> None:
        super().__init__(spark, folder, version)
        self.scratch = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result that stays readable until the transaction ends."""
        path = self.scratch.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def stage_by(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Stage ``rows`` partitioned by ``partition_column`` to enable partition pruning."""
        path = self.scratch.path(uuid.uuid4().hex)
        rows.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def together(self, *writes: Callable[[], object]) -> list:
        """Run writes to different tables concurrently."""
        return run_in_parallel(self.spark, writes)

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table."""
        self._tables[name] = StoredTable(schema.jsonValue())

    def keep_copy(self, name: str, clone_name: str) -> None:
        """Shallow-clone a table's current state as ``clone_name``, sharing its data files."""
        self._tables[clone_name] = deepcopy(self._tables[name])

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Replace a table's contents with ``rows``."""
        folder = self._new_folder(name)
        writer = rows.write.options(**(options or {})).partitionBy(*partition_by)
        writer.parquet(self._folder.path(folder))
        self._tables[name] = StoredTable(rows.schema.jsonValue(), folder)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        self.together(
            *(partial(self.replace, name, rows) for name, rows in tables.items())
        )

    def sift(
        self, name: str, rows: DataFrame, condition: Column, schema: StructType
    ) -> DataFrame:
        """Replace a table with the rows that satisfy ``condition`` and return the rejected rows.

        Both partitions are written in one pass, so ``rows`` is computed only once.
        """
        folder = self._new_folder(name)
        rows.withColumn("kept", condition).write.partitionBy("kept").parquet(
            self._folder.path(folder)
        )
        base = (
            f"{folder}/kept=true"
            if self._folder.exists(f"{folder}/kept=true")
            else None
        )
        self._tables[name] = StoredTable(schema.jsonValue(), base)
        partitioned_schema = StructType([*rows.schema]).add("kept", "boolean")
        return (
            self.spark.read.schema(partitioned_schema)
            .parquet(self._folder.path(folder))
            .filter("NOT kept")
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._add_change(name, rows, [], F.lit(False))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        remove: Column | None = None,
    ) -> None:
        """Insert or update one row per key, or delete the key where ``remove`` is true.

        Only the given rows are written, so cost scales with the change rather than the table size.
        """
        removed = F.lit(False) if remove is None else remove.eqNullSafe(True)
        self._add_change(name, rows, key, removed)

    def commit(self) -> None:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest_json = json.dumps({"tables": tables, "marks": self.marks})
        self._folder.publish_text(_commit_file(self.version + 1), manifest_json)
        log.info("committed version %d of %s", self.version + 1, self._folder.root)
        for name, folders in self.folders().items():
            log.info(
                "%s is now in %s", name, ", changed by ".join(folders) or "no folder"
            )

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def _write_changes(self, name: str, changes_df: DataFrame) -> str:
        folder = self._new_folder(name)
        changes_df.write.parquet(self._folder.path(folder))
        return folder

    def _add_change(
        self, name: str, rows: DataFrame, key: Sequence[str], removed: Column
    ) -> None:
        table = self._tables.setdefault(name, StoredTable(rows.schema.jsonValue()))
        stored_schema = StructType.fromJson(table.schema)
        changes_df = rows.select(
            *(
                F.col(column.name).cast(column.dataType.simpleString())
                for column in stored_schema
            ),
            removed.alias("_removed"),
            F.lit(len(table.changes)).alias("_order"),
        )
        if table.base is None:
            self.replace(
                name, changes_df.filter(~F.col("_removed")).select(*stored_schema.names)
            )
            return
        table.key = list(key) or table.key
        table.changes.append(self._write_changes(name, changes_df))
        if len(table.changes) > MAX_CHANGE_FOLDERS:
            self._fold_changes(name)

    def _fold_changes(self, name: str) -> None:
        """Compact changes into one directory, or into the base once they reach half its size."""
        table = self._tables[name]
        if 2 * sum(map(self._folder.size, table.changes)) >= self._folder.size(
            table.base
        ):
            self.replace(name, self.read(name))
        else:
            compacted_df = self._latest_changes(table).withColumn("_order", F.lit(0))
            table.changes = [self._write_changes(name, compacted_df)]


class Store:
    """A transactional table store at ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self.root = self._folder.root

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        return Snapshot(
            self.spark, self._folder, self._newest() if version is None else version
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all writes made in the block. Commit nothing if the block raises."""
        transaction = Transaction(self.spark, self._folder, self._newest())
        try:
            yield transaction
            transaction.commit()
        finally:
            transaction.scratch.remove()

    def _newest(self) -> int:
        """Find the latest committed version by exponential search.

        Versions are contiguous, so there is no need to list the full commit history.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def _commit_file(version: int) -> str:
    return f"_commits/{version:06d}.json"
