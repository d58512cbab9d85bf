"""Read the marketplace tables as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.model import (
    ADMIN,
    ADMIN_COLUMNS,
    LOG_TABLE_NAMES,
    NORMALISED,
    TABLES,
    USERS,
    get_table_definition,
)
from lodgemart.session import run_in_parallel
from lodgemart.sources.csv import read_csv
from lodgemart.sources.files import Folder

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, each committed separately.
    "maxBytesPerTrigger": 128 * 2**30,
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    "maxFileAge": "36500d",
}


class SchemaMismatch(ValueError):
    """Raised when an input's columns or types differ from its declared schema."""


class Tables:
    """A collection of marketplace tables, each loaded lazily on first access.

    ``with_copies`` lists the tables that may contain duplicate rows, such as landed logs. Tables
    in a loaded store have no duplicates, so jobs that read them skip the deduplication shuffle.

    With ``admin_table``, admins are validated, loaded and updated as a separate table. In either
    case, jobs can read both ``admin`` and ``users`` with its two admin columns.
    ``declared`` holds the definitions of the physical tables.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        with_copies: Iterable[str] = LOG_TABLE_NAMES,
        admin_table: bool = False,
    ) -> None:
        self.with_copies = frozenset(with_copies)
        self.admin_table = admin_table
        self.declared = NORMALISED if admin_table else TABLES
        self._read = read_table
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls,
        dataframes: Mapping[str, DataFrame],
        with_copies: Iterable[str] = LOG_TABLE_NAMES,
    ) -> Tables:
        """Wrap existing DataFrames read from a catalog or any other source."""
        return cls(dataframes.__getitem__, with_copies, ADMIN.name in dataframes)

    @classmethod
    def empty(cls, spark: SparkSession) -> Tables:
        """Create a collection in which every marketplace table is empty."""
        return cls(
            lambda name: empty_dataframe(spark, get_table_definition(name).schema),
            with_copies=(),
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table without deduplicating it."""
        if name not in self._frames:
            self._frames[name] = self._open(name)
        return self._frames[name]

    def _open(self, name: str) -> DataFrame:
        if name == ADMIN.name and not self.admin_table:
            admins = self["users"].filter(F.col("admin_role").isNotNull())
            return admins.select(
                "user_id", F.col("admin_role").alias("role"), "access_level"
            )
        if name == USERS.name and self.admin_table:
            return with_admins(self._read(name), self[ADMIN.name])
        return self._read(name)

    def once(self, name: str, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the key and ``columns`` (all by default) of matching rows, deduplicated.

        Filtering and projection run first to minimize shuffled data. The shuffle is not prone to
        skew, because it hashes the key and duplicates are combined map-side.
        """
        df = self._selected(name, columns, where)
        return df.distinct() if name in self.with_copies else df

    def by_key(
        self, name: str, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Like ``once``, but deduplicate by key so a subsequent join on it reuses the shuffle."""
        df = self._selected(name, columns, where)
        return (
            df.dropDuplicates(get_table_definition(name).key)
            if name in self.with_copies
            else df
        )

    def as_declared(self, name: str, where: Column | None = None) -> DataFrame:
        """Like ``once``, but select only the columns in the table's stored schema."""
        return self.once(name, *self.declared.get(name, ADMIN).columns, where=where)

    def _selected(
        self, name: str, columns: Sequence[str], where: Column | None
    ) -> DataFrame:
        df = self[name] if where is None else self[name].filter(where)
        return (
            df.select(*dict.fromkeys([*get_table_definition(name).key, *columns]))
            if columns
            else df
        )

    def keys(self, name: str, alias: str | None = None) -> DataFrame:
        """Return a table's distinct keys, optionally aliased to match a foreign key column."""
        keys = self.once(name, *get_table_definition(name).key)
        return keys.toDF(alias) if alias else keys

    def replace(self, distinct: bool = False, **overrides: DataFrame) -> Tables:
        """Return a copy with ``overrides`` applied. ``distinct`` marks them as duplicate-free."""
        with_copies = self.with_copies.difference(overrides if distinct else ())

        def read_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self[name]

        return Tables(
            read_table, with_copies, self.admin_table or ADMIN.name in overrides
        )


# A job's input: a directory of landed Parquet tables, or an existing Tables instance.
Source = str | Tables


def load_tables(
    spark: SparkSession, root: str, fmt: str = "parquet", admin_table: bool = False
) -> Tables:
    """Load tables from ``<root>/<table>.<fmt>`` files or directories in Parquet, ORC, JSON or CSV.

    With ``admin_table``, admins are read from a separate table, as in a normalised database,
    instead of from two columns of ``users``.
    """

    def read_table(name: str) -> DataFrame:
        table = tables.declared.get(name) or get_table_definition(name)
        path = f"{root}/{name}.{fmt}"
        if fmt == "csv":
            return read_csv(spark, path, table.schema)
        return spark.read.load(path, format=fmt, schema=table.schema, mode="FAILFAST")

    tables = Tables(read_table, admin_table=admin_table)
    return tables


def with_admins(users: DataFrame, admins: DataFrame) -> DataFrame:
    """Replace the admin columns of ``users`` with values from ``admins``.

    A null role becomes an empty string so the user still counts as an admin. Duplicate admin rows
    do not produce duplicate users.
    """
    roles = admins.groupBy("user_id").agg(
        F.expr("coalesce(max(role), '') AS admin_role"),
        F.max("access_level").alias("access_level"),
    )
    return users.drop(*ADMIN_COLUMNS).join(roles, "user_id", "left")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` argument to a ``Tables`` instance."""
    return source if isinstance(source, Tables) else load_tables(spark, source)


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table as a stream of its existing and newly arriving Parquet files."""
    folder = Folder(spark, root)
    entry = f"{name}.parquet"
    # The file source requires a directory or glob, so match a single file with a glob pattern.
    path = folder.path(f"{{{entry}}}" if folder.is_file(entry) else entry)
    reader = spark.readStream.schema(get_table_definition(name).schema)
    return reader.options(**FILE_STREAM_OPTIONS).parquet(path)


def verify_schemas(
    spark: SparkSession, source: Source, table_names: Iterable[str]
) -> None:
    """Raise ``SchemaMismatch`` unless each input has exactly its declared columns and types.

    Reading with the declared schema would silently fill a missing column with nulls.
    """

    def find_mismatches(name: str) -> list[str]:
        is_open = isinstance(source, Tables)
        df = source[name] if is_open else spark.read.parquet(f"{source}/{name}.parquet")
        actual_types = dict(df.dtypes)
        expected_types = {
            field.name: field.type.simpleString()
            for field in get_table_definition(name).fields
        }
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')},"
            f" declared as {expected_types.get(column, 'absent')}"
            for column in {**expected_types, **actual_types}
            if actual_types.get(column) != expected_types.get(column)
        ]

    mismatches_per_table = run_in_parallel(
        spark, [partial(find_mismatches, name) for name in table_names]
    )
    if any(mismatches_per_table):
        raise SchemaMismatch(
            "; ".join(
                mismatch
                for mismatches in mismatches_per_table
                for mismatch in mismatches
            )
        )
