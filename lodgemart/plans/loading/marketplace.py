"""Full load: validate the landed tables and write a store that satisfies every declared constraint."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.calendar import AS_OF
from lodgemart.model import ADMIN, BOOKING, LISTING, RELATIONS, Table
from lodgemart.operators.availability import BOOKED, get_confirmed_listing_ids
from lodgemart.operators.joins import (
    flag_matches,
    null_safe_lookup_join,
    filter_by_batch_keys,
    union_all,
)
from lodgemart.operators.rules import (
    ROW_VIOLATION_TYPES,
    ViolationType,
    build_violation_records,
    has_violation,
    find_foreign_key_violations,
    get_row_violations,
    row_key,
    find_unique_violations,
    with_violations,
)
from lodgemart.operators.tallies import summary, row_count_metric, tally
from lodgemart.plans.reports.publish import run_reports
from lodgemart.plans.reports.read_model import active_listings_with_ratings
from lodgemart.sources.scratch import new_scratch_path
from lodgemart.sources.store import Snapshot, Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

REJECTION_REASONS = ("broken", "orphaned", "clashing")
LOAD_METRICS = ("rows_read", "repeats", *REJECTION_REASONS, "loaded", "marked_booked")
ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def load_marketplace(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Validate and load the landed tables into a store, and return reconciliation counts per table.

    A row is *broken* if it violates a row-level constraint, else *orphaned* if one of its parents
    was not loaded, else *clashing* if a valid row with a lower key has the same unique value.
    Rejected rows go to the ``quarantine`` table. Listings with a loaded Confirmed booking are marked
    Booked, and the ``active_listings_with_ratings`` view is pointed at the store.
    """
    return load_store(open_tables(spark, source), Store(spark, out)).read(
        "load_account"
    )


def load_and_report(
    spark: SparkSession, source: Source, out: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Load the tables into ``<out>/store``, then publish the reports on it to ``<out>/reports``.

    The reports read the snapshot committed by this load, so they never see a partially loaded
    store. Returns each report's row count and control total.
    """
    out = out or new_scratch_path(spark, "marketplace")
    snapshot = load_store(open_tables(spark, source), Store(spark, f"{out}/store"))
    return run_reports(spark, snapshot.tables(), f"{out}/reports", as_of)


def load_store(landed: Tables, store: Store) -> Snapshot:
    """Overwrite the store's tables, ``quarantine`` and ``load_account`` in a single commit.

    Each table's foreign keys are checked against the parents just written, and its valid and
    rejected rows are written and counted in one pass. Listings are written last because their Booked
    status depends on the loaded bookings. Until then, they are staged with their validation results.
    """
    with store.transaction() as txn:
        if landed.admin_table or ADMIN.name in txn:
            landed = landed.replace(admin=landed[ADMIN.name])
            txn.declare(ADMIN.name, ADMIN.schema)
        context = _LoadContext(txn, landed)
        root_level, *child_levels = group_by_dependency_level(landed.declared)
        # Duplicate values in unique columns do not depend on parent tables, so find them up front.
        unique_checks = [
            partial(context.find_sharers, table)
            for tables in child_levels
            for table in tables
        ]
        txn.together(
            *(partial(context.write, table) for table in root_level),
            *unique_checks,
            context.count_landed,
        )
        child_levels[-1].append(LISTING)
        for level in child_levels:
            context.find_orphans(level)
            txn.together(*(partial(context.write, table) for table in level))
        txn.together(
            lambda: txn.replace("quarantine", context.quarantine()),
            lambda: txn.replace("load_account", context.account()),
        )
    active_listings_with_ratings(store.spark, txn.tables())
    return txn


@dataclass
class _LoadContext:
    """State shared between the per-table steps of one load."""

    change: Transaction
    landed: Tables
    judged_listings: DataFrame | None = None
    lost: dict[Table, list[DataFrame]] = field(default_factory=dict)
    sharing: dict[Table, dict[str, DataFrame]] = field(default_factory=dict)
    refused: dict[Table, DataFrame] = field(default_factory=dict)
    rows_read: dict[str, int] = field(default_factory=dict)
    fates: dict[str, dict[str, int]] = field(default_factory=dict)

    def count_landed(self) -> None:
        """Count input rows for tables that may have duplicates. Other tables are counted on write."""
        log_names = self.landed.with_copies.intersection(self.landed.declared)
        if log_dfs := {name: self.landed[name].select() for name in log_names}:
            self.rows_read = dict(
                tally(log_dfs, "table_name", rows=row_count_metric()).collect()
            )

    def find_sharers(self, table: Table) -> dict[str, DataFrame]:
        if table not in self.sharing:
            candidate_dfs = _find_unique_conflict_candidates(
                self.landed[table.name], table
            )
            self.sharing[table] = {
                name: self.change.stage(df) for name, df in candidate_dfs.items()
            }
        return self.sharing[table]

    def find_orphans(self, level: list[Table]) -> None:
        """Find orphaned rows for several tables in one plan, so a shared parent is read only once."""
        tables = [table for table in level if table not in self.lost]
        parents = self.parents()
        # Rebalance so each join keeps its own small tasks while its few rows compact into few files.
        violation_dfs = [
            df.hint("rebalance", *table.key).withColumn("table_name", F.lit(table.name))
            for table in tables
            for df in find_foreign_key_violations(
                self.landed[table.name], table, parents
            )
        ]
        orphans_df = self.change.stage(union_all(violation_dfs))
        for table in tables:
            table_orphans_df = orphans_df.filter(F.col("table_name") == table.name)
            self.lost[table] = [table_orphans_df.select(*table.key, "faults")]

    def parents(self) -> Tables:
        written_tables = self.change.tables()
        if self.judged_listings is None:
            return written_tables
        return written_tables.replace(
            listing=self.judged_listings.filter(F.isnull("verdict"))
        )

    def judged(self, table: Table) -> DataFrame:
        candidate_dfs = self.find_sharers(table)
        orphan_dfs = self.lost.get(table)
        return validate_rows(
            self.landed, table, self.parents(), sharing=candidate_dfs, lost=orphan_dfs
        )

    def write(self, table: Table) -> None:
        txn = self.change
        if table is LISTING and self.judged_listings is None:
            self.judged_listings = txn.stage(self.judged(table))
            return
        if table is LISTING:
            df = _with_booked_status(self.judged_listings, txn.read(BOOKING.name))
        else:
            df = self.judged(table)
        # Observe metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        df = df.observe(
            observation,
            *(
                F.expr(f"count_if(verdict = '{reason}') AS {reason}")
                for reason in REJECTION_REASONS
            ),
            F.expr("count_if(verdict IS NULL) AS loaded"),
            F.count_if("marked" if table is LISTING else F.lit(False)).alias(
                "marked_booked"
            ),
        ).drop("marked")
        self.refused[table] = txn.sift(
            table.name, df, F.isnull("verdict"), table.schema
        )
        self.fates[table.name] = observation.get

    def quarantine(self) -> DataFrame:
        return union_all(
            build_quarantine_records(df, table) for table, df in self.refused.items()
        )

    def account(self) -> DataFrame:
        """Return per-table counts of rows read, rows by outcome and listings marked Booked."""

        def build_summary_row(name: str) -> dict[str, object]:
            metrics = self.fates[name]
            rows_validated = sum(
                metrics[outcome] for outcome in (*REJECTION_REASONS, "loaded")
            )
            rows_read = self.rows_read.get(name, rows_validated)
            return dict(
                metrics,
                table_name=name,
                rows_read=rows_read,
                repeats=rows_read - rows_validated,
            )

        schema = ", ".join(
            ["table_name string", *(f"{name} bigint" for name in LOAD_METRICS)]
        )
        return summary(
            self.change.spark, map(build_summary_row, self.landed.declared), schema
        )


def _with_booked_status(listings_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
    """Set valid listings with a Confirmed booking to Booked, leaving rejected listings unchanged.

    The ``marked`` column flags the rows whose status changed.
    """
    is_newly_booked = F.expr(
        f"confirmed AND verdict IS NULL AND NOT availability_status <=> '{BOOKED}'"
    )
    return (
        flag_matches(listings_df, get_confirmed_listing_ids(bookings_df), "confirmed")
        .withColumn("marked", is_newly_booked)
        .withColumn(
            "availability_status",
            F.expr(f"if(marked, '{BOOKED}', availability_status)"),
        )
        .drop("confirmed")
    )


def group_by_dependency_level(tables: Mapping[str, Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, each depending only on earlier groups."""
    parents = {name: [f.parent for f in t.references] for name, t in RELATIONS.items()}
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [tables[name] for name in ready if name in tables]
        sorter.done(*ready)


def validate_rows(
    incoming: Tables,
    table: Table,
    parents: Tables,
    stored_df: DataFrame | None = None,
    sharing: Mapping[str, DataFrame] | None = None,
    lost: list[DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate and validate a table, adding ``faults`` and a ``verdict`` (null for valid rows).

    Checks read only the columns they need, so full rows are shuffled only once. A unique conflict
    is won by the row in ``stored_df``, or else by the valid row with the lowest key. Secret columns
    of rejected rows are nulled here, before anything is written. Unique conflict candidates
    (``sharing``) and foreign key violations (``lost``) are computed unless provided.
    """
    df = incoming[table.name]
    lost = lost or find_foreign_key_violations(df, table, parents)
    sharing = sharing or _find_unique_conflict_candidates(df, table)
    conflict_dfs = [
        _find_unique_conflicts(df, table, candidates_df, lost, stored_df)
        for candidates_df in sharing.values()
    ]
    validated_df = with_violations(
        incoming.by_key(table.name, *table.columns), table, lost + conflict_dfs
    )
    rejection_reason = (
        F.when(has_violation(*ROW_VIOLATION_TYPES), "broken")
        .when(has_violation(ViolationType.ORPHAN), "orphaned")
        .when(has_violation(ViolationType.CLASHING), "clashing")
    )
    redacted_columns = {
        f.name: F.expr(f"if(faults = '', {f.name}, NULL)")
        for f in table.fields
        if f.secret
    }
    return validated_df.withColumns({**redacted_columns, "verdict": rejection_reason})


def _find_unique_conflict_candidates(
    df: DataFrame, table: Table
) -> dict[str, DataFrame]:
    """Return, per unique column, the key and value of rows that share a value and pass row checks."""
    passes_row_checks = get_row_violations(table) == ""
    return {
        column: find_unique_violations(df, table, column)
        .filter(passes_row_checks)
        .select(*table.key, column)
        for column in table.unique_columns
    }


def _find_unique_conflicts(
    df: DataFrame,
    table: Table,
    candidates_df: DataFrame,
    lost: list[DataFrame],
    stored_df: DataFrame | None,
) -> DataFrame:
    """Find otherwise valid rows whose unique value is stored or used by a valid row with a lower key."""
    key, column = candidates_df.columns
    if stored_df is not None:
        stored_values_df = filter_by_batch_keys(
            stored_df.select(column).dropna(), df, column
        )
        matched_df = null_safe_lookup_join(
            df.filter(get_row_violations(table) == ""),
            stored_values_df,
            column,
            "left_semi",
        )
        # Stored values are added with a null key, which prevents any new row from winning them.
        candidates_df = union_all(
            [candidates_df, matched_df.select(key, column), stored_values_df]
        )
    if lost:
        candidates_df = candidates_df.join(union_all(lost), key, "left_anti")
    winning_key = F.expr(f"if(count({key}) = count(*), min({key}), NULL) AS holder")
    with_winner_df = null_safe_lookup_join(
        candidates_df, candidates_df.groupBy(column).agg(winning_key), column
    )
    return build_violation_records(
        with_winner_df.filter(f"NOT {key} <=> holder"),
        [key],
        ViolationType.CLASHING,
        column,
    )


def build_quarantine_records(rejected_df: DataFrame, table: Table) -> DataFrame:
    """Convert rejected rows to the common quarantine schema, excluding secret columns."""
    return rejected_df.select(
        F.lit(table.name).alias("table_name"),
        row_key(table),
        "verdict",
        F.split("faults", ",").alias("reasons"),
        F.to_json(F.struct(*table.public_columns), ROW_JSON_OPTIONS).alias("row"),
    )
