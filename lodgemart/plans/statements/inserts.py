"""Apply atomic multi-row insert statements to any table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.model import (
    ACCOUNTS,
    ADMIN,
    BOOKING,
    ID,
    LISTING,
    NORMALISED,
    STATEMENT_FEED,
    Field,
    Table,
)
from lodgemart.operators.claims import find_rejected_claimants
from lodgemart.operators.joins import (
    flag_matches,
    lookup_join,
    null_safe_lookup_join,
    filter_by_batch_keys,
    union_all,
)
from lodgemart.operators.rules import (
    find_foreign_key_violations,
    filter_referenced_parents,
    row_key,
    with_violations,
)
from lodgemart.plans.feed.lines import rejection_details, is_operation, rejection_reason
from lodgemart.plans.feed.standing import (
    get_effective_keys,
    store_marks,
    store_standing_rows,
)
from lodgemart.plans.loading.exchange import checksum_expression
from lodgemart.plans.loading.marketplace import (
    ROW_JSON_OPTIONS,
    group_by_dependency_level,
)
from lodgemart.plans.statements.lines import read_insert_lines, parse_inserts
from lodgemart.sources.store import Store, Transaction
from lodgemart.sources.tables import Source, Tables, open_tables

LEDGER = "insert_outcomes"
REFUSED = "refused_inserts"
UNMARKED = "listings_before_inserts"
LEDGER_COLUMNS = """line_seq bigint, statement_id bigint, table_name string, outcome string,
    row_sum decimal(38,6), row_key string"""
LINE_KEY = STATEMENT_FEED.key
PARENT_TABLES = {
    field.parent for table in NORMALISED.values() for field in table.references
}


def apply_insert_statements(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Apply each insert statement in the feed atomically to any of the twelve tables.

    Parent tables are processed first, and each table's statements in ``statement_id`` order.
    Lines are parsed and defaults applied before validation. Returns each line's ``outcome`` and,
    if inserted, its row checksum. Rejected lines are written to ``refused_inserts`` without
    passwords, and inserting a Confirmed booking marks its listing as Booked.

    A new store is initialized from the source tables. A rerun re-evaluates the whole feed,
    including late-arriving lines, and writes only the delta, so the feed must retain earlier lines.
    """
    tables = open_tables(spark, source)
    outcomes_by_table = {}
    with Store(spark, out).transaction() as change:
        _initialize_store(change, tables)
        # Parsing does not depend on stored rows, so it need not wait for parent tables.
        staged_tables = _stage_inserts_by_table(change, tables)
        parse_tasks = {
            name: partial(_read_parsed_inserts, change, staged_tables, t)
            for name, t in NORMALISED.items()
        }
        typed = dict(zip(parse_tasks, change.together(*parse_tasks.values())))
        key_lookup_tasks = [
            partial(_get_referenced_keys, change, NORMALISED[name], typed)
            for name in PARENT_TABLES
        ]
        keys = dict(zip(PARENT_TABLES, change.together(*key_lookup_tasks)))
        for level in group_by_dependency_level(NORMALISED):
            insert_tasks = [
                partial(_apply_inserts, change, t, typed[t.name], keys) for t in level
            ]
            outcomes_by_table.update(zip(level, change.together(*insert_tasks)))
        new_listings = (
            outcomes_by_table[LISTING].filter("stands").select(*LISTING.columns)
        )
        original_listings = change.read(UNMARKED).join(
            new_listings, LISTING.key, "left_anti"
        )
        bookings = outcomes_by_table[BOOKING]
        store_marks(
            change,
            bookings,
            bookings.filter("stands"),
            original_listings.union(new_listings),
        )

        ledger_records = union_all(
            _build_ledger_records(lines, table)
            for table, lines in outcomes_by_table.items()
        )
        ledger_updates = change.stage(
            ledger_records.join(
                change.read(LEDGER), [*LINE_KEY, "outcome"], "left_anti"
            )
        )
        change.together(
            partial(change.upsert, LEDGER, ledger_updates, LINE_KEY),
            partial(
                change.upsert,
                REFUSED,
                ledger_updates.drop("row_sum"),
                LINE_KEY,
                _is_inserted(),
            ),
        )
    return change.read(LEDGER).drop("row_key")


def _is_inserted() -> Column:
    return F.col("outcome") == "inserted"


def _initialize_store(change: Transaction, tables: Tables) -> None:
    """Create the twelve tables and the ledger, or on a rerun verify that the feed is complete."""
    if LEDGER in change:
        feed_keys = tables[STATEMENT_FEED.name].select(*LINE_KEY).distinct()
        if (
            missing_line := change.read(LEDGER)
            .join(feed_keys, LINE_KEY, "left_anti")
            .first()
        ):
            raise ValueError(
                f"the feed no longer holds line {missing_line.line_seq}, which was applied"
            )
        return
    seed_tables = {
        name: tables.as_declared(name) for name in NORMALISED if name not in change
    }
    if ADMIN.name in seed_tables:
        account_source = change.tables() if ACCOUNTS.name in change else tables
        seed_tables |= {
            t.name: account_source.once(t.name, *t.columns) for t in (ACCOUNTS, ADMIN)
        }
    change.replace_all(seed_tables)
    change.keep_copy(LISTING.name, UNMARKED)
    change.declare(LEDGER, StructType.fromDDL(LEDGER_COLUMNS))


def _stage_inserts_by_table(change: Transaction, tables: Tables) -> Tables:
    """Scan the feed once and stage its inserts partitioned by table, for partition pruning."""
    is_insert = is_operation("insert") & F.col("table_name").isin(*NORMALISED)
    inserts = tables[STATEMENT_FEED.name].filter(is_insert)
    return tables.replace(statement_feed=change.stage_by(inserts, "table_name"))


def _read_parsed_inserts(
    change: Transaction, tables: Tables, table: Table
) -> DataFrame:
    """Stage a table's parsed insert lines so they are read and deduplicated only once."""
    return change.stage(parse_inserts(read_insert_lines(tables, table), table))


def _get_referenced_keys(
    change: Transaction, parent: Table, typed: dict[str, DataFrame]
) -> DataFrame:
    """Return the stored keys of ``parent`` that any line uses as a primary or foreign key."""
    key_dfs = [typed[parent.name].select(*parent.key)]
    for name, table in NORMALISED.items():
        key_dfs += [
            typed[name].select(f.name)
            for f in table.references
            if f.parent == parent.name
        ]
    referencing_table = Table("mentions", (Field("id", ID, parent=parent.name),))
    ids = union_all(df.toDF(*referencing_table.columns) for df in key_dfs)
    return change.stage(
        filter_referenced_parents(ids, referencing_table, change.tables()).keys(
            parent.name
        )
    )


def _apply_inserts(
    change: Transaction, table: Table, lines: DataFrame, keys: dict[str, DataFrame]
) -> DataFrame:
    """Validate a table's parsed lines, update the stored table and return the line outcomes.

    ``keys`` maps each parent table to its referenced keys. This table's entry is updated in place.
    """
    parents = Tables.of(
        {f.parent: keys[f.parent] for f in table.references}, with_copies=()
    )
    fk_violations = find_foreign_key_violations(lines, table, parents, LINE_KEY)
    checked_lines = with_violations(lines, table, fk_violations)
    validated_lines = change.stage(
        checked_lines.select(
            "*", rejection_reason().alias("failure"), rejection_details()
        )
    )
    previous_inserts = change.read(LEDGER).filter(
        _is_inserted() & (F.col("table_name") == table.name)
    )
    conflicts = _find_unique_conflicts(
        change,
        _get_requested_unique_values(
            change, table, validated_lines, previous_inserts, keys
        ),
        validated_lines,
    )

    failed_statements = (
        conflicts.select("statement_id")
        .union(_get_failed_statement_ids(validated_lines))
        .distinct()
    )
    flagged_lines = validated_lines.join(
        conflicts.drop("statement_id"), LINE_KEY, "left"
    )
    flagged_lines = flag_matches(flagged_lines, failed_statements, "failed")
    outcome_expr = (
        "coalesce(failure, conflict, if(failed, 'rolled_back', 'inserted')) AS outcome"
    )
    outcomes = flag_matches(flagged_lines, previous_inserts.select(*LINE_KEY), "stood")
    outcomes = change.stage(
        outcomes.selectExpr("*", outcome_expr, "NOT failed AS stands")
    )
    store_standing_rows(change, table, outcomes)
    if table.name in keys:
        keys[table.name] = change.stage(
            get_effective_keys(keys[table.name], table, outcomes)
        )
    return outcomes


def _get_failed_statement_ids(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter("failure IS NOT NULL").select("statement_id")


def _get_requested_unique_values(
    change: Transaction,
    table: Table,
    validated_lines: DataFrame,
    previous_inserts: DataFrame,
    keys: dict[str, DataFrame],
) -> DataFrame:
    """Return each valid line's key and unique values as ``item``, flagged ``held`` if stored.

    Rows from ``previous_inserts`` do not count as stored, because their lines are re-evaluated.
    """
    valid_lines = validated_lines.filter("failure IS NULL")
    claim_dfs = []
    for columns in (table.key, *([column] for column in table.unique_columns)):
        unique_value = F.concat_ws(":", F.lit(columns[0]), *columns).alias("item")
        non_null_lines = valid_lines.dropna(subset=columns)
        if columns == table.key and table.name in keys:
            stored_rows = keys[table.name]
        else:
            stored_rows = filter_by_batch_keys(
                change.read(table.name).dropna(subset=columns), non_null_lines, *columns
            )
        existing_values = stored_rows.select(unique_value, row_key(table)).join(
            previous_inserts, "row_key", "left_anti"
        )
        existing_values = (
            existing_values.select("item").distinct().withColumn("held", F.lit(True))
        )
        requested_values = non_null_lines.select(
            *LINE_KEY, "statement_id", unique_value
        )
        claim_dfs.append(
            null_safe_lookup_join(requested_values, existing_values, "item", "left")
        )
    return change.stage(union_all(claim_dfs))


def _find_unique_conflicts(
    change: Transaction, claims: DataFrame, validated_lines: DataFrame
) -> DataFrame:
    """Return otherwise valid lines that violate a primary key or unique constraint.

    ``conflict`` is 'taken' if a stored row or an earlier accepted statement has the value, and
    otherwise 'doubled' if the value is duplicated within the statement.
    """
    duplicate_claims = change.stage(_find_duplicates_within_statement(claims))
    failures = union_all(
        [
            _get_failed_statement_ids(validated_lines),
            claims.filter("held"),
            duplicate_claims,
        ]
    )
    failed_statements = failures.select("statement_id").distinct()
    candidate_claims = change.stage(
        lookup_join(claims, failed_statements, "statement_id", "left_anti")
    )
    rejected_statements = find_rejected_claimants(
        candidate_claims, claimant="statement_id", item="item"
    )
    accepted_claims = lookup_join(
        candidate_claims, rejected_statements, "statement_id", "left_anti"
    )
    claims_with_owner = null_safe_lookup_join(
        claims,
        accepted_claims.selectExpr("item", "statement_id AS owner"),
        "item",
        "left",
    )
    line_columns = [*LINE_KEY, "statement_id"]
    conflicting_lines = change.stage(
        claims_with_owner.filter("held OR owner < statement_id")
        .select(*line_columns)
        .distinct()
    )
    duplicate_lines = (
        _find_duplicates_within_statement(
            duplicate_claims.join(conflicting_lines, LINE_KEY, "left_anti")
        )
        .select(*line_columns)
        .distinct()
    )
    return conflicting_lines.withColumn("conflict", F.lit("taken")).union(
        duplicate_lines.selectExpr("*", "'doubled'")
    )


def _find_duplicates_within_statement(claims: DataFrame) -> DataFrame:
    duplicate_values = (
        claims.groupBy("statement_id", "item").count().filter("count > 1")
    )
    return null_safe_lookup_join(
        claims, duplicate_values, ["statement_id", "item"], "left_semi"
    )


def _build_ledger_records(outcomes: DataFrame, table: Table) -> DataFrame:
    """Build a ledger record per line. Omit payloads that may contain secrets, even if truncated."""
    checksum_terms = (
        f"coalesce({checksum_expression(field)}, 0)::decimal(30,6)"
        for field in table.fields
    )
    has_secret = table.public_columns != table.columns
    return outcomes.select(
        *LINE_KEY,
        "statement_id",
        "table_name",
        "outcome",
        F.expr(
            f"if(stands, {' + '.join(checksum_terms)}, NULL)::decimal(38,6) AS row_sum"
        ),
        row_key(table),
        "details",
        F.to_json(F.struct(*table.public_columns), ROW_JSON_OPTIONS).alias("row"),
        F.expr("string(NULL) AS payload" if has_secret else "payload"),
    )
