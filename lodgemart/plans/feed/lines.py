"""Parse raw feed lines into typed booking fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.parsing import parse_text, json_object
from lodgemart.model import BOOKING_FEED, PAYLOAD_FIELDS, Field
from lodgemart.operators.conform import get_field_default
from lodgemart.operators.rules import ROW_VIOLATION_TYPES, ViolationType, has_violation
from lodgemart.sources.scratch import checkpointed
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, open_tables

PAYLOAD_COLUMNS = [field.name for field in PAYLOAD_FIELDS]


def is_operation(*operations: str) -> Column:
    """Check whether the line's operation exactly matches one of ``operations``."""
    return F.col("operation").isin(*operations)


def has_payload_field(name: str) -> Column:
    """Check whether a parsed line's payload contains the field, even if its value is null."""
    return F.map_contains_key("fields", name)


def parse_payloads(
    lines: DataFrame, fields: Sequence[Field] = PAYLOAD_FIELDS
) -> DataFrame:
    """Add each payload's ``fields`` as typed columns, null where omitted, null or not castable.

    Also adds ``malformed``; ``bad_fields``, a comma-separated list of fields that failed to cast;
    and ``fields``, the payload as a map of strings.
    """
    # Filters cannot be pushed below a generator, so no later filter parses the payload again.
    parsed = lines.withColumn(
        "fields", F.explode(F.array(json_object(F.col("payload"))))
    )
    typed = parsed.withColumns(
        {
            field.name: parse_text(F.col("fields")[field.name], field.type)
            for field in fields
        }
    )
    cast_failures = ", ".join(
        f"if(fields['{name}'] IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in (field.name for field in fields)
    )
    return typed.selectExpr(
        "*",
        "fields IS NULL AS malformed",
        f"if(fields IS NULL, NULL, concat_ws(',', {cast_failures or 'NULL'})) AS bad_fields",
    )


def with_defaults(
    typed: DataFrame, fields: Sequence[Field] = PAYLOAD_FIELDS
) -> DataFrame:
    """Apply defaults to fields an insert omits, using ``sent_at`` as the current timestamp."""
    filled = {
        field.name: F.when(
            is_operation("insert") & ~has_payload_field(field.name),
            get_field_default(field, F.col("sent_at")),
        ).otherwise(F.col(field.name))
        for field in fields
        if field.default is not None
    }
    return typed.withColumns(filled)


def parse_failure_reason() -> Column:
    """Return 'malformed' or 'ill_typed' for a line that failed parsing, otherwise null."""
    return F.when(F.col("malformed"), "malformed").when(
        F.col("bad_fields") != "", "ill_typed"
    )


def rejection_reason() -> Column:
    """Return a parsed line's first rejection reason, or null. Requires the ``faults`` column."""
    return (
        parse_failure_reason()
        .when(has_violation(ViolationType.NULL_KEY, ViolationType.MISSING), "missing")
        .when(has_violation(*ROW_VIOLATION_TYPES), "bad_value")
        .when(has_violation(ViolationType.ORPHAN), "orphan")
    )


def rejection_details() -> Column:
    """Return the fields or rules that caused the ``rejection_reason``."""
    return F.expr("nullif(if(bad_fields = '', faults, bad_fields), '') AS details")


def quarantined(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw feed columns, ``reason`` and ``details``."""
    return lines.filter(F.isnotnull("reason")).select(
        *BOOKING_FEED.columns, "reason", "details"
    )


def conform_types(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Cast insert and update payloads to the booking schema and report the fields that fail.

    No defaults or validation rules are applied. Lines that parse are written to the ``typed``
    table and the rest, with their raw payload, to ``rejects``.
    """
    lines = open_tables(spark, source).once(
        "booking_feed", where=is_operation("insert", "update")
    )
    rejection_columns = {
        "reason": parse_failure_reason(),
        "details": F.col("bad_fields"),
    }
    typed = checkpointed(parse_payloads(lines).drop("fields")).withColumns(
        rejection_columns
    )
    valid = typed.filter(F.isnull("reason")).select(
        *BOOKING_FEED.columns, *PAYLOAD_COLUMNS
    )
    with Store(spark, out).transaction() as txn:
        txn.replace_all({"typed": valid.drop("payload"), "rejects": quarantined(typed)})
    return typed.select("feed_seq", "malformed", *PAYLOAD_COLUMNS, "bad_fields")


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return the status and booking time of each well-formed insert, defaulting omitted values.

    An explicit null stays null. ``fill_defaults`` does the same for a batch of any table.
    """
    inserts = open_tables(spark, source).once(
        "booking_feed", where=is_operation("insert")
    )
    return (
        with_defaults(parse_payloads(inserts))
        .filter(~F.col("malformed"))
        .select(
            "feed_seq",
            "booking_id",
            "booking_status",
            "booking_date",
            (~has_payload_field("booking_status")).alias("status_defaulted"),
            (~has_payload_field("booking_date")).alias("date_defaulted"),
        )
    )
