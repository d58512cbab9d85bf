"""Strict parsing of strings to typed values. Invalid input returns null and never fails a job."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType, StringType

from lodgemart.functions.arrays import bind_once, prefix_scan

# The accepted text formats. Spark's casts alone would also accept '2026-04', '1e3' or 'NaN'.
_DATE_PART = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_PATTERN = rf"\A{_DATE_PART}\z"
TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PART} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?\z"
)
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_FIELD_END = r"\s*+[,}]"
# Matches any numeric field value except an unsigned integer of up to 18 digits (fits a bigint).
_PRECISION_SENSITIVE_NUMBER = (
    rf"(?![0-9]{{1,18}}{_FIELD_END}){_JSON_NUMBER}(?={_FIELD_END})"
)
# Group 2 captures the next such number outside a string; group 1 captures the text before it.
_UP_TO_NEXT_NUMBER = rf'\G((?:[^":]++|{_JSON_STRING}|:(?!\s*+{_PRECISION_SENSITIVE_NUMBER}))*+:\s*+)({_PRECISION_SENSITIVE_NUMBER})'
_NESTED_VALUE = r":\s*+[{\[]"
_TOKEN = rf'(?s){_JSON_STRING}|[^"{{}}\[\]]++|.'


def to_number(value: Column, target_type: DataType) -> Column:
    """Cast to ``target_type``, rounding half away from zero. Return null on overflow."""
    if isinstance(target_type, IntegralType):
        value = value.try_cast("decimal(19,0)")
    return value.try_cast(target_type)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Trim ``text`` and parse it as ``target_type``. For string types, return it unchanged."""
    if isinstance(target_type, StringType):
        return text
    trimmed = F.trim(text)
    if isinstance(target_type, NumericType):
        return F.when(trimmed.rlike(NUMBER_PATTERN), to_number(trimmed, target_type))
    pattern = DATE_PATTERN if isinstance(target_type, DateType) else TIMESTAMP_PATTERN
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(target_type))


def json_object(text: Column) -> Column:
    """Parse one strict JSON object into a string map of its top-level fields, or null if invalid.

    A map, unlike a struct, distinguishes a missing field from a null one. Two ``from_json``
    behaviours need workarounds. It reformats numbers and nested values, so these are quoted first.
    It also ignores trailing content after the first value, so the text is parsed as the first
    element of an array that must end with a sentinel derived from a hash of the text.
    """
    flat_json = F.when(text.rlike(_NESTED_VALUE), _quote_nested_json(text)).otherwise(
        text
    )
    sentinel = F.xxhash64(text).cast("string")
    suffix = F.concat(F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    wrapped = F.concat(F.lit("["), _quote_json_numbers(flat_json), suffix)

    def unwrap(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)["end"] == sentinel), values[0]
        )

    return bind_once(
        F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS), unwrap
    )


def _quote_json_numbers(text: Column) -> Column:
    return F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')


def _quote_nested_json(text: Column) -> Column:
    """Quote the raw text of a JSON object's nested values as strings. Return null if invalid."""

    def depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )

    def escape_token(token: Column, depth: Column) -> Column:
        return (
            F.when(
                (depth_delta(token) == 1) & (depth == 2), F.concat(F.lit('"'), token)
            )
            .when(
                (depth_delta(token) == -1) & (depth == 1), F.concat(token, F.lit('"'))
            )
            .when(
                depth > 1,
                F.regexp_extract(F.to_json(F.array(token)), r'(?s)\["(.*)"\]', 1),
            )
            .otherwise(token)
        )

    def rebuild_json(tokens: Column) -> Column:
        depths = prefix_scan(F.transform(tokens, depth_delta), operator.add)
        return F.array_join(F.zip_with(tokens, depths, escape_token), "")

    parsed = F.from_json(
        _quote_json_numbers(text), "map<string,string>", _STRICT_JSON_OPTIONS
    )
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return F.when(parsed.isNotNull(), bind_once(tokens, rebuild_json))
