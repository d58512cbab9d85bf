"""Detect and redact credentials in text using only built-in Spark functions.

Each rule's regular expression is converted to a trigram index query and evaluated only on the
candidate documents it returns. Rules without a mandatory trigram are evaluated on all documents.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.arrays import bind_once, prefix_scan
from lodgemart.llm import trigrams
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import staged

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret.

    Each leftmost, non-overlapping match of ``pattern`` is reported in full, unless capture group
    ``group`` has fewer than ``min_length`` characters. The pattern must behave the same in Python
    and Java, and must never produce a zero-length match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re.search(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


# Generic secrets: credential assignments, access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[a-z]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s:/@]{3,}+@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's id and secret ``spans`` (``start``, ``rule``, ``end`` and ``kind``).

    Offsets are zero-based, measured in code points and end-exclusive. Spans are sorted by start,
    then by rule index; spans from different rules may overlap. Texts are scanned in full. Null and
    empty texts have no spans. Duplicate rows and rows with null ids are scanned as usual. Other
    columns are ignored, and empty input produces an empty result. Pass the stored output of
    ``build_trigram_index`` for the same documents as ``index`` to skip one of the two passes.
    """
    return _scan_documents(docs, rules, id_column, text_column, index).select(
        F.col("row")[id_column].alias(id_column), "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping spans with ``[REDACTED]``, keeping all rows and columns.

    If given, ``length_column`` is recomputed for redacted rows. Other rows are unchanged.
    """
    scanned = _scan_documents(docs, rules, id_column, text_column, None)
    redacted = bind_once(
        _redact_spans(F.col("text"), F.col("spans")),
        _make_row_updater(text_column, length_column),
    )
    row = F.when(F.size("spans") > 0, redacted).otherwise(F.col("row"))
    return scanned.select(F.inline(F.array(row)))


def _make_row_updater(
    text_column: str, length_column: str | None
) -> Callable[[Column], Column]:
    def update_row(new_text: Column) -> Column:
        row = F.col("row").withField(text_column, new_text)
        return (
            row.withField(length_column, F.length(new_text)) if length_column else row
        )

    return update_row


def _scan_documents(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    id_column: str,
    text_column: str,
    index: DataFrame | None,
) -> DataFrame:
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in queries if queries[rule] != trigrams.MATCH_ALL]
    if index is None:
        query_trigrams = set().union(*map(trigrams.trigrams_of, queries.values()))
        index = trigrams.build_trigram_index(
            docs, query_trigrams, id_column, text_column
        )
    # Stage the candidates so Spark knows their size and can avoid shuffling the texts.
    candidates = staged(
        trigrams.find_candidates(index, [queries[rule] for rule in indexed_rules])
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        trigrams.document_number(id_column).alias("number"),
        F.col(text_column).cast("string").alias("text"),
    ).withColumn("block", trigrams.posting_block("number"))

    def match_rule(rule_index: int, rule: SecretRule) -> Column:
        is_match = F.col("text").rlike(rule.pattern)
        if rule in indexed_rules:
            bitmap = F.coalesce(F.col("hits")[indexed_rules.index(rule)], F.lit(0))
            is_match = (
                bitmap.bitwiseAND(trigrams.posting_bitmask("number")) != 0
            ) & is_match
        fields = (F.lit(value).alias(name) for name, value in asdict(rule).items())
        return F.when(is_match, F.struct(F.lit(rule_index).alias("number"), *fields))

    # Represent the matched rules as structs so a single expression can compute all their spans.
    matched_rules = F.array_compact(
        F.array(*(match_rule(*pair) for pair in enumerate(rules)))
    )
    spans = F.sort_array(
        F.flatten(
            F.transform(matched_rules, lambda rule: _find_spans(F.col("text"), rule))
        )
    )
    return lookup_join(keyed_docs, candidates, "block", "left").select(
        "row", "text", spans.alias("spans")
    )


def _find_spans(text: Column, rule: Column) -> Column:
    """Return the spans matched by a rule.

    Spark does not report match offsets, so they are derived from cumulative match and gap lengths.
    """
    pattern = rule.pattern

    def compute_spans(match_lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(match_lengths))
        offset_deltas = F.zip_with(
            gaps, match_lengths, lambda gap, length: F.length(gap) + length
        )
        return F.zip_with(
            prefix_scan(offset_deltas, operator.add), match_lengths, build_span
        )

    def build_span(end: Column, length: Column) -> Column:
        fields = dict(start=end - length, rule=rule.number, end=end, kind=rule.kind)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def apply_min_length(span: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, span)

    spans = bind_once(
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length), compute_spans
    )
    secrets = F.regexp_extract_all(text, pattern, rule.group)
    return F.array_compact(F.zip_with(spans, secrets, apply_min_length))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Join the text segments outside the spans, separated by the redaction marker."""

    def get_unredacted_segments(characters: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = F.slice(characters, start + 1, end - start)
            return F.when(end >= start, F.array_join(segment, ""))

        starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        return F.zip_with(
            starts, F.array_append(spans["start"], F.size(characters)), extract_segment
        )

    # Slicing a character array is O(segment length); slicing a string would be O(text length).
    return F.array_join(
        bind_once(F.split(F.make_valid_utf8(text), ""), get_unredacted_segments),
        REDACTED,
    )
