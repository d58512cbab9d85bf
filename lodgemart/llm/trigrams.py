"""A trigram inverted index and Boolean queries derived from regular expressions (Cox, 2012).

Every match of ``secret|token`` contains either sec, ecr, cre and ret, or tok, oke and ken. The
regex only needs to run on documents in the intersection of one of those sets of posting lists.
Trigrams are lower-case printable ASCII, so one index serves patterns regardless of case.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.arrays import bind_once

# Maximum number of literal strings that a regex segment is expanded into.
MAX_EXPANSIONS = 16
_PRINTABLE = range(0x20, 0x7F)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf

# Query for a regex with no required trigrams.
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for ``pattern``."""
    return _build_query(syntax.parse(pattern))


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    required = frozenset(parts) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _literals_to_query(literals: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _build_query(items: Sequence) -> Query:
    """Build the conjunction of the queries for expandable segments and the items between them."""
    required, literals = [], {""}
    for operator, argument in items:
        expansions = _expand_item(operator, argument)
        if extended := _concat_expansions(literals, expansions):
            literals = extended
            continue
        required.append(_literals_to_query(literals))
        literals = expansions or {""}
        if operator is syntax.SUBPATTERN:
            required.append(_build_query(argument[-1]))
        elif operator is syntax.BRANCH:
            required.append(_any_of(map(_build_query, argument[-1])))
        elif operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and argument[0] > 0:
            required.append(_build_query(list(argument[-1]) * min(argument[0], 3)))
    return _all_of([*required, _literals_to_query(literals)])


def _concat_expansions(
    firsts: set[str] | None, seconds: set[str] | None
) -> set[str] | None:
    if firsts and seconds and len(firsts) * len(seconds) <= MAX_EXPANSIONS:
        return {prefix + suffix for prefix in firsts for suffix in seconds}
    return None


def _expand_sequence(items: Iterable) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_item(*item) for item in items), {""})


def _expand_item(operator: int, argument) -> set[str] | None:
    """Return the lower-case literals a regex item can match, or None if too many or unsupported."""
    if operator is syntax.LITERAL:
        return {chr(argument).lower()} if argument in _PRINTABLE else None
    if operator in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if operator is syntax.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if operator is syntax.BRANCH:
        alternatives = [_expand_sequence(branch) for branch in argument[-1]]
    elif operator is syntax.IN:
        alternatives = [_expand_item(*member) for member in argument]
    elif (
        operator in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and argument[1] <= MAX_EXPANSIONS
    ):
        min_repeat, max_repeat, body = argument
        alternatives = [
            _expand_sequence(list(body) * n) for n in range(min_repeat, max_repeat + 1)
        ]
    else:
        return None
    return set().union(*alternatives) if all(alternatives) else None


def document_number(id_column: str) -> Column:
    """Return a document's posting list position. Colliding documents share candidate status."""
    return F.coalesce(F.col(id_column).try_cast("bigint"), F.xxhash64(id_column))


def posting_block(doc_number: str | Column) -> Column:
    """Return the 64-document bitmap block id. Blocks keep common trigrams from being hot keys."""
    return F.shiftright(doc_number, 6)


def posting_bitmask(doc_number: str) -> Column:
    return F.expr(f"shiftleft(1L, int({doc_number} & 63))")


def build_trigram_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build an index with one ``postings`` bitmap per ``trigram`` and document ``block``.

    Each entry in ``trigrams`` costs one byte search per text. If omitted, all trigrams are indexed
    in a single, slower pass. That full index is worth persisting if rules are many or will change.
    """
    doc_trigrams = bind_once(
        F.lower(text), lambda lowered: _extract_trigrams(lowered, trigrams)
    )
    return (
        docs.select(
            document_number(id_column).alias("number"),
            F.explode(doc_trigrams).alias("trigram"),
        )
        .groupBy("trigram", posting_block("number").alias("block"))
        .agg(F.bit_or(posting_bitmask("number")).alias("postings"))
    )


def _extract_trigrams(text: Column, trigrams: Collection[str] | None) -> Column:
    if trigrams is None:
        return F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"(?=([\x20-\x7E]{3}))"), 1)
        )
    target_trigrams = F.lit(sorted(trigrams)).cast("array<string>")
    return F.filter(target_trigrams, lambda trigram: F.contains(text, trigram))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``hits``, one document bitmap per query, for each ``block`` that has a candidate."""

    def get_postings(trigram: str) -> Column:
        return F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("postings")).otherwise(0)
        )

    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    hits = F.array(*(_evaluate_query(query, get_postings) for query in queries)).cast(
        "array<bigint>"
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(hits.alias("hits"))
        .filter(F.exists("hits", lambda bitmap: bitmap != 0))
    )


def _evaluate_query(query: Query, get_postings: Callable[[str], Column]) -> Column:
    if isinstance(query, str):
        return get_postings(query)
    bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    bitmaps = (_evaluate_query(part, get_postings) for part in query.parts)
    return reduce(lambda left, right: getattr(left, bitwise_op)(right), bitmaps)
