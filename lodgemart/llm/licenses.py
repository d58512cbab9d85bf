"""Finding licences by the digest of their canonical text.

The canonical form ignores what the SPDX matching guidelines call insignificant: case, spacing,
punctuation, comment marks, list numbers, copyright lines and equivalent spellings. The digest of
each entire text is hash-joined to those of the known licences. So that a licence is also found
inside a longer document, the same is done for each run of whole lines that begins as a known
licence does and is just as long. A text that differs in a single word does not match.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.arrays import bound, running
from lodgemart.llm.license_texts import KNOWN_LICENSES, License, LicenseDigest
from lodgemart.llm.texts import over_texts, pieces

# Spellings that count as the same word, each with the one that stands for it.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "sublicenced": "sublicensed",
    "sublicences": "sublicenses",
    "unlicence": "unlicense",
    "whilst": "while",
    "wilful": "willful",
}

# A wrapped line of licence prose may begin with the word "copyright" too, but goes on otherwise.
_COPYRIGHT_LINE = re.compile(
    r"[\W_]*?(?:©|\(c\)\s*\d{4}|copyright\b"
    r"(?!\W*(?:$|(?:and|or|holders?|owners?|notices?|laws?|interest|licen[cs]e)\b)))"
)
_LIST_NUMBER = re.compile(r"[\W_]*(?:\d{1,2}|[a-h])[.)]\s+(?=\w)")
_WORD = re.compile(r"\w+")
_WORD_END = re.compile(r"\W")
_RESERVATION = "allrightsreserved"
_OPENING_LENGTH = 12

_PASSAGE = dict(
    first_line=pa.int32(), last_line=pa.int32(), entire=pa.bool_(), digest=pa.utf8()
)
_PASSAGES = pa.list_(pa.struct(_PASSAGE))
_PASSAGES_TYPE = (
    "array<struct<first_line: int, last_line: int, entire: boolean, digest: string>>"
)


def find_licenses(
    docs: DataFrame,
    known: Sequence[License | LicenseDigest] = KNOWN_LICENSES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's id, canonical ``digest``, the ``license`` that it is, and its ``matches``.

    ``license`` is null unless the entire text is a known one. ``matches`` lists every licence in
    the text with its ``first_line`` and ``last_line``, counted from one, but for those inside
    another, such as the sample notice in an appendix. If known licences share a wording, all are
    listed and ``license`` is the least. Texts are read whole. Null counts as the empty text, which
    matches nothing. Rows with the same id and canonical text give one row, also if the id is null.
    Other columns are ignored, and an empty table gives an empty result.
    """
    wordings = {digest_of(one) if isinstance(one, License) else one for one in known}
    lengths = defaultdict(set)
    for wording in wordings:
        lengths[wording.opening].add(wording.length)
    digests = [
        {"license": wording.identifier, "digest": wording.digest}
        for wording in wordings
    ]
    catalogue = pa.Table.from_pylist(
        digests, pa.schema({"license": "utf8", "digest": "utf8"})
    )

    def digest_all(texts: list[bytes]) -> pa.Array:
        return pa.array([list(_passages(one, lengths)) for one in texts], _PASSAGES)

    passages = over_texts(digest_all, _PASSAGES_TYPE, text)
    match = F.when(
        F.isnotnull("license"), F.struct("first_line", "last_line", "license")
    )
    return (
        docs.select(F.col(id_column).alias("id"), passages.alias("passages"))
        .select(
            "id", F.expr("passages[0].digest AS own_digest"), F.inline_outer("passages")
        )
        # The catalogue came from this process's memory and does not grow with the documents.
        .join(
            F.broadcast(docs.sparkSession.createDataFrame(catalogue)), "digest", "left"
        )
        .groupBy("id", "own_digest")
        .agg(
            F.min(F.when(F.col("entire"), F.col("license"))),
            F.sort_array(F.collect_set(match)),
        )
        .toDF(id_column, "digest", "license", "matches")
        .withColumn("matches", _outermost(F.col("matches")))
    )


def _outermost(matches: Column) -> Column:
    """The matches that lie inside no longer one, in the order of their lines."""

    def reach(match: Column) -> Column:
        return match.last_line * 2**32 - match.first_line

    def keyed(match: Column) -> Column:
        return F.struct(
            F.array(match.first_line, -match.last_line), match.alias("match")
        )

    def if_furthest(match: Column, furthest: Column) -> Column:
        return F.when(reach(match) == furthest, match)

    def uncovered(ordered: Column) -> Column:
        furthest = running(F.transform(ordered, reach), F.greatest)
        return F.array_compact(F.zip_with(ordered, furthest, if_furthest))

    outer_first = F.sort_array(F.transform(matches, keyed))["match"]
    return F.when(F.size(matches) > 1, bound(outer_first, uncovered)).otherwise(matches)


def digest_of(known: License) -> LicenseDigest:
    """Reduce a wording to what a scan needs, so that a catalogue need not hold long texts."""
    text = "".join(canonical_lines(known.text))
    if len(text) < _OPENING_LENGTH:
        raise ValueError(
            f"a licence needs at least {_OPENING_LENGTH} letters or digits"
        )
    return LicenseDigest(
        known.identifier, text[:_OPENING_LENGTH], len(text), _digest(text)
    )


def canonical_lines(text: str) -> Iterator[str]:
    """Each line's significant letters and digits. Joined, they are the canonical text."""
    after_copyright = False
    folded = (
        unicodedata.normalize("NFKC", text)
        .lower()
        .replace("&", " and ")
        .replace("_", " ")
    )
    for line in folded.splitlines():
        if _COPYRIGHT_LINE.match(line):
            after_copyright = True
            yield ""
            continue
        if number := _LIST_NUMBER.match(line):
            line = line[number.end() :]
        canonical = "".join(map(_canonical_words, pieces(line, _WORD_END)))
        # Beneath a copyright line, a reservation of rights is part of it.
        yield "" if after_copyright and canonical == _RESERVATION else canonical
        after_copyright = after_copyright and not canonical


def _canonical_words(text: str) -> str:
    words = _WORD.findall(text)
    return "".join(map(EQUIVALENT_SPELLINGS.get, words, words))


def _digest(canonical: str) -> str:
    return sha256(canonical.encode()).hexdigest()


def _passages(
    text: bytes, lengths: Mapping[str, set[int]]
) -> Iterator[tuple[int, int, bool, str]]:
    """The entire text, then each run of lines whose opening and length are a known licence's."""
    lines = list(canonical_lines(text.decode(errors="replace")))
    canonical = "".join(lines)
    offsets = list(accumulate(map(len, lines), initial=0))
    starting = {offsets[n]: n + 1 for n, line in enumerate(lines) if line}
    ending = {offsets[number]: number for number in starting.values()}
    yield starting.get(0), ending.get(len(canonical)), True, _digest(canonical)
    for start, first_line in starting.items():
        for length in lengths.get(canonical[start : start + _OPENING_LENGTH], ()):
            if last_line := ending.get(start + length):
                yield first_line, last_line, False, _digest(
                    canonical[start : start + length]
                )
