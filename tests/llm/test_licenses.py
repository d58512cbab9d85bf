"""The copyright holders and modified licences are synthetic test data."""

import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from lodgemart.llm import jobs
from lodgemart.llm.license_texts import FULL_TEXTS, LONG_TEXT_DIGESTS, License
from lodgemart.llm.licenses import canonical_lines, find_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    save_tables,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LICENSE_TEXT_BY_ID = {identifier: text for identifier, text in reversed(FULL_TEXTS)}

# Debian's directory of full licence texts, and the file name for each SPDX identifier.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{f"{name}-only": name for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{f"{name}.0-only": name for name in ("GPL-2", "GPL-3", "LGPL-3")},
    "Artistic-1.0-Perl": "Artistic",
}


def canonicalize(text):
    return "".join(canonical_lines(text))


@pytest.mark.parametrize("known", FULL_TEXTS, ids=lambda known: known.identifier)
def test_canonicalization_ignores_wrapping_comment_markers_case_and_spelling(known):
    for width in range(20, 100):
        wrapper = textwrap.TextWrapper(width, break_long_words=False)
        paragraphs = map(wrapper.wrap, known.text.split("\n\n"))
        commented = "\n".join(f" * {line}" for lines in paragraphs for line in lines)
        restyled = (
            commented.replace("icense", "icence")
            .replace(" and ", " & ")
            .replace('"', "”")
        )
        header = "/*\n * Copyright © 2031 Ada Example\n * All rights reserved.\n"
        assert canonicalize(header + restyled.upper() + "\n */") == canonicalize(
            known.text
        ), width


def test_detects_full_text_and_passage_matches(spark):
    rows = [
        (
            1,
            "MIT License\n\nCopyright (c) 2031 Ada Example\n"
            + LICENSE_TEXT_BY_ID["MIT"],
        ),
        (2, LICENSE_TEXT_BY_ID["MIT"].replace("free of charge", "for a fee")),
        (
            3,
            LICENSE_TEXT_BY_ID["BSD-3-Clause"]
            .replace("1.", "*")
            .replace("2.", "*")
            .replace("3.", "c)"),
        ),
        (
            4,
            "A title\n"
            + " ".join(LICENSE_TEXT_BY_ID["ISC"].split())
            + "\nLicensed under CC BY-NC 4.0.",
        ),
        (5, "Not released under the MIT License."),
        (6, prose(1, 100_000).replace("\n", "") + "\nAll rights reserved."),
        (None, "# SPDX-License-Identifier: Apache-2.0"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[3], *enumerate(EDGE_CASE_TEXTS, 100)])
    )
    results = find_licenses(docs).collect()
    assert len(results) == len(rows) + len(EDGE_CASE_TEXTS)
    full_text_matches = {doc.doc_id: doc.license for doc in results if doc.license}
    assert full_text_matches == {1: "MIT", 3: "BSD-3-Clause", None: "Apache-2.0"}
    matches = {
        doc.doc_id: list(map(tuple, doc.matches)) for doc in results if doc.matches
    }
    assert set(matches) == {1, 3, 4, 6, None}
    assert matches[4] == [(2, 2, "ISC"), (3, 3, "CC-BY-NC-4.0")]
    assert matches[6] == [(2, 2, "LicenseRef-All-Rights-Reserved")]
    assert {doc.digest for doc in results if doc.doc_id in (100, 101, 102)} == {
        sha256().hexdigest()
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_detects_long_licenses_by_digest(spark):
    assert set(SYSTEM_LICENSE_FILES) == {
        known.identifier for known in LONG_TEXT_DIGESTS
    }
    cases = []
    for spdx_id, filename in SYSTEM_LICENSE_FILES.items():
        text = (SYSTEM_LICENSE_DIR / filename).read_text(encoding="utf-8")
        commented = textwrap.indent(text.upper().replace("LICENSE", "LICENCE"), "# ")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (f"Copyright 2031 Ada Example\n{commented}", spdx_id, [spdx_id]),
            (terms, spdx_id, [spdx_id]),
            (f"{prose(1)}\n{text}\n{prose(2)}", None, [spdx_id]),
            (
                terms.lower()
                .replace(" not ", " ")
                .replace("all rights", "some rights"),
                None,
                [],
            ),
        ]
    result_df = find_licenses(documents(spark, enumerate(text for text, *_ in cases)))
    assert collect_tuples(
        result_df.orderBy("doc_id"), "license", "matches.license"
    ) == [c[1:] for c in cases]


def test_supports_custom_license_catalogue(spark):
    docs = documents(spark, [(1, "DO WHAT\nyou like!")])
    catalogue = [License("B", "Do what you like."), License("A", "do what you like")]
    assert collect_tuples(
        find_licenses(docs, catalogue), "license", "matches.license"
    ) == [("A", ["A", "B"])]
    assert collect_tuples(find_licenses(docs, []), "license", "matches") == [(None, [])]
    with pytest.raises(ValueError, match="at least"):
        find_licenses(docs, [License("Blank", "Copyright 2031 Ada Example")])


def test_license_scan_deduplicates_license_ids(spark, tmp_path):
    text = "Released under the MIT License.\nx\nreleased under the MIT licence\nAll rights reserved"
    root = save_tables(tmp_path, documents=documents(spark, [(1, text)]))
    actual = collect_tuples(
        jobs.license_scan(spark, root), "license", "n_matches", "licenses"
    )
    assert actual == [(None, 3, "LicenseRef-All-Rights-Reserved,MIT")]
