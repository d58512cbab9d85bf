"""Small test corpora. All texts and vectors are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING = """id row n key salt size words score block number spans hits copies target weight epochs
    fingerprint component_id digest license tally rare vector code distance rank odd.name""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "ÄRGER İSTANBUL Straße K 🏠 日本語のテキスト",
    "no break or\x1ccut\x85here",
    "nul\0inside <|endoftext|> it's 12,345.6 ﻿",
    "  padded\n\n\nlines \r\n",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [-float("inf"), 1.0],
]


def prose(seed, words=60):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "an be ci do el fa gu hi on ra st th".split()

    def generate_word():
        letters = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        return letters + rng.choices(["", ",", ".", ".\n"], [30, 2, 3, 1])[0]

    return " ".join(generate_word() for _ in range(words)).capitalize()


def split_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def embeddings(spark, rows):
    records = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v, None)
        for vec_id, v in rows
    ]
    return spark.createDataFrame(records, EMBEDDINGS_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CLASHING})


def save_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def reference_connected_components(ids, adjacency):
    """Map each ID to the minimum ID in its connected component, given an adjacency matrix."""
    labels = np.array(ids)
    while True:
        propagated = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (np.minimum(propagated, labels) == labels).all():
            return dict(zip(ids, labels.tolist()))
        labels = np.minimum(propagated, labels)
