"""Near-duplicate detection using SimHash (Charikar, 2002) with exact, tiled comparison.

The Hamming distance between two fingerprints is at least the difference between their popcounts.
Distinct fingerprints are therefore partitioned into tiles with one popcount each, and two tiles are
compared only if their popcounts are within the radius. Each task applies the same bound to a
fingerprint's four 16-bit blocks, leaving about one pair in 25 for the exact XOR and bit count. No
match is missed, but the cost is quadratic in the number of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice, repeat, tee
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgemart.llm.groups import (
    SpanningForest,
    join_back_to_rows,
    deduplicate_values,
    assign_components,
)
from lodgemart.llm.texts import iter_lowercase_words, map_texts
from lodgemart.operators.joins import lookup_join, union_all
from lodgemart.session import shuffle_partitions
from lodgemart.sources.scratch import staged

BITS = 64
HASH_SEED = 42
TILE_ROWS = 2**18
# Both limits keep a batch's arrays in the CPU cache. The first also keeps bit counts within uint16.
_SHINGLES_PER_BATCH = 2**14
_PAIRS_PER_BATCH = 2**16


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (bigint) and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id``
    is the lowest id in the connected component. Texts are read in full. Null, empty and blank texts
    have fingerprint zero and are matched as usual. Duplicate rows are preserved. Rows with a null
    id match nothing and have a null component. Other columns are ignored, and empty input produces
    an empty result. ``tile_rows`` only affects how the work is partitioned.
    """
    if shingle_words < 1 or radius < 0:
        raise ValueError("a shingle needs a word, and the radius cannot be negative")
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    doc_fingerprints = staged(
        docs.select(F.col(id_column).cast("bigint").alias("id"), fingerprint)
    )
    distinct_fingerprints = staged(
        deduplicate_values(doc_fingerprints.filter("id IS NOT NULL"), "fingerprint")
    )
    components = assign_components(
        distinct_fingerprints,
        staged(_find_edges(distinct_fingerprints, radius, tile_rows)),
    )
    return join_back_to_rows(
        doc_fingerprints, components, F.col("fingerprint"), "component_id"
    ).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.expr("if(id IS NULL, NULL, coalesce(component_id, id)) AS component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the lowest id in each ``simhash_groups`` component, with all columns.

    Duplicate rows are kept once. Rows with a null id belong to no component and are all kept.
    Documents are anti-joined against the ids to drop, which avoids shuffling the texts as long as
    that set is small.
    """
    components = simhash_groups(
        docs, shingle_words, radius, id_column, text_column
    ).toDF("id", "_", "lowest")
    id_counts = components.dropna().groupBy("id", "lowest").count()
    duplicate_ids = staged(
        id_counts.filter("id != lowest OR count > 1").selectExpr(
            "id", "id = lowest stays"
        )
    )
    keyed_docs = docs.select(
        F.col(id_column).cast("bigint").alias("id"), F.struct("*").alias("row")
    )
    retained_dfs = [
        keyed_docs.filter("id IS NULL"),
        lookup_join(keyed_docs.dropna(), duplicate_ids, "id", "left_anti"),
    ]
    if not (duplicate_root_ids := duplicate_ids.filter("stays")).isEmpty():
        retained_dfs.append(
            lookup_join(
                keyed_docs, duplicate_root_ids, "id", "left_semi"
            ).dropDuplicates(["id"])
        )
    return union_all(retained_dfs).select("row.*")


def simhash(text_column: str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bitwise majority of its lowercase word shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has
    fingerprint zero.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return map_texts(compute_fingerprints, "bigint", text_column)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    word_iters = tee(iter_lowercase_words(text), shingle_words)
    shingles = map(
        b" ".join, zip(*(islice(words, n, None) for n, words in enumerate(word_iters)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    if not hashes.size:
        shingle = b" ".join(iter_lowercase_words(text))
        return (xxh64_intdigest(shingle, HASH_SEED) if shingle else 0).to_bytes(
            8, "little"
        )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_edges(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return enough edges between ids to connect all distinct fingerprints within ``radius``."""
    with_popcount = fingerprints.withColumn("ones", F.bit_count("fingerprint"))
    row_counts = dict(with_popcount.groupBy("ones").count().collect())
    # Tiles are numbered in popcount order, so each tile's candidates form a contiguous range.
    tile_counts = (
        ceil(row_counts.get(popcount, 0) / tile_rows) for popcount in range(BITS + 1)
    )
    tile_starts = F.lit(list(accumulate(tile_counts, initial=0)))

    def get_first_tile(offset: int) -> Column:
        return tile_starts[F.expr(f"least(greatest(ones + {offset}, 0), {BITS + 1})")]

    def compare(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles, radius)

    tile = get_first_tile(0) + F.pmod(
        F.hash("fingerprint"), get_first_tile(1) - get_first_tile(0)
    )
    candidate_tiles = F.sequence(
        get_first_tile(-radius), get_first_tile(radius + 1) - 1
    )
    return (
        with_popcount.groupBy("ones", tile.alias("tile"))
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("rows"))
        .select(
            "tile",
            "rows.id",
            "rows.fingerprint",
            F.explode(candidate_tiles).alias("partner"),
        )
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .repartition(shuffle_partitions(fingerprints.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(compare, "id bigint, root bigint")
    )


def _compare_tiles(tiles: pa.Table, radius: int) -> pa.Table:
    """Compare two tiles, or one tile with itself, and return (id, root) edges for the matches."""
    forest = SpanningForest(*(tiles["id"][side].values.to_numpy() for side in (0, -1)))
    left, right = (
        tiles["fingerprint"][side].values.to_numpy().view("u8") for side in (0, -1)
    )
    for left_rows, right_rows in _find_popcount_candidates(left, right, radius):
        candidates = right[right_rows]
        batch_size = ceil(_PAIRS_PER_BATCH / len(right_rows))
        for start in range(0, len(left_rows), batch_size):
            batch_rows = left_rows[start : start + batch_size]
            distances = np.bitwise_count(left[batch_rows, None] ^ candidates)
            if distances.min() <= radius:
                left_matches, right_matches = np.divmod(
                    np.flatnonzero(distances <= radius), len(candidates)
                )
                forest.link(batch_rows[left_matches], right_rows[right_matches])
    roots = forest.roots()
    return pa.table({"id": forest.ids, "root": roots}).filter(forest.ids != roots)


def _find_popcount_candidates(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group left rows by their four popcounts and yield each group with its candidate right rows."""
    right_popcounts, right_groups = _group_by_popcounts(right)
    for left_popcounts, left_rows in zip(*_group_by_popcounts(left)):
        candidate_groups = np.flatnonzero(
            np.abs(right_popcounts - left_popcounts).sum(axis=1) <= radius
        )
        if candidate_groups.size:
            yield left_rows, np.concatenate(
                [right_groups[group] for group in candidate_groups]
            )


def _group_by_popcounts(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    packed_popcounts = np.bitwise_count(fingerprints.view(np.uint16)).view(np.uint32)
    order = np.argsort(packed_popcounts)
    popcounts, starts = np.unique(packed_popcounts[order], return_index=True)
    return popcounts.view(np.int8).reshape(-1, 4), np.split(order, starts[1:])
