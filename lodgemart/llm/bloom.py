"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a *level*, its bit length. A key at level n is inserted n times, as
(key, 1) to (key, n), and looked up by probing successive levels until one misses. False positives
overestimate a level about 1% of the time, but a level is never underestimated.

The upper 32 bits of a key are its shard id. Each shard is a separate filter, sized by entry count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodgemart.session import shuffle_partitions

BITS_PER_ENTRY = 12
# All bits of an entry are in one 64-bit word, so a probe costs one memory access.
NUM_HASHES = 5
MAX_LEVEL = 63

COUNTS_SCHEMA = "shard bigint, keys binary, counts binary"
SHARDS_SCHEMA = (
    "shard bigint, n_keys bigint, total bigint, n_words bigint, words binary"
)

# The constants of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_KEYS_PER_BATCH = 2**15


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixing function."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def to_sharded_keys(hashes: np.ndarray, first_shard: int, n_shards: int) -> np.ndarray:
    """Convert 64-bit hashes to keys distributed over a range of shards."""
    return ((hashes >> 32) * n_shards >> 32) + first_shard << 32 | hashes & 0xFFFFFFFF


def iter_shard_slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each shard id in ``sorted_keys`` with the slice that contains its keys."""
    shards = sorted_keys >> 32
    ends = (
        [*np.flatnonzero(shards[1:] != shards[:-1]) + 1, len(shards)]
        if len(shards)
        else []
    )
    for start, end in zip([0, *ends], ends):
        yield int(shards[start]), slice(start, end)


def estimated_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric midpoint of each level's count range."""
    max_counts = 2.0 ** np.arange(MAX_LEVEL + 1) - 1
    return np.sqrt(max_counts * (max_counts + 1) / 2)[levels]


def partial_counts(keys: np.ndarray) -> pa.RecordBatch:
    """Pre-aggregate key counts before the shuffle and pack them into one row per shard."""
    keys, counts = np.unique(keys, return_counts=True)
    parts = dict(iter_shard_slices(keys))
    packed = [
        pa.array(
            [values[part].astype("<u4").tobytes() for part in parts.values()],
            pa.binary(),
        )
        for values in (keys, counts)
    ]
    return pa.record_batch(
        [pa.array(parts, pa.int64()), *packed], ["shard", "keys", "counts"]
    )


def build_shards(counts: DataFrame) -> DataFrame:
    """Sum ``partial_counts`` exactly and build one Bloom filter per shard."""
    repartitioned = counts.repartition(shuffle_partitions(counts.sparkSession), "shard")
    return repartitioned.groupBy("shard").applyInArrow(_build_shard, SHARDS_SCHEMA)


def _build_shard(parts: pa.Table) -> pa.Table:
    shard = parts["shard"][0].as_py()
    low_bits, counts = (
        np.frombuffer(b"".join(parts[name].to_pylist()), "<u4")
        for name in ("keys", "counts")
    )
    low_bits, key_indices = np.unique(low_bits, return_inverse=True)
    keys = low_bits.astype(np.uint64) | shard << 32
    counts = np.bincount(key_indices, counts)
    levels = np.frexp(counts)[1]
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, "<u8")
    for level in range(1, int(levels.max()) + 1):
        np.bitwise_or.at(
            words, *_compute_word_masks(keys[levels >= level], level, len(words))
        )
    row = dict(
        shard=shard, n_keys=len(keys), total=int(counts.sum()), n_words=len(words)
    )
    return pa.Table.from_pylist([{**row, "words": words.tobytes()}])


def _compute_word_masks(
    keys: np.ndarray, level: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = mix(keys + level * _INCREMENT % 2**64)
    masks = np.zeros_like(hashes)
    for probe in range(NUM_HASHES):
        masks |= 1 << (hashes >> 6 * probe & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def lookup_levels(
    keys: np.ndarray, words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Look up each key's level. ``offsets`` and ``sizes`` locate each key's shard in ``words``."""
    levels = np.zeros(len(keys), np.uint8)
    for start in range(0, len(keys), _KEYS_PER_BATCH):
        active = start + np.flatnonzero(sizes[start : start + _KEYS_PER_BATCH])
        for level in range(1, MAX_LEVEL + 1):
            indices, masks = _compute_word_masks(
                keys[active], level, sizes[active].view(np.uint64)
            )
            active = active[words[offsets[active] + indices] & masks == masks]
            if not active.size:
                break
            levels[active] = level
    return levels
