"""Word tokenization and the shared UDF wrapper that passes UTF-8 texts to Python in bounded slices."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import AnyStr

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_WHITESPACE_PATTERN = re.compile(b"[%b]" % _WHITESPACE_BYTES)
_IS_WHITESPACE = bytes(byte in _WHITESPACE_BYTES for byte in range(256))

SLICE_BYTES = 2**21
CHUNK_LENGTH = 2**16
# Fixed overhead added to each text's length, so that slices of empty texts are also bounded.
_BYTES_PER_TEXT = 64


def utf8(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    text_column: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)(utf8(text_column))


def iter_text_slices(
    texts: Iterable[pa.Scalar], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield lists of whole texts in input order, flushing each once it reaches ``slice_bytes``."""
    buffer, buffered_bytes = [], 0
    for text in texts:
        buffer.append(text.as_py())
        buffered_bytes += len(buffer[-1]) + _BYTES_PER_TEXT
        if buffered_bytes >= slice_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def split_at_boundaries(
    text: AnyStr, boundary: re.Pattern, chunk_length: int = CHUNK_LENGTH
) -> Iterator[AnyStr]:
    """Split text into chunks, each ending before the first ``boundary`` past ``chunk_length``."""
    start = 0
    while match := boundary.search(text, start + chunk_length):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def iter_lowercase_words(text: bytes) -> Iterator[bytes]:
    """Iterate over a text's ASCII-lowercased words, splitting long texts one chunk at a time."""
    return chain.from_iterable(
        chunk.lower().split()
        for chunk in split_at_boundaries(text, _WHITESPACE_PATTERN)
    )


def tokenize_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Tokenize like ``iter_lowercase_words``, returning a flat word array and per-text counts."""
    joined = b" ".join([b"", *texts, b""]).lower()
    is_space = np.frombuffer(joined.translate(_IS_WHITESPACE), bool)
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    words = split_at_offsets(
        joined.translate(None, _WHITESPACE_BYTES),
        np.append(0, np.cumsum(ends - starts)),
    )
    return words, np.diff(starts.searchsorted(text_starts))


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the byte ranges between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` per text, given a flat array in text order and the per-text ``counts``."""
    sums = np.zeros(len(counts), values.dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(values, (np.cumsum(counts) - counts)[non_empty])
    return sums
