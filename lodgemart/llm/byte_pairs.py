"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.llm.texts import CHUNK_LENGTH, map_texts, split_at_boundaries

# The pre-tokenization pattern for the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The split pattern never matches or looks ahead across these boundaries: the start of whitespace,
# and punctuation after a letter or digit. Splitting a text there does not change its tokens.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@\[-`{-~、。，]")

# A whitespace run this long is a single match that could overflow tiktoken's regex stack.
# Exclude the four separator control characters that Python, unlike Unicode, treats as whitespace.
_LONG_WHITESPACE_LENGTH = 100_000
_WHITESPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_WHITESPACE})({_WHITESPACE}{{{_LONG_WHITESPACE_LENGTH},}})(?={_WHITESPACE}|\Z)"
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass
class BytePairCodec:
    """Encodes text columns to token ids and decodes them, row by row and without a shuffle.

    Ids match tiktoken's output for the whole text, with no special tokens. Long texts are encoded
    in chunks of about ``piece_length`` characters, split only at safe boundaries. Null texts and
    null id lists are treated as empty. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    ranks: dict[bytes, int]
    piece_length: int = CHUNK_LENGTH

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load one Base64 token and rank per line. Ranks are sent to executors with their tasks."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, text: str = "text") -> Column:
        """Encode each text as an array of token ids."""
        return map_texts(self._encode_all, "array<int>", text)

    def decode(self, ids: str | Column) -> Column:
        """Decode each list of token ids to raw bytes, or null if any id is null or unknown.

        Returns bytes because a truncated list may end in the middle of a multi-byte character.
        """

        def decode_all(id_lists: pa.Array) -> pa.Array:
            return self._decode_all(id_lists)

        return F.arrow_udf(decode_all, "binary")(ids)

    def round_trip(self, text: str = "text") -> Column:
        """Return a struct of each text's ``token_ids`` and their ``decoded`` bytes in one pass."""

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = self._encode_all(texts)
            columns = [ids, self._decode_all(ids)]
            return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

        return map_texts(
            encode_and_decode, "token_ids array<int>, decoded binary", text
        )

    def _encode_all(self, texts: list[bytes]) -> pa.Array:
        encoded = [
            np.concatenate(list(self._encode(text)), dtype=np.int32) for text in texts
        ]
        return pa.array(encoded, _TOKEN_IDS_TYPE)

    def _encode(self, text: bytes) -> Iterator[np.ndarray]:
        for chunk in split_at_boundaries(
            text.decode(errors="replace"), _SAFE_BOUNDARY, self.piece_length
        ):
            parts = (
                _LONG_WHITESPACE_RUN.split(chunk)
                if len(chunk) >= _LONG_WHITESPACE_LENGTH
                else [chunk]
            )
            for index, part in enumerate(parts):
                encoding = self._blank_encoding if index % 2 else self._encoding
                yield encoding.encode_to_numpy(part, disallowed_special=())

    def _decode_all(self, id_lists: pa.Array) -> pa.Array:
        return pa.array(map(self._decode, id_lists), pa.binary(), size=len(id_lists))

    def _decode(self, ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid:
            return b""
        if ids.values.null_count:
            return None
        try:
            return self._encoding.decode_bytes(ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._splitting_by(SPLIT_PATTERN)

    @cached_property
    def _blank_encoding(self) -> tiktoken.Encoding:
        return self._splitting_by(r"\s+")

    def _splitting_by(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )
