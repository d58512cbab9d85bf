"""Token counting with a unigram model (Kudo, 2018), reusing computation across shared prefixes.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of a text slice into a trie level by level, computes the Viterbi forward
score once per node, and stores the token count at each terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from lodgemart.llm.texts import split_at_offsets, map_texts, sum_by_text

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# Approximate number of text bytes processed per trie.
TRIE_TEXT_BYTES = 2**23
# Longer pre-tokens fall back to a scalar loop with the same recurrence. In the trie they would cost
# one array operation per character with no other pre-tokens to vectorise over.
TRIE_PRETOKEN_BYTES = 2**10

_CHARACTER_BITS = 21
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = np.array([0x80, 0x800, 0x10000])
# State of a partial match that cannot be extended to any piece.
_DEAD_STATE = -1


@dataclass(frozen=True)
class UnigramCounter:
    """Token counter backed by an automaton with one state per piece prefix (0 is the empty prefix).

    ``edges`` holds the sorted, packed (state, character) transition into each non-root state.
    ``scores`` holds each state's log probability, or negative infinity if it is not a piece.
    ``prefixes`` holds the same scores keyed by prefix string.
    """

    prefixes: Mapping[str, float]
    edges: np.ndarray
    scores: np.ndarray
    unknown_score: float

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> UnigramCounter:
        """Build a counter from a mapping of piece to log probability."""
        prefixes = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        states = {
            prefix: i for i, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = [states[p[:-1]] << _CHARACTER_BITS | ord(p[-1]) for p in states if p]
        prefix_scores = {prefix: scores.get(prefix, -math.inf) for prefix in states}
        state_scores = np.array([*prefix_scores.values(), -math.inf])
        return cls(
            prefix_scores,
            np.array(edges),
            state_scores,
            min(scores.values()) - UNKNOWN_PENALTY,
        )

    @classmethod
    def from_file(cls, path: str) -> UnigramCounter:
        return cls.from_scores(load_piece_scores(path))

    def count(
        self, text: str = "text", trie_text_bytes: int = TRIE_TEXT_BYTES
    ) -> Column:
        """Return a struct column with ``n_pretokens`` and ``n_tokens`` for each full text.

        Each text is prefixed with a space. A pre-token is a run of spaces plus everything up to
        the next space. Ties between segmentations are broken by fewest tokens. An out-of-vocabulary
        character counts as one token per UTF-8 byte. Null and empty texts return zero, and
        duplicate rows get identical counts. ``trie_text_bytes`` affects batching, not the result.
        """
        schema = "n_pretokens bigint, n_tokens bigint"
        return map_texts(self._count_all, schema, text, trie_text_bytes)

    def _count_all(self, texts: list[bytes]) -> pa.Array:
        pretokens, n_pretokens = _pretokenize(texts)
        encoded = pretokens.dictionary_encode()
        distinct = encoded.dictionary
        counts = np.zeros(len(encoded.dictionary), np.int64)
        is_short = pc.binary_length(distinct).to_numpy() <= TRIE_PRETOKEN_BYTES
        counts[is_short] = self.terminal_counts(distinct.filter(is_short))
        counts[~is_short] = [
            self._count_alone(pretoken.as_py().decode())
            for pretoken in distinct.filter(~is_short)
        ]
        columns = [
            n_pretokens,
            sum_by_text(counts[encoded.indices.to_numpy()], n_pretokens),
        ]
        return pa.StructArray.from_arrays(columns, ["n_pretokens", "n_tokens"])

    def terminal_counts(self, pretokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token's best segmentation. Pre-tokens must be non-empty."""
        pretokens = pretokens.cast(pa.large_utf8())
        characters = np.frombuffer(
            "".join(pretokens.to_pylist()).encode("utf-32-le"), "<i4"
        )
        lengths = pc.utf8_length(pretokens).to_numpy()
        ends = np.cumsum(lengths)
        terminal_counts = np.zeros(len(pretokens), np.int64)
        # Sorting makes pre-tokens that share a trie node contiguous.
        active = pc.sort_indices(pretokens).to_numpy()
        offsets, nodes = (ends - lengths)[active], np.zeros(len(active), np.int64)
        level = np.zeros((1, 1)), np.zeros((1, 1), np.int64), np.zeros((1, 1), np.int64)
        while active.size:
            edges = nodes << _CHARACTER_BITS | characters[offsets]
            is_new = np.concatenate([[True], edges[1:] != edges[:-1]])
            parents = (array.take(nodes[is_new], axis=1) for array in level)
            level = self._next_level(*parents, characters[offsets[is_new]])
            nodes, offsets = is_new.cumsum() - 1, offsets + 1
            terminal_counts[active] = level[1][0, nodes]
            has_next = offsets < ends[active]
            active, offsets, nodes = (
                active[has_next],
                offsets[has_next],
                nodes[has_next],
            )
        return terminal_counts

    def _next_level(
        self,
        scores: np.ndarray,
        counts: np.ndarray,
        states: np.ndarray,
        characters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each trie node (one per column) by one character.

        Row n describes a node's prefix without its last n characters: the score and token count of
        its best segmentation, and the state of a match that starts there and ends at the node.
        """
        states = self._follow(states, characters)
        path_scores = scores + self.scores[states]
        path_counts = counts + 1
        if (is_unknown := np.isinf(path_scores[0])).any():
            path_scores[0, is_unknown] = scores[0, is_unknown] + self.unknown_score
            path_counts[0, is_unknown] += _UTF8_WIDTH_THRESHOLDS.searchsorted(
                characters[is_unknown], side="right"
            )
        best_scores = path_scores.max(axis=0, keepdims=True)
        min_counts = path_counts.min(
            axis=0, keepdims=True, where=path_scores == best_scores, initial=2**62
        )
        active_rows = np.flatnonzero((states != _DEAD_STATE).any(axis=1))
        n_rows = active_rows[-1] + 1 if active_rows.size else 0
        pairs = (best_scores, scores), (min_counts, counts), (0 * min_counts, states)
        return tuple(
            np.concatenate([current, previous[:n_rows]]) for current, previous in pairs
        )

    def _follow(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        is_active = states != _DEAD_STATE
        edge_keys = (states << _CHARACTER_BITS | characters)[is_active]
        next_states = self.edges.searchsorted(edge_keys, side="right")
        states[is_active] = np.where(
            self.edges[next_states - 1] == edge_keys, next_states, _DEAD_STATE
        )
        return states

    def _count_alone(self, pretoken: str) -> int:
        prefixes, matches = self.prefixes, [("", 0.0, 0)]
        for character in pretoken:
            _, score, count = matches[0]
            matches = [
                (p + character, s, n)
                for p, s, n in matches
                if p + character in prefixes
            ]
            costs = [(-s - prefixes[p], n + 1) for p, s, n in matches]
            if prefixes.get(character, -math.inf) == -math.inf:
                costs.append(
                    (-score - self.unknown_score, count + len(character.encode()))
                )
            cost, count = min(costs)
            matches.insert(0, ("", -cost, count))
        return matches[0][2]


def load_piece_scores(path: str) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities. BPE models store only integer ranks, so probabilities
    are approximated with Zipf's law and token counts may differ from the BPE encoder's.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = model.get_score(ids)
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
    return dict(
        zip(
            (piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(ids)), scores
        )
    )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens in input order and the pre-token count per text."""
    decoded = (text.decode(errors="replace").replace(SPACE_MARK, " ") for text in texts)
    prefixed = [f" {text}".encode() if text else b"" for text in decoded]
    buffer = b"".join(prefixed)
    text_starts = np.cumsum([0, *map(len, prefixed)])
    is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(buffer) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    return split_at_offsets(buffer, offsets), np.diff(offsets.searchsorted(text_starts))
