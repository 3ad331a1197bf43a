"""A byte-level BPE tokenizer compiled into a deterministic transducer for token counting.

The transducer reads code points, and each transition outputs a token count delta. It composes two
automata: a pre-tokenizer that splits text into pieces, and one that tracks BPE merges within a piece.

The merge automaton relies on a property of BPE: a token sequence is a valid encoding if and only if
each adjacent pair is the encoding of its own bytes. Its state therefore only needs the last token
of the current encoding and the partial matches of longer tokens that may still replace it. The
state space is finite but too large to enumerate for a real vocabulary, so transitions are compiled
lazily on first use.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np

from plantgauge.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    group_indices_by_value,
)
from plantgauge.llm.tokenizer import (
    CONTRACTIONS,
    END,
    LETTER,
    MARKER,
    OTHER,
    SPACE,
    ByteBpe,
)

# State ids occupy the high 32 bits of a 64-bit integer. A transition's key is state + code point,
# and its value is next state + biased token count delta.
_STATE_STEP = 1 << 32
_BIAS = 1 << 16
_CACHE_BITS = 21
_PIECE_BOUNDARY = END
_NEVER = np.iinfo(np.int32).max


class _PieceState(NamedTuple):
    """Merge automaton state for the bytes read so far in a piece.

    Attributes:
        last: Id of the last token in the current encoding, or None before the first byte.
        begun: Partial matches, one per position where a longer token may have started. Each holds
            the prefix read so far, a bitmask of the tokens with that prefix allowed at that
            position, and the token count at that position minus the current count.
    """

    last: int | None = None
    begun: tuple[tuple[bytes, int, int], ...] = ()


class _State(NamedTuple):
    """Transducer state: the current piece's character class, characters buffered for lookahead, and merge state."""

    kind: int | None = None
    held: str = ""
    piece: _PieceState = _PieceState()


class CountingTransducer:
    """Token-counting transducer that compiles and caches transitions on demand. State 0 is the initial state."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._classes = tokenizer.classes.tobytes()
        self._merger = _MergeAutomaton(tokenizer)
        self._clear()

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``symbols`` in lockstep, each from its own state. Return final states and token counts."""
        counts = np.full(len(states), -_BIAS * symbols.shape[1])
        for column in np.ascontiguousarray(symbols.T):
            keys = states + column
            slots = (
                keys.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
            ).view(np.int64)
            entries = self._cache.take(slots, axis=0)
            misses = np.flatnonzero(entries[:, 0] != keys)
            if len(misses):
                entries[misses, 0] = keys[misses]
                entries[misses, 1] = [
                    self._transitions.get(key) or self._compile(key)
                    for key in keys[misses].tolist()
                ]
                self._cache[slots[misses]] = entries[misses]
            states = entries[:, 1] & -_STATE_STEP
            counts += entries[:, 1] - states
        return states, counts

    def trim(self, state_id: int, max_transitions: int) -> int:
        """Evict all transitions if there are more than ``max_transitions``. Return the state's possibly new id."""
        state = self._states[state_id // _STATE_STEP]
        if len(self._transitions) > max_transitions:
            self._clear()
        return self._number(state)

    def _clear(self) -> None:
        self._states, self._numbers = [_State()], {_State(): 0}
        self._transitions: dict[int, int] = {}
        # Direct-mapped cache of recent transitions, indexed by key hash for vectorized NumPy lookups.
        self._cache = np.full((1 << _CACHE_BITS, 2), -1)
        self._merger.forget()

    def _number(self, state: _State) -> int:
        index = self._numbers.setdefault(state, len(self._states))
        if index == len(self._states):
            self._states.append(state)
        return index * _STATE_STEP

    def _compile(self, key: int) -> int:
        (piece_class, buffer, piece), char = self._states[key // _STATE_STEP], chr(
            key % _STATE_STEP
        )
        piece_class, buffer, output = self._split(piece_class, buffer, char)
        total_delta = int(self._classes[ord(char)] == MARKER and char != END)
        for symbol in output:
            if symbol == _PIECE_BOUNDARY:
                piece = _PieceState()
                continue
            for byte in symbol.encode():
                piece, delta = self._merger.step(piece, bytes([byte]))
                total_delta += delta
        self._transitions[key] = (
            self._number(_State(piece_class, buffer, piece)) + _BIAS + total_delta
        )
        return self._transitions[key]

    def _split(
        self, piece_class: int | None, buffer: str, char: str
    ) -> tuple[int | None, str, str]:
        """Advance the pre-tokenizer by one character. Return its next state and output, with boundaries marked."""
        char_class, output = self._classes[ord(char)], ""
        if buffer.startswith("'"):
            if buffer + char in CONTRACTIONS:
                return None, "", buffer + char + _PIECE_BOUNDARY
            if any(
                contraction.startswith(buffer + char) for contraction in CONTRACTIONS
            ):
                return None, buffer + char, ""
            piece_class = OTHER if buffer == "'" else LETTER
            output = _PIECE_BOUNDARY.join(buffer)
        elif buffer:
            if char_class == SPACE:
                return None, char, buffer
            if char_class != MARKER and buffer == " ":
                return char_class, "", _PIECE_BOUNDARY + buffer + char
            output = buffer if char_class == MARKER else _PIECE_BOUNDARY + buffer

        if char_class == MARKER:
            return None, "", output + _PIECE_BOUNDARY
        if char_class == SPACE or (char == "'" and piece_class != OTHER):
            return None, char, output + _PIECE_BOUNDARY
        return (
            char_class,
            "",
            output + (char if char_class == piece_class else _PIECE_BOUNDARY + char),
        )


class _MergeAutomaton:
    """Automaton that tracks BPE merges within one piece. Its bitmasks index tokens in lexicographic byte order."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._merges = tokenizer.merges
        self._n_ids = len(tokenizer.tokens)
        self._made_of = {
            merged: (left, right, rank)
            for rank, (left, right, merged) in enumerate(self._merges.tolist())
        }
        self._ranks_by_left = dict(group_indices_by_value(self._merges[:, 0]))
        self._ids = sorted(
            [*tokenizer.byte_ids.tolist(), *self._made_of],
            key=tokenizer.tokens.__getitem__,
        )
        self._spellings = [tokenizer.tokens[token] for token in self._ids]
        left_edges = [self._edge(token, side=0) for token in self._ids]
        self._edge_offsets = sizes_to_offsets(
            np.array([len(edge) for edge in left_edges])
        )
        self._edge_parts, self._edge_ends = np.array(
            [node for edge in left_edges for node in edge]
        ).T.copy()
        self.forget()

    def forget(self) -> None:
        """Clear the cached prefix ranges and allowed-token bitmasks."""
        self._spans: dict[bytes, range] = {}
        self._allowed: dict[tuple[int | None, bytes], int] = {}

    def step(self, piece: _PieceState, byte: bytes) -> tuple[_PieceState, int]:
        """Consume one byte and return the next state and the token count delta, which may be negative."""
        candidates = [(byte, self._allowed_after(piece.last, byte), 0)]
        for prefix, mask, count in piece.begun:
            if span := self._span(prefix + byte):
                shift = span.start - self._span(prefix).start
                candidates.append(
                    (prefix + byte, (mask >> shift) & ((1 << len(span)) - 1), count)
                )

        full_matches, partial_matches = [], []
        for prefix, mask, count in candidates:
            first_index = self._span(prefix).start
            if mask & 1 and self._spellings[first_index] == prefix:
                full_matches.append((self._ids[first_index], count + 1))
                mask -= 1
            if mask:
                partial_matches.append((prefix, mask, count))
        if len(full_matches) != 1:
            raise ValueError(
                "the vocabulary has a token that is not the encoding of its own bytes"
            )
        last_token, delta = full_matches[0]
        return (
            _PieceState(
                last_token,
                tuple(
                    (prefix, mask, count - delta)
                    for prefix, mask, count in partial_matches
                ),
            ),
            delta,
        )

    def _span(self, prefix: bytes) -> range:
        """Return the index range of the sorted tokens that start with ``prefix``."""
        if prefix not in self._spans:
            start = bisect_left(self._spellings, prefix)
            stop = bisect_right(
                self._spellings,
                prefix,
                start,
                key=lambda token_bytes: token_bytes[: len(prefix)],
            )
            self._spans[prefix] = range(start, stop)
        return self._spans[prefix]

    def _allowed_after(self, last_token: int | None, byte: bytes) -> int:
        """Return a bitmask of the tokens starting with ``byte`` that can follow ``last_token``.

        A token can follow if no merge would cross the boundary between the two.
        """
        if (last_token, byte) not in self._allowed:
            crossing_rank = np.full(self._n_ids, _NEVER, np.int32)
            for subtoken, merge_rank in self._edge(last_token, side=1):
                if (ranks := self._ranks_by_left.get(subtoken)) is not None:
                    ranks = ranks[: np.searchsorted(ranks, merge_rank)]
                    right_ids = self._merges[ranks, 1]
                    crossing_rank[right_ids] = np.minimum(
                        crossing_rank[right_ids], ranks
                    )
            span = self._span(byte)
            offsets = self._edge_offsets[span.start : span.stop + 1]
            edges = slice(offsets[0], offsets[-1])
            is_compatible = (
                crossing_rank[self._edge_parts[edges]] > self._edge_ends[edges]
            )
            bits = np.packbits(
                np.logical_and.reduceat(is_compatible, offsets[:-1] - offsets[0]),
                bitorder="little",
            )
            self._allowed[last_token, byte] = int.from_bytes(bits.tobytes(), "little")
        return self._allowed[last_token, byte]

    def _edge(self, token: int | None, side: int) -> list[tuple[int | None, int]]:
        """Return the tokens on the left (0) or right (1) edge of a token's merge tree.

        Each is paired with the rank of the merge that consumes it.
        """
        edge = [(token, _NEVER - 1)]
        while merge := self._made_of.get(edge[-1][0]):
            edge.append((merge[side], merge[2]))
        return edge
