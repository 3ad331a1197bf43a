"""Exact token counting with a finite-state transducer, without materializing tokens.

Texts are split into fixed-length chunks, regardless of token boundaries, and the chunks are
processed in parallel. Each chunk yields a state map from its possible entry states to the exit
state and token count. Map composition is associative, so a parallel prefix scan computes the
cumulative count at the end of every chunk in a logarithmic number of steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from plantgauge.llm.arrays import (
    code_points,
    sizes_to_offsets,
    segment_sums,
    concat_ranges,
    slice_by_text_bytes,
)
from plantgauge.llm.columns import sanitized_text
from plantgauge.llm.tokenizer import END, ByteBpe
from plantgauge.llm.transducer import CountingTransducer

# The transducer resets at piece boundaries, so this many characters almost always determine its state.
_LOOKBACK = 24


@dataclass(frozen=True)
class TokenCounter:
    """Token counter whose transducer is compiled once and cached per Python worker.

    The tuning parameters do not affect the counts.

    Attributes:
        tokenizer: The BPE tokenizer.
        chunk_length: Number of characters per chunk.
        chunks_per_scan: Maximum number of chunks processed in one scan.
        max_transitions: Maximum number of compiled transitions cached between scans, about 250 bytes each.
    """

    tokenizer: ByteBpe
    chunk_length: int = 192
    chunks_per_scan: int = 8192
    max_transitions: int = 600_000

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        batches = slice_by_text_bytes(
            texts, 4 * self.chunk_length * self.chunks_per_scan
        )
        return np.concatenate(
            [
                self._count_slice(self.tokenizer.marked(texts[batch].to_pylist()))
                for batch in batches
            ]
        )

    def _count_slice(self, texts: list[str]) -> np.ndarray:
        n_chunks = np.array([len(text) // self.chunk_length + 1 for text in texts])
        padded = "".join(
            text.ljust(n * self.chunk_length, END) for text, n in zip(texts, n_chunks)
        )
        chunks = code_points(padded).reshape(-1, self.chunk_length)

        state, token_counts = 0, []
        for batch in np.array_split(chunks, -(-len(chunks) // self.chunks_per_scan)):
            state, running_counts = _scan(
                self._transducer,
                batch,
                self._transducer.trim(state, self.max_transitions),
            )
            token_counts.append(np.diff(running_counts, prepend=0))
        return segment_sums(np.concatenate(token_counts), sizes_to_offsets(n_chunks))

    @cached_property
    def _transducer(self) -> CountingTransducer:
        return CountingTransducer(self.tokenizer)


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens ``bpe.encode`` would produce, without a shuffle.

    Null or empty text has 0 tokens, and each special token counts as one.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer)
    )

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_counter.value.count(texts))

    return docs.withColumn("n_tokens", n_tokens(sanitized_text()))


def _scan(
    transducer: CountingTransducer, chunks: np.ndarray, start_state: int
) -> tuple[int, np.ndarray]:
    """Run the prefix scan and return the final state and the cumulative token count after each chunk."""
    chunk_ids, entry_states, exit_states, token_counts = _build_state_maps(
        transducer, chunks, start_state
    )

    # Row c of next_state and totals is the state map of chunk c, using chunk-local state ids.
    local_ids = np.arange(len(chunk_ids)) - np.searchsorted(chunk_ids, chunk_ids)
    keys = entry_states + chunk_ids
    order = np.argsort(keys)
    is_last = chunk_ids == len(chunks) - 1
    successor = order[
        np.searchsorted(
            keys[order], np.where(is_last, keys, exit_states + chunk_ids + 1)
        )
    ]
    next_state, totals = np.zeros((2, len(chunks), local_ids.max() + 1), np.int64)
    next_state[chunk_ids, local_ids], totals[chunk_ids, local_ids] = (
        local_ids[successor],
        token_counts,
    )

    stride = 1
    while stride < len(chunks):
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], next_state[:-stride], axis=1
        )
        next_state[stride:] = np.take_along_axis(
            next_state[stride:], next_state[:-stride], axis=1
        )
        stride *= 2
    return int(exit_states[is_last][next_state[-1, 0]]), totals[:, 0]


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, start_state: int
) -> np.ndarray:
    """Return chunk ids, entry states, exit states and token counts, sorted by chunk id.

    Each map is seeded with the entry state predicted from the end of the previous chunk, then
    extended until it covers all of that chunk's exit states. In a long periodic piece the state
    depends on where the piece started, so a missing state is speculatively evaluated on an
    exponentially growing number of subsequent chunks.
    """
    predicted_states, _ = transducer.run(
        np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -_LOOKBACK:]
    )
    # The low 32 bits of a state id are zero, so adding the chunk id forms a composite (state, chunk) key.
    pending_keys = np.append(start_state, predicted_states) + np.arange(len(chunks))
    seen_keys = pending_keys
    state_maps = []
    lookahead = 1
    while len(pending_keys):
        chunk_ids = pending_keys & 0xFFFFFFFF
        exit_states, token_counts = transducer.run(
            pending_keys - chunk_ids, chunks[chunk_ids]
        )
        state_maps.append(
            np.stack([chunk_ids, pending_keys - chunk_ids, exit_states, token_counts])
        )

        missing_keys = np.setdiff1d(
            (exit_states + chunk_ids + 1)[chunk_ids + 1 < len(chunks)], seen_keys
        )
        max_lengths = np.minimum(
            len(chunks) - (missing_keys & 0xFFFFFFFF),
            np.diff(missing_keys, append=np.iinfo(np.int64).max),
        )
        pending_keys = np.setdiff1d(
            concat_ranges(missing_keys, np.minimum(max_lengths, lookahead)), seen_keys
        )
        seen_keys = np.concatenate([seen_keys, pending_keys])
        lookahead = min(4 * lookahead, len(chunks))
    table = np.concatenate(state_maps, axis=1)
    return table[:, np.argsort(table[0], kind="stable")]
