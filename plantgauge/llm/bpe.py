"""Byte-level BPE encoding and decoding. The encoder uses a pair occurrence index.

Instead of encoding word by word, each task concatenates the distinct pieces (pre-tokens) of many
texts and indexes the positions of every mergeable adjacent pair. Merges are then applied in
ascending rank order, each to all its positions at once, and only the pairs adjacent to a merge
are reindexed. No shuffle is needed, and the token ids match the ``tokenizers`` library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType

from plantgauge.llm.arrays import (
    code_points,
    sizes_to_offsets,
    segment_sums,
    group_indices_by_value,
    slice_by_size,
    slice_by_text_bytes,
)
from plantgauge.llm.columns import sanitized_text
from plantgauge.llm.tokenizer import CONTRACTIONS, END, MARKER, MARKERS, SPACE, ByteBpe

# Bytes of a partition covered by one index. Larger values deduplicate more work but use more memory.
_INDEX_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20
_NO_TOKEN = -1


def encode(
    docs: DataFrame, tokenizer: ByteBpe, decoded_as: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` in every row. Null or empty text produces an empty array.

    Special token strings in the text are encoded as those tokens. No special tokens are added, and
    there is no truncation or padding. When merges of the same rank overlap, the leftmost is applied.

    Args:
        docs: The documents to encode.
        tokenizer: The BPE tokenizer.
        decoded_as: Optional name of an output column for the decoded text. This is cheaper than
            calling ``decode``, which transfers the ids to Python workers a second time.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    result_schema = StructType().add("token_ids", ArrayType(IntegerType()))
    if decoded_as:
        result_schema.add(decoded_as, "string")
    input_df = docs.withColumn("text", sanitized_text()).drop(
        *{*result_schema.names} - {"text"}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index_slice in slice_by_text_bytes(batch["text"], _INDEX_BYTES):
                for row_slice, ids in encode_in_batches(
                    batch["text"][index_slice], broadcast_tokenizer.value
                ):
                    output_batch = (
                        batch[index_slice][row_slice]
                        .append_column("token_ids", ids)
                        .drop_columns("text")
                    )
                    yield (
                        output_batch.append_column(
                            decoded_as, decode_ids(ids, broadcast_tokenizer.value)
                        )
                        if decoded_as
                        else output_batch
                    )

    return input_df.mapInArrow(
        encode_batches, StructType([*input_df.drop("text").schema, *result_schema])
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("string")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        row_slices = slice_by_size(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_BYTES
        )
        return pa.concat_arrays(
            [
                decode_ids(id_lists[row_slice], broadcast_tokenizer.value)
                for row_slice in row_slices
            ]
        )

    return df.withColumn("text", decode_lists("token_ids"))


def encode_in_batches(
    texts: pa.Array, tokenizer: ByteBpe
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Encode texts using one shared pair index, yielding each row slice with its token ids."""
    row_slices = list(slice_by_text_bytes(texts, _SLICE_BYTES))
    pieces, text_offsets = zip(
        *[_split(texts[row_slice], tokenizer) for row_slice in row_slices]
    )
    pieces = pa.chunked_array(pieces).dictionary_encode()
    encoded = _encode_pieces(pieces.chunks[-1].dictionary, tokenizer)
    for row_slice, chunk, offsets in zip(row_slices, pieces.chunks, text_offsets):
        ids = encoded.take(chunk.indices)
        yield row_slice, pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def decode_ids(id_lists: pa.ListArray, tokenizer: ByteBpe) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(tokenizer.tokens))
    sizes = segment_sums(
        in_vocab,
        sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
    )
    tokens = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), tokenizer.token_array.take(ids[in_vocab])
    )
    return pa.array(
        [
            data.decode(errors="replace")
            for data in pc.binary_join(tokens, b"").to_pylist()
        ],
        pa.string(),
    )


class _PairIndex:
    """A doubly linked list of symbols per piece, with pair positions indexed by merge rank.

    The index uses lazy deletion: positions invalidated by an adjacent merge stay in the index and
    are skipped when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, tokenizer: ByteBpe
    ) -> None:
        self._tokenizer = tokenizer
        # Both ends of every piece link to one extra sentinel position that has no token.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, np.int32(_NO_TOKEN))
        self._after = np.arange(1, sentinel + 2, dtype=np.int32)
        self._before = self._after - 2
        self._after[offsets[1:] - 1] = self._after[sentinel] = self._before[
            offsets[:-1]
        ] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel, _SLICE_BYTES):
            self._file(
                np.arange(start, min(start + _SLICE_BYTES, sentinel), dtype=np.int32)
            )

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the id of the token starting at each position, or ``_NO_TOKEN``."""
        symbols = self._symbols
        next_links = self._after
        prev_links = self._before
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            left, right, merged = self._tokenizer.merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            positions = positions[
                (symbols[positions] == left) & (symbols[next_links[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.sort(positions))
            symbols[positions], symbols[next_links[positions]] = merged, _NO_TOKEN
            next_links[positions] = next_links[next_links[positions]]
            prev_links[next_links[positions]] = positions
            prev_positions = prev_links[positions]
            self._file(
                np.concatenate(
                    [positions, prev_positions[symbols[prev_positions] != merged]],
                    dtype=np.int32,
                )
            )
        return symbols[:-1]

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._tokenizer.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        positions = positions[ranks >= 0]
        for rank, indices in group_indices_by_value(ranks[ranks >= 0]):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[indices])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Remove overlaps by keeping every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self._after[positions[:-1]] != positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _encode_pieces(pieces: pa.Array, tokenizer: ByteBpe) -> pa.ListArray:
    offsets = sizes_to_offsets(pc.binary_length(pieces).to_numpy())
    symbols = tokenizer.byte_ids[
        np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
    ]

    marker_ids = [_NO_TOKEN, *tokenizer.special_ids.values()]
    markers = [
        chr(marker).encode(errors="surrogatepass")
        for marker in MARKERS[: len(marker_ids)]
    ]
    for piece_index, marker_id in zip(
        pc.index_in(markers, pieces).to_pylist(), marker_ids
    ):
        if piece_index is not None:
            symbols[offsets[piece_index] : offsets[piece_index + 1]] = (
                marker_id,
                _NO_TOKEN,
                _NO_TOKEN,
            )

    ids = _PairIndex(symbols, offsets, tokenizer).merge_all()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(segment_sums(ids != _NO_TOKEN, offsets)), ids[ids != _NO_TOKEN]
    )


def _split(texts: pa.Array, tokenizer: ByteBpe) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts, returning byte pieces (with an end marker after each text) and each text's piece offset."""
    joined = END.join([*tokenizer.marked(texts.to_pylist()), ""])
    char_codes = code_points(joined)
    starts = np.flatnonzero(
        _piece_start_mask(char_codes, tokenizer.classes.take(char_codes))
    )

    data = np.frombuffer(joined.encode(errors="surrogatepass"), np.uint8)
    char_byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    offsets = np.append(char_byte_offsets[starts], len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pieces, np.append(0, np.flatnonzero(char_codes[starts] == ord(END)) + 1)


def _piece_start_mask(char_codes: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(char_codes), bool)
    is_start[1:] = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == MARKER
    )

    # Split off the last whitespace character before visible text. If it is a space, attach it to the next piece.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & (char_classes[1:] != MARKER)
    )
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (char_codes[:-1] == ord(" ")))

    apostrophe_positions = np.flatnonzero(is_start & (char_codes == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophe_positions
        for offset, char in enumerate(contraction):
            positions = positions[char_codes[positions + offset] == ord(char)]
        is_start[positions + 1], is_start[positions + len(contraction)] = False, True
    return is_start
