"""Cross-document substring deduplication with a count-min sketch prefilter.

The corpus is hash-partitioned into blocks of a few megabytes, and the shuffle output is read three times:

1. Each block builds a local count-min sketch of its windows. The sketch width scales with the
   corpus, so it is sharded rather than held on one machine, and a block sends each shard only its
   nonzero cells. Each shard sums the counts and tells each block which of its cells reach 2.
2. A window is a duplicate candidate if all its cells reach 2. The sketch never underestimates, so
   there are no false negatives. Only candidates are grouped, by 128-bit fingerprint, to find the
   earliest document containing each.
3. Each block removes the windows that also occur in an earlier document.

A block emits each cell or window once regardless of its frequency, so even a passage that appears
in a third of all documents causes no skew. Nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from plantgauge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    pack,
    segment_sums,
    group_indices_by_value,
    iter_runs,
    count_by_key,
    unpack,
)
from plantgauge.llm.columns import repeat_rows, sanitized_text
from plantgauge.llm.words import Words

_BYTES_PER_WORD = 6
_MESSAGE_SCHEMA = "recipient int, sender int, payload binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, stop: bigint>>, kept_text string, copies bigint"
)
_CANDIDATE_DTYPE = np.dtype(
    [("fingerprint", "<u8", 2), ("doc_id", "<i8"), ("window", "<u4")]
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    depth: int = 2,
    cells_per_window: float = 3.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Windows are matched against the original input, not the deduplicated text. Repeats within a
    document, or between rows with the same id, are kept. Rows with a null id are excluded from
    matching and keep all their words. Null and empty texts have no words. Other columns are ignored.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        window_words: Window length in words.
        depth: Number of rows in the sketch.
        cells_per_window: Sketch width per window in the corpus. The defaults give a false positive
            rate of about 5%. Neither this nor ``depth`` affects the result.
        block_bytes: Target bytes of text per block. A task needs about 40 times this much memory.
            Every block writes to every shard, so for a large corpus set it as high as executor
            memory allows.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (half-open
        ranges of word positions) and ``kept_text`` (the remaining words joined by spaces).
    """
    text_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    n_bytes = text_df.agg(F.sum(octet_length("text") + _BYTES_PER_WORD)).first()[0] or 0
    n_blocks = max(
        -(-n_bytes // block_bytes), docs.sparkSession.sparkContext.defaultParallelism
    )
    width = int(cells_per_window * n_bytes / _BYTES_PER_WORD) + 1
    job = _DedupJob(
        window_words,
        depth,
        width,
        n_shards=max(-(-n_blocks // 3), -(-depth * width >> 30)),
    )

    blocks = (
        text_df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
        )
        .repartition("block")
        .groupBy("block", "doc_id", "text")
        .agg(count("*").alias("copies"))
        .groupBy("block")
    )
    sketches_df = blocks.applyInArrow(lambda block: job.sketch(block), _MESSAGE_SCHEMA)
    saturated_df = _group_by_recipient(sketches_df).applyInArrow(
        lambda inbox: job.merge_sketches(inbox), _MESSAGE_SCHEMA
    )
    candidates_df = blocks.cogroup(_group_by_recipient(saturated_df)).applyInArrow(
        lambda rows, inbox: job.find_suspects(rows, inbox), _MESSAGE_SCHEMA
    )
    duplicates_df = _group_by_recipient(candidates_df).applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    return repeat_rows(
        blocks.cogroup(_group_by_recipient(duplicates_df)).applyInArrow(
            lambda rows, inbox: job.cut(rows, inbox), _RESULT_SCHEMA
        ),
        "copies",
    )


class _Block:
    """A block's rows, sorted deterministically by ``doc_id`` and ``text``, and their window fingerprints."""

    def __init__(self, rows: pa.Table, window_words: int) -> None:
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = Words.of(self.rows["text"].combine_chunks())
        self.windows = self.words.windows(window_words)
        # Rows with a null id sort last, and their windows are excluded.
        n_windows = self.windows.offsets[len(rows) - rows["doc_id"].null_count]
        self.fingerprints = np.stack(self.windows.hashes(lanes=2), axis=1)[:n_windows]
        self.doc_ids = np.repeat(
            self.rows["doc_id"].fill_null(0).to_numpy(), np.diff(self.windows.offsets)
        )[:n_windows]


@dataclass(frozen=True)
class _DedupJob:
    """Executor-side deduplication steps. Each shard is a contiguous range of sketch cells in row-major order."""

    window_words: int
    depth: int
    width: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's sketch per shard, as delta-encoded nonzero cell indices with a flag bit for count > 1."""
        block = _Block(rows, self.window_words)
        cells, counts = count_by_key(self._cells(block).ravel())
        payloads = {}
        for shard, run in iter_runs(cells // self._shard_cells):
            deltas = np.diff(cells[run], prepend=shard * self._shard_cells)
            payloads[shard] = pack((deltas << 1 | (counts[run] > 1)).astype("<u4"))
        return _build_messages(block.number, payloads.keys(), payloads.values())

    def merge_sketches(self, inbox: pa.Table) -> pa.Table:
        """Sum one shard's counts, saturating at 2, and send each block a bitmap of which of its cells saturated."""
        counters = np.zeros(self._shard_cells, np.uint8)
        sketches = [unpack(payload, "<u4") for payload in inbox["payload"].to_pylist()]
        for sketch in sketches:
            cells = np.cumsum(sketch >> 1, dtype=np.int64)
            counters[cells] = np.minimum(counters[cells] + 1 + (sketch & 1), 2)
        return _build_replies(
            inbox,
            [
                np.packbits(counters[np.cumsum(sketch >> 1)] > 1).tobytes()
                for sketch in sketches
            ],
        )

    def find_suspects(self, rows: pa.Table, inbox: pa.Table) -> pa.Table:
        """Emit the block's first occurrence of each window that the sketch flags as a duplicate candidate."""
        block = _Block(rows, self.window_words)
        cells, inverse = np.unique(self._cells(block), return_inverse=True)
        bitmaps = dict(zip(inbox["sender"].to_pylist(), inbox["payload"].to_pylist()))
        is_saturated = np.zeros(len(cells), bool)
        for shard, run in iter_runs(cells // self._shard_cells):
            is_saturated[run] = np.unpackbits(
                np.frombuffer(bitmaps[shard], np.uint8), count=run.stop - run.start
            )

        windows = np.flatnonzero(
            is_saturated[inverse].reshape(self.depth, -1).all(axis=0)
        )
        windows = windows[
            _first_occurrence_indices(
                _factorize_fingerprints(block.fingerprints[windows])
            )
        ]
        candidates = np.rec.fromarrays(
            [block.fingerprints[windows], block.doc_ids[windows], windows],
            dtype=_CANDIDATE_DTYPE,
        )
        shards = dict(
            group_indices_by_value(
                candidates.fingerprint[:, 0] % np.uint64(self.n_shards)
            )
        )
        return _build_messages(
            block.number,
            shards.keys(),
            [pack(candidates[indices]) for indices in shards.values()],
        )

    def cut(self, rows: pa.Table, inbox: pa.Table) -> pa.Table:
        """Remove windows that also occur in an earlier document, in this block or any other."""
        block = _Block(rows, self.window_words)
        groups = _factorize_fingerprints(block.fingerprints)
        has_earlier_match = np.zeros(len(groups), bool)
        for payload in inbox["payload"].to_pylist():
            has_earlier_match[groups[unpack(payload, "<u4")]] = True
        is_duplicate = has_earlier_match[groups] | (
            block.doc_ids > block.doc_ids[_first_occurrence_indices(groups)][groups]
        )

        words = block.words
        is_removed = block.windows.covered_words(np.flatnonzero(is_duplicate))
        n_removed = segment_sums(is_removed, words.offsets)
        remaining_words = pa.ListArray.from_arrays(
            sizes_to_offsets(words.counts - n_removed),
            words.distinct.take(words.ids[~is_removed]),
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed_spans": _spans(is_removed, words.offsets),
                "kept_text": pc.binary_join(remaining_words, " "),
                "copies": block.rows["copies"],
            }
        )

    @property
    def _shard_cells(self) -> int:
        return -(-self.depth * self.width // self.n_shards)

    def _cells(self, block: _Block) -> np.ndarray:
        """Compute each window's cell index in each sketch row using double hashing."""
        h1, h2 = block.fingerprints.T
        row = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        return ((h1 + row * h2) % width + row * width).view(np.int64)


def _find_duplicate_windows(inbox: pa.Table) -> pa.Table:
    """Group a shard's candidates by fingerprint and send each block its windows that occur in an earlier document."""
    batches = [
        unpack(payload, _CANDIDATE_DTYPE) for payload in inbox["payload"].to_pylist()
    ]
    candidates = np.concatenate(batches)
    groups = _factorize_fingerprints(candidates["fingerprint"])
    min_doc_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, candidates["doc_id"].copy())
    duplicate_masks = np.split(
        candidates["doc_id"] > min_doc_ids[groups],
        np.cumsum([len(batch) for batch in batches]),
    )
    return _build_replies(
        inbox,
        [pack(batch["window"][mask]) for batch, mask in zip(batches, duplicate_masks)],
    )


def _factorize_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Encode fingerprints as zero-based group ids in order of first appearance."""
    buffers = [None, pa.py_buffer(fingerprints.tobytes())]
    return (
        pa.Array.from_buffers(pa.binary(16), len(fingerprints), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _first_occurrence_indices(groups: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(np.maximum.accumulate(groups), prepend=-1))


def _spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    word_indices = np.flatnonzero(is_removed)
    doc_indices = offsets_to_segment_ids(offsets)[word_indices]
    # Adding the document index creates a gap at each document boundary, so spans never cross documents.
    is_start = np.diff(word_indices + doc_indices, prepend=-2) > 1
    positions = word_indices - offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)] + 1], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(
            np.bincount(doc_indices[is_start], minlength=len(offsets) - 1)
        ),
        spans,
    )


def _group_by_recipient(messages: DataFrame) -> GroupedData:
    return messages.groupBy("recipient")


def _build_messages(
    sender: int, recipients: Iterable[int], payloads: Iterable[bytes]
) -> pa.Table:
    recipient_ids = pa.array(list(recipients), pa.int32())
    sender_ids = pa.repeat(pa.scalar(sender, pa.int32()), len(recipient_ids))
    return pa.table(
        {
            "recipient": recipient_ids,
            "sender": sender_ids,
            "payload": pa.array(list(payloads), pa.binary()),
        }
    )


def _build_replies(inbox: pa.Table, payloads: Iterable[bytes]) -> pa.Table:
    return _build_messages(
        inbox["recipient"][0].as_py(), inbox["sender"].to_pylist(), payloads
    )
