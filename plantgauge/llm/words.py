"""Array-based word tokenization and sliding windows (n-grams) for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantgauge.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    segment_sums,
    concat_ranges,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` consists of ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts into words matching ``WORD_PATTERN``."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``word_values`` (one integer or boolean per distinct word) over the words of each text."""
        return segment_sums(np.asarray(word_values).take(self.ids), self.offsets)

    def padded(self, width: int) -> Words:
        """Pad non-empty texts shorter than ``width`` words with empty strings, so each forms one window."""
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], pad_counts), len(self.distinct)
        )
        distinct = pa.concat_arrays([self.distinct, pa.array([""], self.distinct.type)])
        return Words(distinct, ids, sizes_to_offsets(self.counts + pad_counts))

    def windows(self, width: int) -> Windows:
        """Return all sliding windows of ``width`` words. Windows do not cross text boundaries."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return Windows(
            self,
            width,
            concat_ranges(self.offsets[:-1], window_counts),
            sizes_to_offsets(window_counts),
        )


@dataclass(frozen=True)
class Windows:
    """Sliding word windows. Those of text ``i`` start at word positions ``starts[offsets[i]:offsets[i + 1]]``."""

    words: Words
    width: int
    starts: np.ndarray
    offsets: np.ndarray

    def ids(self) -> np.ndarray:
        """Return compact IDs that match if and only if the windows do. They are valid only within this batch."""
        ids = self.words.ids[self.starts].astype(np.int64)
        for offset in range(1, self.width):
            ids, _ = pd.factorize(
                ids * len(self.words.distinct) + self.words.ids[self.starts + offset]
            )
        return ids

    def hashes(self, lanes: int) -> list[np.ndarray]:
        """Return ``lanes`` (1 or 2) independent 64-bit hashes per window, deterministic across tasks."""
        word_bytes = self.words.distinct.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8"
        ).reshape(-1, 2)
        return [
            self._rolled(digests[:, lane].take(self.words.ids)) for lane in range(lanes)
        ]

    def covered_words(self, selected_windows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any selected window."""
        is_window_start = np.zeros(len(self.words.ids), bool)
        is_window_start[self.starts[selected_windows]] = True
        is_covered = is_window_start.copy()
        for offset in range(1, self.width):
            is_covered[offset:] |= is_window_start[:-offset]
        return is_covered

    def _rolled(self, word_hashes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(word_hashes) - self.width + 1, 0), np.uint64)
        for offset in range(self.width):
            hashes *= HASH_MULTIPLIER
            hashes ^= word_hashes[offset : offset + len(hashes)]
        return hashes[self.starts]
