"""MinHash signatures and a sort-based LSH forest over them.

A signature has one byte (digit) per MinHash. Each tree reads a path from a different offset in the
signature and sorts all nodes by it. More similar sets share longer path prefixes, so a node's best
candidates are adjacent in sort order. The prefix depth adapts to the region (LSH bucket): deep where
nodes are dense, shallow where they are sparse. The sort is range-partitioned, so even the largest
region is split across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    sequence,
    substring,
    xxhash64,
)

from plantgauge.llm.arrays import (
    mix,
    sizes_to_offsets,
    segment_sums,
    slice_by_text_bytes,
)
from plantgauge.llm.words import Windows, Words

_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class LshForest:
    """An LSH forest for near-duplicate detection, defined by its similarity threshold and tree parameters.

    Attributes:
        shingle_words: Words per shingle.
        min_percent: Minimum Jaccard similarity of shingle sets, in percent, for two texts to be near duplicates.
        trees: Number of trees (sort orders). Use more for a lower ``min_percent``.
        min_depth: Length of the path prefix shared by all nodes in a region.
        max_depth: Path length in digits.
        miss_rate: False-negative rate for a pair exactly at the threshold, applied separately to
            ``min_regions`` and ``min_agreement``. It drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    trees: int = 48
    min_depth: int = 5
    max_depth: int = 15
    miss_rate: float = 2e-6

    def __post_init__(self) -> None:
        if not (
            self.trees <= 256
            and self.min_depth <= min(7, self.max_depth)
            and self.max_depth <= self.digits
        ):
            raise ValueError(
                "a forest has up to 256 trees, a min_depth up to 7, and paths within the signature"
            )

    @property
    def digits(self) -> int:
        """Signature length. Each tree's region prefix uses a disjoint range of digits."""
        return self.trees * self.min_depth

    @property
    def min_regions(self) -> int:
        """Minimum number of regions that near duplicates share, except with probability ``miss_rate``."""
        return max(
            _binomial_lower_bound(
                self.trees, (self.min_percent / 100) ** self.min_depth, self.miss_rate
            ),
            1,
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of signature digits on which near duplicates agree, except with probability ``miss_rate``."""
        return _binomial_lower_bound(
            self.digits, self.min_percent / 100, self.miss_rate
        )

    def shingles(self, texts: pa.Array) -> Windows:
        """Return the shingles of ASCII-lowercased texts. A text shorter than ``shingle_words`` is a single shingle."""
        return (
            Words.of(pc.ascii_lower(texts))
            .padded(self.shingle_words)
            .windows(self.shingle_words)
        )

    def sketch(self, text: Column) -> Column:
        """Compute ``n_shingles``, the 128-bit ``digest`` and the MinHash ``signature`` of a text's shingle set."""

        @arrow_udf("n_shingles bigint, digest binary, signature binary")
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._sketch(texts[chunk])
                    for chunk in slice_by_text_bytes(texts, _SLICE_BYTES)
                ]
            )

        return sketch_texts(text)

    def neighbours(self, nodes: DataFrame) -> DataFrame:
        """Sort (``node``, ``signature``) rows into every tree and keep the nodes with a neighbour in their region.

        Returns:
            ``node``, ``tree``, ``region``, the ``neighbour`` with the longest common prefix, and the
            ``depth`` of that prefix. The first and last nodes of a sorted batch are always kept, because
            their region may span batches; their neighbour can be null.
        """
        wrapped_signature = concat("signature", "signature")
        path_digits = substring(
            wrapped_signature, col("tree") * self.min_depth + 1, self.max_depth
        )
        tree_byte = substring(lit(bytes(range(self.trees))), col("tree") + 1, 1)
        tree_nodes = nodes.withColumn(
            "tree", explode(sequence(lit(0), lit(self.trees - 1)))
        )
        paths = tree_nodes.select(concat(tree_byte, path_digits).alias("path"), "node")
        # Break ties differently in each tree so that nodes with identical paths get varied neighbours.
        sort_keys = ["path", xxhash64("path", "node")]
        return (
            paths.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                self._scan,
                "node bigint, tree bigint, region bigint, neighbour bigint, depth bigint",
            )
        )

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        windows = self.shingles(texts)
        shingles, offsets = deduplicate_segments(
            windows.hashes(lanes=1)[0], windows.offsets
        )
        has_shingles = np.diff(offsets) > 0

        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = offsets[:-1][has_shingles]
        min_hashes = np.zeros((self.digits, len(starts)), np.uint32)
        permuted = np.empty_like(high_bits)
        for multiplier, row in zip(
            mix(np.arange(self.digits)).astype(np.uint32) | 1, min_hashes
        ):
            np.minimum.reduceat(
                np.multiply(high_bits, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(texts), self.digits), np.uint8)
        signatures[has_shingles] = mix(min_hashes.T).astype(np.uint8)

        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop].tobytes())
            for start, stop in pairwise(offsets)
        ]
        columns = [
            np.diff(offsets),
            pa.array(digests),
            pa.array([row.tobytes() for row in signatures]),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            paths = byte_matrix(batch["path"], 1 + self.max_depth)
            prefix_lengths = (
                np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
                - 1
            )
            prev_depth = np.append(0, prefix_lengths)
            next_depth = np.append(prefix_lengths, 0)
            depth = np.maximum(prev_depth, next_depth)
            neighbour = np.where(
                prev_depth > next_depth, np.roll(nodes, 1), np.roll(nodes, -1)
            )

            region = np.zeros((len(nodes), 8), np.uint8)
            region[:, : 1 + self.min_depth] = paths[:, : 1 + self.min_depth]
            is_singleton = depth < self.min_depth
            columns = {
                "node": nodes,
                "tree": paths[:, 0].astype(np.int64),
                "region": region.view("<i8").ravel(),
                "neighbour": pa.array(neighbour, mask=is_singleton),
                "depth": depth,
            }
            keep_mask = ~is_singleton
            keep_mask[[0, -1]] = True
            yield pa.record_batch(columns).filter(keep_mask)


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment and the new offsets. Sorts each segment of ``values`` in place."""
    for start, stop in pairwise(offsets):
        values[start:stop].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return values[is_run_start[:-1]], sizes_to_offsets(
        segment_sums(is_run_start[:-1], offsets)
    )


def byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert fixed-length binary values to a byte matrix with one row per value."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")
    return np.frombuffer(joined[0].as_buffer(), np.uint8).reshape(len(values), width)


def _binomial_lower_bound(n_trials: int, p: float, alpha: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= alpha``, where ``X ~ Binomial(n_trials, p)``."""
    pmf = (
        math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
        for k in range(n_trials)
    )
    return sum(cdf <= alpha for cdf in accumulate(pmf))
