"""NumPy helpers for ragged arrays, stored as a flat array plus segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike

# 2^64 divided by the golden ratio: an odd multiplier that spreads nearby values far apart.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte planes have few repeats, so search only for long matches and rely on entropy coding for the rest.
_COMPRESSION_PARAMS = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=7, hash_log=6
)
_MIN_RECORDS_TO_COMPRESS = 64
_PLAIN, _CODED = b"P", b"Z"


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string, including lone surrogates."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty), np.int64)
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of consecutive equal values."""
    offsets = run_offsets(values)
    return zip(
        values[offsets[:-1]].tolist(),
        map(slice, offsets[:-1].tolist(), offsets[1:].tolist()),
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value of a non-negative integer array with its indices, both in ascending order."""
    # Downcast because NumPy uses radix sort for small integer types.
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    return ((value, order[run]) for value, run in iter_runs(downcast[order]))


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and the count or total integer weight of each."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], segment_sums(weights[order], offsets)


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they all fit."""
    return values.astype(np.int32) if values.max(initial=0) < 1 << 31 else values


def composite_sort_keys(columns: np.ndarray) -> np.ndarray:
    """Combine non-negative integer columns into one sort key that preserves lexicographic order."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        # If the combined key would overflow int64, use dense ranks, which fit and preserve the order.
        if (int(keys.max(initial=0)) + 1) * (int(column.max(initial=0)) + 1) >= 1 << 63:
            keys, column = (
                np.unique(values, return_inverse=True)[1] for values in (keys, column)
            )
        keys *= int(column.max(initial=0)) + 1
        keys += column
    return keys


def count_by_composite_key(
    columns: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``count_by_key``, for composite keys passed and returned as one non-negative integer array per column."""
    keys = composite_sort_keys(columns)
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    totals = (
        np.diff(offsets) if weights is None else segment_sums(weights[order], offsets)
    )
    return columns.take(order[offsets[:-1]], axis=1), totals


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Batch texts by byte length using ``slice_by_size``."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def pack(records: np.ndarray) -> bytes:
    """Serialize fixed-width records into a single binary value for a shuffle.

    A Spark row has tens of bytes of overhead, too much to use one row per word of a corpus.
    Records are compressed by byte plane (all first bytes, then all second bytes, and so on), so
    small or skewed integers compress to nearly their entropy.
    """
    if len(records) < _MIN_RECORDS_TO_COMPRESS:
        return _PLAIN + records.tobytes()
    compressor = zstandard.ZstdCompressor(
        compression_params=_COMPRESSION_PARAMS
    ).compressobj(records.nbytes)
    planes = np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([_CODED, *blocks, compressor.flush()])


def unpack(packed: bytes, dtype: DTypeLike) -> np.ndarray:
    """Deserialize the records written by ``pack``."""
    if packed.startswith(_PLAIN):
        return np.frombuffer(packed[1:], dtype)
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).view(dtype).ravel()


def pack_columns(columns: np.ndarray) -> bytes:
    """Serialize equal-length non-negative integer arrays with ``pack``, using the smallest dtype that fits."""
    records = columns.T.astype(np.min_scalar_type(columns.max(initial=0)), order="C")
    return bytes([records.itemsize, len(columns)]) + pack(records)


def unpack_columns(packed: bytes) -> np.ndarray:
    """Deserialize the arrays written by ``pack_columns``."""
    records = unpack(packed[2:], [("values", f"<u{packed[0]}", (packed[1],))])
    return records["values"].T.astype(np.int64, order="C")


def pack_sorted(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Serialize ascending composite integer keys and their values with ``pack_columns``.

    A key column is delta-encoded wherever all earlier columns match the previous key, giving small or zero values.
    """
    columns = np.vstack([keys, values])
    same_prefix = True
    for deltas, key_column in zip(columns, keys):
        deltas[1:] -= key_column[:-1] * same_prefix
        same_prefix = same_prefix & (deltas[1:] == 0)
    return pack_columns(columns)


def unpack_sorted(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the keys and values written by ``pack_sorted``."""
    columns = unpack_columns(packed)
    is_group_start = np.arange(columns.shape[1]) == 0
    for column in columns[:-1]:
        starts = np.flatnonzero(is_group_start)
        is_group_start |= column != 0
        column[starts[1:]] -= np.add.reduceat(column, starts)[:-1]
        np.cumsum(column, out=column)
    return columns[:-1], columns[-1]
