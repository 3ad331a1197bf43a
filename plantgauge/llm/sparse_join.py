"""Bloom filter join for a corpus in which few rows match, shuffling only the likely matches.

A Bloom filter stays small enough to broadcast long after the key list becomes too large. This is a
blocked Bloom filter stored as a table of 64-bit words. All bits for a key fall in one word, so it
is built with one aggregation and probed with one broadcast join, using only built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from plantgauge.operators.joins import JoinType, fits_broadcast, lookup
from plantgauge.sources.workspace import materialize

# Maximum number of rows in the Bloom filter (24 MB), regardless of the key count.
FILTER_WORDS = 1 << 20

_PROBES = 3
_BITS_PER_PROBE = 6


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join to a materialized lookup table with standard equi-join semantics. Null keys never match.

    A small table is broadcast. For a larger one, only rows that pass its Bloom filter are shuffled,
    with hot keys salted. Above roughly 50 million keys most rows pass, which is slower but still correct.
    """
    if fits_broadcast(lookup_df):
        return lookup(df, lookup_df, [key], how, small=True)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, key)
    joined_df = lookup(materialize(candidates_df), lookup_df, [key], how, small=False)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose join key may be in ``lookup_df`` and rows whose key definitely is not.

    Raises:
        ValueError: If the join key types differ, since equal keys would hash differently.
    """
    if df.select(key).dtypes != lookup_df.select(key).dtypes:
        raise ValueError(f"{key} must have the same type on both sides")
    word_index, mask = _bloom_word_and_mask(key, words)
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("filled"))
    )
    hashed_df = df.select(
        struct("*").alias("row"), word_index.alias("word"), mask.alias("bits")
    )
    probed_df = hashed_df.join(broadcast(bloom_df), "word", "left")
    might_match = expr("(filled & bits) <=> bits")
    return probed_df.filter(might_match).select("row.*"), probed_df.filter(
        ~might_match
    ).select("row.*")


def _bloom_word_and_mask(key: str, words: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    positions = [
        shiftright(key_hash, probe * _BITS_PER_PROBE).bitwiseAND(63).cast("int")
        for probe in range(_PROBES)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, position) for position in positions],
    )
    return pmod(shiftright(key_hash, _PROBES * _BITS_PER_PROBE), lit(words)), mask
