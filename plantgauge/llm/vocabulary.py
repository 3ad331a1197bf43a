"""Vocabularies, word encoding and shard assignment for a multilingual trigram model.

The vocabulary includes every word that occurs at least twice, with no size limit. The most frequent
words (the head) are broadcast. The rest (the tail) stay in a lookup table that texts are joined to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    struct,
)

from plantgauge.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    pack_columns,
    group_indices_by_value,
    count_by_key,
    slice_by_text_bytes,
    unpack_columns,
)
from plantgauge.llm.words import WORD_PATTERN, Words
from plantgauge.operators.ordering import number_rows
from plantgauge.sources.workspace import cached, materialize

# Reserved word IDs. Each language's words follow in descending order of frequency. BOUNDARY marks
# the start of a text when used as context, and the end of a text when predicted.
BOUNDARY, UNKNOWN = 0, 1

_SLICE_BYTES = 4 << 20
# Overhead per head word on top of its text: an offset, a shard boundary and a predecessor count.
_BYTES_PER_WORD = 20
_BLOCK_SCHEMA = (
    "lang string, docs binary, words binary, others array<string>, other_ids binary"
)


@dataclass(frozen=True)
class LanguageVocabulary:
    """One language's head words, vocabulary size and count of out-of-vocabulary training words.

    Each head word is assigned a shard range, delimited by ``borders`` and proportional to its
    frequency. A trigram's middle word selects the range, and its first word determines the position
    within it. This co-locates all continuations of a context, keeps shard sizes balanced and spreads
    frequent words across shards. Each tail word maps to a single position in the last range.
    """

    head: pa.Array
    n_known: int
    n_unknown: int
    borders: np.ndarray

    @property
    def head_end(self) -> int:
        """Exclusive upper bound of the head word IDs. IDs at or above it belong to the tail."""
        return len(self.head) + UNKNOWN + 1

    def shard_of(
        self, middle_ids: np.ndarray, first_ids: np.ndarray | int
    ) -> np.ndarray:
        """Return the shard ID for each context."""
        range_index = np.minimum(middle_ids, self.head_end)
        salt = np.where(middle_ids < self.head_end, first_ids, BOUNDARY)
        hash_fraction = (
            (middle_ids.view(np.uint64) * HASH_MULTIPLIER + salt.view(np.uint64))
            * HASH_MULTIPLIER
            >> np.uint64(32)
        ) / (1 << 32)
        range_start = self.borders[range_index]
        return (
            range_start + (self.borders[range_index + 1] - range_start) * hash_fraction
        ).astype(np.int32)

    def shards_of_word(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard range (first shard, shard count) that can hold the trigrams of each middle word."""
        range_index = np.minimum(word_ids, self.head_end)
        in_head = word_ids < self.head_end
        first_shard = self.borders[range_index].astype(np.int32)
        last_shard = self.borders[range_index + 1].astype(np.int32)
        return np.where(
            in_head, first_shard, self.shard_of(word_ids, BOUNDARY)
        ), np.where(in_head, last_shard - first_shard + 1, 1)


LanguageVocabularies = dict[str | None, LanguageVocabulary]

# Fallback for languages with no training text.
_EMPTY_VOCABULARY = LanguageVocabulary(pa.array([], pa.string()), 0, 0, np.zeros(4))


@dataclass(frozen=True)
class EncodedBlock:
    """A block of documents in one language, with each text replaced by word IDs and a trailing ``BOUNDARY``.

    ``predecessors`` holds the number of distinct words that precede each tail word in training, and 0 for other words.
    """

    language: LanguageVocabulary
    docs: pa.RecordBatch
    words: np.ndarray
    predecessors: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """Start offset of each document in ``words``, followed by the total length."""
        return np.append(0, np.flatnonzero(self.words == BOUNDARY) + 1)

    def trigrams(self) -> np.ndarray:
        """Return the (middle, first, last) word IDs of the trigram ending at each position in ``words``."""
        middle_ids = np.roll(self.words, 1)
        return np.stack(
            [
                middle_ids,
                np.where(middle_ids == BOUNDARY, BOUNDARY, np.roll(self.words, 2)),
                self.words,
            ]
        )


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus DataFrame paired with a reader that converts its Arrow batches to encoded blocks."""

    rows: DataFrame
    read: Callable[[pa.RecordBatch], Iterator[EncodedBlock]]

    def map(
        self, func: Callable[[EncodedBlock], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block and return the output rows as a DataFrame."""
        read_blocks = self.read

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                result
                for batch in batches
                for block in read_blocks(batch)
                for result in func(block)
            )

        return self.rows.mapInArrow(map_partition, schema)


@dataclass(frozen=True)
class Vocabulary:
    """Broadcast per-language vocabularies, plus a lookup table for any words that do not fit in the head.

    ``tail`` has the columns ``spelling`` (a struct of ``lang`` and ``word``), ``number`` and ``predecessors``.
    Its word IDs start at ``tail_start`` and are unique across languages.
    """

    languages: Broadcast[LanguageVocabularies]
    tail: DataFrame | None
    tail_start: int

    @classmethod
    def learn(
        cls, texts_df: DataFrame, words_per_shard: int, max_head_bytes: int
    ) -> Vocabulary:
        """Assign an ID to every word in ``text`` that occurs at least twice in its ``lang``."""
        sc = texts_df.sparkSession.sparkContext
        count = col("count")
        words_df = texts_df.select(
            "lang",
            explode(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("word"),
        )
        with cached(words_df.groupBy("lang", "word").count()) as word_counts_df:
            # Safe to collect: a text of n words has fewer than sqrt(2n) distinct word frequencies.
            total_bytes = F.sum(octet_length("word") + _BYTES_PER_WORD)
            histogram = (
                word_counts_df.groupBy("lang", "count")
                .agg(F.count("*").alias("n"), total_bytes.alias("bytes"))
                .toArrow()
            )
            frequencies, byte_sizes = count_by_key(
                histogram["count"].to_numpy(), histogram["bytes"].to_numpy()
            )
            max_tail_frequency = int(
                frequencies[np.cumsum(byte_sizes[::-1])[::-1] > max_head_bytes].max(
                    initial=1
                )
            )
            head = word_counts_df.filter(count > max_tail_frequency).toArrow()
            tail_df, tail_start = None, len(head) + UNKNOWN + 1
            if max_tail_frequency > 1:
                rare_words_df = word_counts_df.filter(
                    count.between(2, max_tail_frequency)
                )
                tail_df = materialize(
                    number_rows(
                        rare_words_df, [-count, col("lang"), col("word")], "rank"
                    ).select(
                        struct("lang", "word").alias("spelling"),
                        (col("rank").cast("bigint") - 1 + tail_start).alias("number"),
                        lit(0).cast("bigint").alias("predecessors"),
                    )
                )

        n_words = int(histogram["count"].to_numpy() @ histogram["n"].to_numpy())
        n_shards = max(-(-n_words // words_per_shard), sc.defaultParallelism)
        return cls(
            sc.broadcast(
                _build_language_vocabularies(head, histogram, n_shards / (n_words + 1))
            ),
            tail_df,
            tail_start,
        )

    @property
    def end(self) -> int:
        """Exclusive upper bound of the word IDs across all languages."""
        return self.tail_start + sum(
            vocab.n_known - len(vocab.head) for vocab in self.languages.value.values()
        )

    def number(self, docs_df: DataFrame) -> EncodedCorpus:
        """Encode ``text`` as word IDs, using the vocabulary for each row's ``lang``.

        If there is a tail, blocks are materialized with head IDs, and each remaining word is looked up once per block.
        """
        broadcast_vocabs = self.languages
        if self.tail is None:
            return EncodedCorpus(
                docs_df,
                lambda batch: (
                    block
                    for block, _ in _encode_with_head(batch, broadcast_vocabs.value)
                ),
            )

        blocks_df = docs_df.mapInArrow(
            lambda batches: _serialize_blocks(batches, broadcast_vocabs.value),
            _BLOCK_SCHEMA,
        )
        blocks_df = materialize(
            blocks_df.withColumn("block", monotonically_increasing_id())
        )
        tail_matches_df = (
            blocks_df.select(
                "block", "lang", posexplode("others").alias("other_id", "word")
            )
            .select("block", "other_id", struct("lang", "word").alias("spelling"))
            .join(self.tail, "spelling")
            .groupBy("block")
            .agg(
                collect_list(struct("other_id", "number", "predecessors")).alias(
                    "found"
                )
            )
        )
        encoded_df = materialize(
            blocks_df.drop("others").join(
                tail_matches_df.hint("merge"), "block", "left"
            )
        )
        return EncodedCorpus(
            encoded_df, lambda batch: _deserialize_blocks(batch, broadcast_vocabs.value)
        )


def split_by_language(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str | None, pa.Table | pa.RecordBatch]]:
    """Yield ``(lang, rows)`` for each value of ``lang``, including null, preserving row order."""
    langs = pc.unique(table["lang"])
    codes = pc.index_in(table["lang"], langs).to_numpy()
    return (
        (langs[code].as_py(), table.take(indices))
        for code, indices in group_indices_by_value(codes)
    )


def _build_language_vocabularies(
    head: pa.Table, histogram: pa.Table, shards_per_word: float
) -> LanguageVocabularies:
    heads_by_lang = dict(
        split_by_language(
            head.sort_by([("count", "descending"), ("word", "ascending")])
        )
    )
    vocabs, word_offset = {}, 0
    for lang, lang_histogram in split_by_language(histogram.sort_by("lang")):
        lang_head = heads_by_lang.get(lang, head.schema.empty_table())
        frequencies = lang_histogram["count"].to_numpy()
        n_distinct = lang_histogram["n"].to_numpy()
        head_frequencies = lang_head["count"].to_numpy()
        n_words = int(frequencies @ n_distinct)
        n_unknown = int(n_distinct[frequencies == 1].sum())
        weights = np.concatenate(
            [
                [0, n_unknown],
                head_frequencies,
                [n_words - n_unknown - head_frequencies.sum()],
            ]
        )
        shard_boundaries = (word_offset + sizes_to_offsets(weights)) * shards_per_word
        vocabs[lang] = LanguageVocabulary(
            lang_head["word"].combine_chunks(),
            int(n_distinct.sum()) - n_unknown,
            n_unknown,
            shard_boundaries,
        )
        word_offset += n_words
    return vocabs


def _encode_with_head(
    docs: pa.RecordBatch, vocabs: LanguageVocabularies
) -> Iterator[tuple[EncodedBlock, Words]]:
    """Yield each encoded block with its tokenized text. Words outside the head are encoded as ``UNKNOWN``."""
    for lang, lang_docs in split_by_language(docs):
        vocab = vocabs.get(lang, _EMPTY_VOCABULARY)
        for row_slice in slice_by_text_bytes(lang_docs["text"], _SLICE_BYTES):
            words = Words.of(lang_docs["text"][row_slice])
            # Build the hash table on the block, which has fewer distinct words than the head.
            local_ids = pc.index_in(vocab.head, words.distinct).fill_null(-1).to_numpy()
            vocab_ids = np.full(len(words.distinct), UNKNOWN)
            head_indices = np.flatnonzero(local_ids >= 0)
            vocab_ids[local_ids[head_indices]] = head_indices + UNKNOWN + 1
            word_ids = np.insert(vocab_ids[words.ids], words.offsets[1:], BOUNDARY)
            yield EncodedBlock(
                vocab,
                lang_docs[row_slice].drop_columns("text"),
                word_ids,
                np.zeros_like(word_ids),
            ), words


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], vocabs: LanguageVocabularies
) -> Iterator[pa.RecordBatch]:
    for block, words in (
        pair for batch in batches for pair in _encode_with_head(batch, vocabs)
    ):
        unmatched_ids, inverse_indices = np.unique(
            words.ids[block.words[block.words != BOUNDARY] == UNKNOWN],
            return_inverse=True,
        )
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), block.docs.schema
        ) as stream:
            stream.write_batch(block.docs)
        yield pa.record_batch(
            {
                "lang": block.docs["lang"][:1],
                "docs": [sink.getvalue().to_pybytes()],
                "words": [pack_columns(block.words[None])],
                "others": pa.ListArray.from_arrays(
                    [0, len(unmatched_ids)], words.distinct.take(unmatched_ids)
                ),
                "other_ids": [pack_columns(inverse_indices[None])],
            }
        )


def _deserialize_blocks(
    batch: pa.RecordBatch, vocabs: LanguageVocabularies
) -> Iterator[EncodedBlock]:
    for row in batch.to_struct_array():
        (word_ids,), (inverse_indices,) = (
            unpack_columns(row[name].as_py()) for name in ("words", "other_ids")
        )
        predecessor_counts = np.zeros_like(word_ids)
        if row["found"].is_valid:
            tail_matches = row["found"].values
            unknown_indices = np.flatnonzero(word_ids == UNKNOWN)
            for target, name, default in (
                (word_ids, "number", UNKNOWN),
                (predecessor_counts, "predecessors", 0),
            ):
                lookup = np.full(inverse_indices.max() + 1, default)
                lookup[tail_matches.field("other_id").to_numpy()] = tail_matches.field(
                    name
                ).to_numpy()
                target[unknown_indices] = lookup[inverse_indices]
        docs = pa.ipc.open_stream(row["docs"].as_py()).read_next_batch()
        yield EncodedBlock(
            vocabs.get(row["lang"].as_py(), _EMPTY_VOCABULARY),
            docs,
            word_ids,
            predecessor_counts,
        )
