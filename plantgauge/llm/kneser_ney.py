"""Per-language interpolated modified Kneser-Ney trigram models, with counts stored in a sharded table.

Only the vocabulary head, its unigram counts and the discounts are broadcast. The tail, the trigram
counts and the bigram continuation counts grow with the training data. Counts are sharded by context,
so a single join on the shard is enough to compute a trigram's full probability.

N-grams are stored as one array per word position: middle, then first (trigrams only), then last.
They are split into pages on context boundaries, so no task has to unpack a whole shard at full width.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from plantgauge.llm.arrays import (
    narrowed,
    offsets_to_segment_ids,
    pack_sorted,
    group_indices_by_value,
    concat_ranges,
    run_offsets,
    composite_sort_keys,
    count_by_key,
    count_by_composite_key,
    unpack_sorted,
)
from plantgauge.llm.columns import sanitized_text
from plantgauge.llm.vocabulary import (
    BOUNDARY,
    UNKNOWN,
    EncodedBlock,
    LanguageVocabulary,
    Vocabulary,
    split_by_language,
)
from plantgauge.operators.joins import MAX_BROADCAST_BYTES
from plantgauge.sources.workspace import cached, materialize

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_COUNTS_SCHEMA = "shard int, lang string, counts binary"
# Discount estimation only needs the count-of-counts below this value.
_COUNT_CAP = 5
# Sentinel order for statistics rows that hold the number of distinct predecessors of a word.
_PREDECESSOR_ORDER = 0


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for one language: discounts by order and count, and unigram statistics.

    ``predecessors`` has one entry per head word, plus a trailing 0 as a placeholder for tail words.
    """

    discounts: dict[int, np.ndarray]
    predecessors: np.ndarray
    mean_discount: float
    n_bigrams: int

    def unigrams(
        self, word_ids: np.ndarray, tail_predecessors: np.ndarray
    ) -> np.ndarray:
        """Return the unigram probability of each word."""
        counts = self.predecessors.take(word_ids, mode="clip") + tail_predecessors
        return (
            counts - self.discounts[1][np.minimum(counts, 3)] + self.mean_discount
        ) / self.n_bigrams


@dataclass(frozen=True)
class KneserNey:
    """A trained model. ``counts`` has one row of packed n-grams per ``shard``, ``lang``, ``order`` and ``page``."""

    vocabulary: Vocabulary
    smoothing: dict[str | None, Smoothing]
    counts: DataFrame


def train_model(
    trusted_docs: DataFrame,
    *,
    words_per_shard: int = 3_000_000,
    head_bytes: int = MAX_BROADCAST_BYTES,
    grams_per_page: int = 250_000,
) -> KneserNey:
    """Train a model per ``lang`` on the trusted documents. Null is treated as its own language.

    Words that occur only once are used to model out-of-vocabulary words: they are pooled into a single
    unknown token and share its probability evenly. All other words are counted individually.

    Args:
        trusted_docs: Documents of the target quality. Duplicate rows count each time; texts with no words are ignored.
        words_per_shard: Training words per shard, which determines task memory. Does not affect probabilities.
        head_bytes: Size limit for the broadcast part of the vocabulary; the rest is joined. Does not affect probabilities.
        grams_per_page: Approximate number of a shard's n-grams processed at a time. Does not affect probabilities.
    """
    texts = trusted_docs.select("lang", sanitized_text().alias("text"))
    model = _fit(
        texts, Vocabulary.learn(texts, words_per_shard, head_bytes), grams_per_page
    )
    # Spark keeps the training shuffle files on disk until the JVM garbage-collects their handles.
    trusted_docs.sparkSession.sparkContext._jvm.System.gc()
    return model


def _fit(texts: DataFrame, vocabulary: Vocabulary, grams_per_page: int) -> KneserNey:
    languages = vocabulary.languages

    def count_trigrams(block: EncodedBlock) -> Iterator[pa.RecordBatch]:
        ngrams = block.trigrams()
        ngrams, counts = count_by_composite_key(
            ngrams[:, (ngrams != BOUNDARY).any(axis=0)]
        )
        yield _partition_by_shard(
            block.docs["lang"][0].as_py(),
            ngrams,
            counts,
            block.language.shard_of(*ngrams[:2]),
        )

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_packed_rows(batches):
            ngrams, counts = count_by_composite_key(
                unpack_sorted(row["counts"])[0][::2]
            )
            first_shard, n_shards = languages.value[row["lang"]].shards_of_word(
                ngrams[0]
            )
            yield _partition_by_shard(
                row["lang"],
                np.repeat(ngrams, n_shards, axis=1),
                np.repeat(counts, n_shards),
                concat_ranges(first_shard, n_shards),
            )

    trigrams = _merge_partial_counts(
        vocabulary.number(texts).map(count_trigrams, _COUNTS_SCHEMA), grams_per_page
    )
    bigrams = _merge_partial_counts(
        trigrams.mapInArrow(count_continuations, _COUNTS_SCHEMA), grams_per_page
    )
    counts = trigrams.withColumn("order", lit(3)).union(
        bigrams.withColumn("order", lit(2))
    )

    def compute_shard_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_packed_rows(batches):
            yield from _tallies(languages.value[row["lang"]], row)

    partial_stats = counts.mapInArrow(
        compute_shard_stats, "lang string, order bigint, value bigint, n bigint"
    )
    with cached(
        partial_stats.groupBy("lang", "order", "value").agg(F.sum("n").alias("n"))
    ) as stats:
        is_word_stat = col("order") == _PREDECESSOR_ORDER
        is_tail_stat = is_word_stat & (col("value") >= vocabulary.tail_start)
        unigram_stats = (
            stats.filter(is_word_stat)
            .groupBy("lang", least("n", lit(_COUNT_CAP)).alias("level"))
            .count()
        )
        collected_stats = (
            stats.filter(~is_tail_stat)
            .union(unigram_stats.select("lang", lit(1), "level", "count"))
            .toArrow()
        )
        if vocabulary.tail is not None:
            tail_predecessors = (
                stats.filter(is_tail_stat)
                .select("value", "n")
                .toDF("number", "predecessors")
            )
            tail = materialize(
                vocabulary.tail.drop("predecessors").join(tail_predecessors, "number")
            )
            vocabulary = replace(vocabulary, tail=tail)
    smoothing = {
        lang: _smoothing(languages.value[lang], lang_stats)
        for lang, lang_stats in split_by_language(collected_stats)
    }
    return KneserNey(vocabulary, smoothing, counts)


class ShardScorer:
    """Computes trigram probabilities for one shard of one language.

    ``pages`` maps each order to its pages of packed counts. All word ids must be less than ``word_id_limit``.
    """

    def __init__(
        self, pages: dict[int, list[bytes]], smoothing: Smoothing, word_id_limit: int
    ) -> None:
        self._smoothing = smoothing
        self._orders = [
            _NgramLevel(order, pages[order], smoothing.discounts[order], word_id_limit)
            for order in sorted(pages)
        ]

    def probabilities(
        self, trigrams: np.ndarray, tail_predecessors: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each trigram's last word given the preceding two."""
        probability = self._smoothing.unigrams(trigrams[-1], tail_predecessors)
        for ngram_level in self._orders:
            probability = ngram_level.interpolate(trigrams, probability)
        return probability


class _NgramLevel:
    """Discounted n-gram probabilities and per-context backoff weights for one order.

    N-grams are looked up word by word, as in a trie, so no key has to encode more than one word id.
    """

    def __init__(
        self, order: int, pages: list[bytes], discounts: np.ndarray, word_id_limit: int
    ) -> None:
        # Count the n-grams first to preallocate the arrays, so each page is written in place and never copied.
        n_ngrams = sum(len(counts) for _, counts in map(unpack_sorted, pages))
        self._words_end = word_id_limit
        self._room = np.empty((order, n_ngrams), np.int64)
        self._levels = list(self._room[:, :0])
        self._shares, self._left_over = np.empty((2, n_ngrams + 1))
        # A failed lookup returns -1, so the last entry holds the defaults.
        self._shares[-1], self._left_over[-1] = 0.0, 1.0
        for ngrams, counts in map(unpack_sorted, pages):
            node = 0
            for depth, word_ids in enumerate(ngrams):
                context = node
                node = self._extend_level(depth, self._key(node, word_ids))
            local_context = context - context[0]
            applied_discounts = discounts[np.minimum(counts, 3)]
            totals = np.bincount(local_context, counts)
            self._shares[node] = (counts - applied_discounts) / totals[local_context]
            self._left_over[context[0] : context[-1] + 1] = (
                np.bincount(local_context, applied_discounts) / totals
            )

    def interpolate(
        self, trigrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        context = 0
        for level, word_ids in zip(self._levels[:-1], trigrams):
            context = _find_sorted(level, self._key(context, word_ids))
        ngram_indices = _find_sorted(self._levels[-1], self._key(context, trigrams[-1]))
        return (
            self._shares[ngram_indices] + self._left_over[context] * lower_order_probs
        )

    def _extend_level(self, depth: int, keys: np.ndarray) -> np.ndarray:
        # The first key already exists if a middle word continues from the previous page.
        start = np.searchsorted(self._levels[depth], keys[0])
        offsets = run_offsets(keys)
        self._levels[depth] = self._room[depth, : start + len(offsets) - 1]
        self._levels[depth][start:] = keys[offsets[:-1]]
        return start + offsets_to_segment_ids(offsets)

    def _key(self, node: np.ndarray | int, word_ids: np.ndarray) -> np.ndarray:
        return node * self._words_end + word_ids


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate Chen and Goodman's discounts for counts of 0, 1, 2 and 3+ from the count-of-counts for 1 to 4."""
    if count_of_counts.all():
        count, n1, n2 = np.arange(1, 4), *count_of_counts[:2]
        discounts = (
            count
            - (count + 1)
            * n1
            / (n1 + 2 * n2)
            * count_of_counts[1:]
            / count_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


def sum_into_pages(
    partial_counts: Iterable[bytes], grams_per_page: int
) -> Iterator[bytes]:
    """Sum packed n-gram counts and yield the totals as sorted, packed pages. A context never spans pages."""
    ngrams, counts = map(
        np.hstack,
        zip(
            *(tuple(map(narrowed, unpack_sorted(packed))) for packed in partial_counts)
        ),
    )
    for _, indices in group_indices_by_value(
        _assign_pages(composite_sort_keys(ngrams[:-1]), grams_per_page)
    ):
        yield pack_sorted(
            *count_by_composite_key(ngrams.take(indices, axis=1), counts[indices])
        )


def iter_packed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate lazily over the rows of the batches, copying one row at a time out of Arrow."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _assign_pages(contexts: np.ndarray, grams_per_page: int) -> np.ndarray:
    boundaries = np.unique(np.sort(contexts)[grams_per_page::grams_per_page])
    return np.searchsorted(boundaries, contexts, "right")


def _smoothing(language: LanguageVocabulary, stats: pa.Table) -> Smoothing:
    orders, values, frequencies = (
        stats[name].to_numpy() for name in ("order", "value", "n")
    )

    def build_histogram(order: int, size: int = _COUNT_CAP + 1) -> np.ndarray:
        return np.bincount(
            values[orders == order], frequencies[orders == order], size
        ).astype(np.int64)

    discounts = {
        order: estimate_discounts(build_histogram(order)[1:_COUNT_CAP])
        for order in (1, 2, 3)
    }
    total_discount = build_histogram(1) @ discounts[1].take(
        np.arange(_COUNT_CAP + 1), mode="clip"
    )
    predecessors = build_histogram(_PREDECESSOR_ORDER, language.head_end + 1)
    return Smoothing(
        discounts,
        predecessors,
        total_discount / (language.n_known + UNKNOWN + 1),
        build_histogram(2).sum(),
    )


def _tallies(language: LanguageVocabulary, row: dict) -> Iterator[pa.RecordBatch]:
    """Yield a shard page's count-of-counts, capped at ``_COUNT_CAP``, and its number of bigrams ending in each word."""
    ngrams, counts = unpack_sorted(row["counts"])
    values_by_order = {}
    if row["order"] == 2:
        # Bigrams are replicated to every shard of their context, so count them only in the first.
        is_first_shard = language.shards_of_word(ngrams[0])[0] == row["shard"]
        values_by_order[_PREDECESSOR_ORDER], counts = (
            ngrams[-1][is_first_shard],
            counts[is_first_shard],
        )
    values_by_order[row["order"]] = np.minimum(counts, _COUNT_CAP)
    for order, values in values_by_order.items():
        values, frequencies = count_by_key(values)
        key_columns = {
            "lang": pa.repeat(pa.scalar(row["lang"], pa.string()), len(frequencies)),
            "order": np.full(len(frequencies), order),
        }
        yield pa.record_batch({**key_columns, "value": values, "n": frequencies})


def _find_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(sorted_keys.take(indices, mode="clip") == keys, indices, -1)


def _merge_partial_counts(partial_counts: DataFrame, grams_per_page: int) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        pages = list(
            sum_into_pages(
                (packed.as_py() for packed in group["counts"]), grams_per_page
            )
        )
        key_columns = {
            name: pa.repeat(group[name][0], len(pages)) for name in ("shard", "lang")
        }
        return pa.table(
            {
                **key_columns,
                "counts": pages,
                "page": np.arange(len(pages), dtype=np.int32),
            }
        )

    return materialize(
        partial_counts.groupBy("shard", "lang").applyInArrow(
            merge_group, f"{_COUNTS_SCHEMA}, page int"
        )
    )


def _partition_by_shard(
    lang: str | None, ngrams: np.ndarray, counts: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    packed_by_shard = {
        shard: pack_sorted(ngrams[:, indices], counts[indices])
        for shard, indices in group_indices_by_value(shards)
    }
    key_columns = {
        "shard": pa.array(packed_by_shard, pa.int32()),
        "lang": pa.array([lang] * len(packed_by_shard), pa.string()),
    }
    return pa.record_batch(
        {**key_columns, "counts": pa.array(packed_by_shard.values(), pa.binary())}
    )
